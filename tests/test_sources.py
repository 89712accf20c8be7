"""Test table storage, the CSV dialect, raw readers and scratch directories."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from doorstep import errors
from doorstep.ingestion.round_trip import cache_and_compare, compare_tables
from doorstep.settings import Period
from doorstep.sources import raw
from doorstep.sources.scratch import new_scratch_path
from doorstep.sources.tables import Partitioning, Table
from tests.support import (
    Stop,
    assert_same_rows,
    at,
    make_dataframe,
    collect_rows,
    stopped_before_publishing,
)

PARITY_PARTITIONING = Partitioning("IF(id % 2 = 0, 'even', 'odd')")


def ids(spark, path) -> list[int]:
    return sorted(row[0] for row in collect_rows(Table(spark, str(path)).read()))


def test_reader_snapshot_is_isolated_from_later_writes(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert table.replace(spark.range(2)) == 2
    snapshot_df = table.read()
    table.append(spark.range(2, 3))
    assert ids(spark, tmp_path) == [0, 1, 2]
    table.replace(spark.range(7, 8))
    assert ids(spark, tmp_path) == [7]
    assert snapshot_df.count() == 2


def test_failed_interrupted_or_rejected_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("IF(id = 8, raise_error('bad row'), id) AS id")
        )
    with stopped_before_publishing(tmp_path.name), pytest.raises(Stop):
        table.append(spark.range(5))
    with pytest.raises(errors.EmptyWriteError):
        table.replace(spark.range(0), allow_empty=False)
    with pytest.raises(errors.ColumnMismatchError):
        table.append(spark.range(1).selectExpr("string(id) AS id"))
    assert ids(spark, tmp_path) == [0, 1]


def test_concurrent_write_is_rejected(spark, tmp_path):
    first_writer = Table(spark, str(tmp_path))
    second_writer = Table(spark, str(tmp_path))
    first_writer.append(spark.range(1))
    with pytest.raises(errors.ConcurrentWriteError):
        second_writer.append(spark.range(5))
    assert ids(spark, tmp_path) == [0]


def test_batch_append_is_idempotent(spark, tmp_path):
    def append_batch(batch_id: int) -> int:
        return Table(spark, str(tmp_path)).append_once(
            spark.range(1), "writer", batch_id
        )

    assert [append_batch(batch_id) for batch_id in (0, 0, 1, 1)] == [1, 0, 1, 0]
    with pytest.raises(errors.CheckpointMismatchError):
        append_batch(0)


def test_upsert_leaves_other_partitions_untouched(spark, tmp_path):
    table = Table(spark, str(tmp_path), partitioning=PARITY_PARTITIONING)
    table.replace(spark.range(4).selectExpr("id", "'old' AS state"))
    odd_partition_dirs = table.folders(["odd"])
    updates_df = spark.range(2, 6, 2).selectExpr("id", "'new' AS state")
    table.upsert(updates_df, ["id"], table.partitions_of(updates_df))
    assert_same_rows(
        table.read(), [(0, "old"), (1, "old"), (2, "new"), (3, "old"), (4, "new")]
    )
    assert table.folders(["odd"]) == odd_partition_dirs


def test_append_uses_stored_partitioning_and_compaction_preserves_metadata(
    spark, tmp_path
):
    Table(spark, str(tmp_path), partitioning=PARITY_PARTITIONING).replace(
        spark.range(2)
    )
    table = Table(spark, str(tmp_path))
    table.append(spark.range(2, 4), notes={"batch": 1})
    assert (len(table.folders()), table.compact(), len(table.folders())) == (4, 4, 2)
    assert_same_rows(table.read(["odd"]), [(1,), (3,)])
    assert table.notes == {"batch": 1}


def test_period_partitions_are_named_by_start_date(spark, tmp_path):
    df = make_dataframe(spark, [(at("2018-05-17 23:59"),)], "moment timestamp_ntz")
    partition_specs = [Partitioning.by_period("moment", period) for period in Period]
    names = [
        Table(spark, str(tmp_path), partitioning=spec).partitions_of(df)
        for spec in partition_specs
    ]
    assert names == [["2018-05-17"], ["2018-05-14"], ["2018-05-01"], ["2018-04-01"]]


def test_empty_table_preserves_schema_and_missing_table_raises(spark, tmp_path):
    table = Table(spark, str(tmp_path), partitioning=PARITY_PARTITIONING)
    with pytest.raises(errors.MissingTableError):
        table.read()
    assert table.read_or_empty("id bigint").count() == 0
    table.replace(
        spark.range(0).selectExpr("id", "CAST(id AS DECIMAL(18, 2)) AS price")
    )
    assert table.read().dtypes == [("id", "bigint"), ("price", "decimal(18,2)")]


def test_csv_round_trip_preserves_all_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        "a\nb",
        "a\r\nb",
        "\r",
        '"',
        '""',
        "a\\",
        '\\"',
        "#x",
        "\\N",
    ]
    texts += ["null", "a\0b", "\ufeffx", "é😀", ",", "\t", "\n\n", "x" * 100_000]
    rows = [
        (text, 0.1 + 0.2, date.max, at("2017-10-15 00:30:00.000001")) for text in texts
    ]
    rows += [(None, None, None, None), ("", 1e-300, date(1500, 1, 1), at("0001-01-01"))]
    original_df = make_dataframe(
        spark, rows, "text string, number double, day date, moment timestamp_ntz"
    )
    csv_table = Table(spark, str(tmp_path), file_format="csv")
    profile_df = cache_and_compare("odd", original_df, csv_table)
    assert_same_rows(Table(spark, str(tmp_path)).read(), rows)
    assert ("odd", "text", len(rows), 2, len(texts) - 1, 0) in collect_rows(profile_df)


def test_compare_tables_detects_missing_changed_and_duplicate_rows(spark):
    original_df = make_dataframe(spark, [("lost",), ("",), ("doubled",)], "text string")
    copy_df = make_dataframe(
        spark, [(None,), ("doubled",), ("doubled",)], "text string"
    )
    assert collect_rows(compare_tables("t", original_df, copy_df)) == [
        ("t", "text", 3, 1, 1, 4)
    ]


def test_column_mismatch_error_lists_missing_and_extra_columns(spark):
    df = make_dataframe(spark, [], "event_name string, start_date date, note string")
    with pytest.raises(errors.ColumnMismatchError, match=r"\['end_date'\].*\['note'\]"):
        raw.require_columns(df, "commercial_events")


def test_scratch_path_requires_shared_storage_except_in_local_mode():
    def make_session(master: str, checkpoint_dir: str | None = None) -> SimpleNamespace:
        return SimpleNamespace(
            conf={"spark.master": master, "spark.checkpoint.dir": checkpoint_dir}
        )

    assert new_scratch_path(make_session("yarn", "hdfs:///work/"), "job").startswith(
        "hdfs:///work/doorstep/"
    )
    assert new_scratch_path(make_session("local[2]"), "job") != new_scratch_path(
        make_session("local"), "job"
    )
    with pytest.raises(errors.DoorstepError, match="spark.checkpoint.dir"):
        new_scratch_path(make_session("yarn"), "job")
