"""Test generic operators against brute-force results on skewed inputs."""

from datetime import date, timedelta
from itertools import combinations, groupby
from random import Random

import numpy as np
import pytest

from doorstep.operators import joins, picks
from doorstep.operators.frames import literal_dataframe, spread
from doorstep.operators.intervals import find_overlapping_pairs
from doorstep.operators.joins import lookup_join
from doorstep.operators.percentiles import exact_percentiles
from doorstep.operators.sequences import number_rows
from doorstep.session import run_concurrently
from tests.support import (
    Stop,
    assert_same_rows,
    at,
    configured,
    make_dataframe,
    get_physical_plan,
    collect_rows,
)

LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


def test_lookup_join_keeps_unmatched_rows_and_never_matches_null_keys(spark):
    df = make_dataframe(
        spark, [("a", 1), ("a", 5), ("b", 1), (None, 1)], "key string, n int"
    )
    lookup_df = make_dataframe(
        spark, [("a", 2, "x"), (None, 2, "y")], "key string, m bigint, found string"
    )
    expected = [("a", 1, "x"), ("a", 5, None), ("b", 1, None), (None, 1, None)]
    assert_same_rows(lookup_join(df, lookup_df, "key", m="n + 1"), expected)
    assert_same_rows(
        lookup_join(df, lookup_df, "key", where="n > m", how="left_semi"), [("a", 5)]
    )


def test_lookup_join_splits_skewed_partition_unlike_plain_join(spark):
    ids_df = spark.range(60_000, numPartitions=6)
    df = ids_df.selectExpr("IF(id % 3 = 0, 0, id) AS key", "hash(id) AS v")
    counts_df = df.groupBy("key").count()
    with configured(spark, LOW_SKEW_THRESHOLD_CONF):
        plain_join_df, lookup_join_df = (
            joined_df.groupBy("key").sum("v", "count")
            for joined_df in (
                df.join(counts_df, "key", "left"),
                lookup_join(df, counts_df, "key"),
            )
        )
        assert_same_rows(lookup_join_df.collect(), plain_join_df.collect())
    assert "skew=true" in get_physical_plan(lookup_join_df)
    assert "skew=true" not in get_physical_plan(plain_join_df)


def test_prefilter_applies_only_to_large_table_with_few_lookup_keys(
    spark, tmp_path, monkeypatch
):
    def make_parquet_table(num_files: int):
        spark.range(100, numPartitions=num_files).write.parquet(
            f"{tmp_path}/{num_files}"
        )
        return spark.read.parquet(f"{tmp_path}/{num_files}")

    small_df = make_parquet_table(1)
    large_df = make_parquet_table(3 * joins.PREFILTER_SIZE_RATIO)
    keys_df = small_df.where("id < 3")
    assert_same_rows(
        joins.prefilter_for_join(large_df, "id", keys_df, "id * 10"),
        [(0,), (10,), (20,)],
    )
    assert joins.prefilter_for_join(small_df, "id", keys_df) is small_df
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 2)
    assert joins.prefilter_for_join(large_df, "id", keys_df) is large_df


def test_latest_rows_take_all_columns_from_same_record(spark):
    loads = [("a", 1, 1.0), ("a", 2, None), ("a", 2, None)]
    df = make_dataframe(spark, loads, "k string, t int, v double")
    assert collect_rows(picks.get_latest_rows(df, ["k"], "t")) == [("a", None, 2)]


def test_most_frequent_applies_weights_and_breaks_ties_by_code_point(spark):
    weighted_rows = [
        (1, "b", 2),
        (1, "a", 1),
        (1, "B", 1),
        (1, "B", 1),
        (2, "z", 5),
        (2, "a", 1),
    ]
    df = make_dataframe(spark, weighted_rows, "k int, v string, n bigint")
    assert_same_rows(
        picks.get_most_frequent(df, ["k"], "v", "n"), [(1, "B", 5, 3), (2, "z", 6, 2)]
    )


@pytest.mark.parametrize("max_window_rows", [10, 10_000])
def test_row_numbers_match_with_and_without_slicing(spark, max_window_rows):
    rng = Random(1)
    group_keys = [rng.choice([25, rng.randrange(50)]) for _ in range(600)]
    rows = [
        (key, rng.randrange(3), n, rng.choice([n, None]))
        for n, key in enumerate(group_keys)
    ]
    expected = []
    for _, group_rows in groupby(sorted(rows), key=lambda row: row[0]):
        group_rows = list(group_rows)
        lag_values = [None] + [row[3] for row in group_rows]
        expected += [
            (*row, n + 1, len(group_rows), lag_values[n])
            for n, row in enumerate(group_rows)
        ]
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, many_partitions_conf):
        numbered_df = number_rows(
            make_dataframe(spark, rows, "k int, step int, id int, v int"),
            ["k"],
            ["step", "id"],
            previous=["v"],
            max_window_rows=max_window_rows,
        )
        assert_same_rows(numbered_df, expected)
    assert ("_slice" in get_physical_plan(numbered_df)) == (max_window_rows == 10)


def test_sliced_row_numbers_are_correct_after_shuffle_output_loss(spark):
    df = spark.range(5000).selectExpr("id % 2 AS k", "id")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_rows(df, ["k"], ["id"], max_window_rows=10)
        numbered_df.collect()
        spark_env = spark._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        recomputed = numbered_df.collect()
    assert_same_rows(recomputed, [(n % 2, n, n // 2 + 1, 2500) for n in range(5000)])


@pytest.mark.parametrize("bucket_width", [0.001, 5.0, 1e9])
def test_exact_percentiles_do_not_depend_on_bucket_width(spark, bucket_width):
    rng = Random(2)
    values = [rng.choice([3.0, rng.gauss(0, 20), rng.gauss(0, 20)]) for _ in range(500)]
    df = make_dataframe(spark, [(value,) for value in [*values, None]], "v double")
    measures = {
        "all": "v",
        "one": f"IF(v = {max(values)}D, v, NULL)",
        "none": "double(NULL)",
    }
    quantiles = {"least": 0.0, "median": 0.5, "tied": 0.55, "high": 0.9, "most": 1.0}
    expected = [
        ("all", *np.quantile(values, list(quantiles.values())).tolist()),
        ("one", *[max(values)] * len(quantiles)),
    ]
    assert_same_rows(exact_percentiles(df, measures, quantiles, bucket_width), expected)


def test_overlapping_pairs_match_brute_force(spark):
    rng, base_date = Random(4), date(2018, 1, 1)
    intervals = []
    for interval_id in range(120):
        start = base_date + timedelta(rng.randrange(30))
        end = start + timedelta(rng.randint(-2, 6))
        intervals.append((rng.choice("aabcd"), interval_id, start, end))
    expected = [
        (a[0], a[1], b[1], max(a[2], b[2]), min(a[3], b[3]))
        for a, b in combinations(intervals, 2)
        if a[0] == b[0] and max(a[2], b[2]) <= min(a[3], b[3])
    ]
    df = make_dataframe(spark, intervals, "k string, n int, since date, till date")
    assert_same_rows(find_overlapping_pairs(df, "k", "n", "since", "till"), expected)


def test_literal_dataframe_preserves_types_and_allows_empty_input(spark):
    row = {
        "text": "it's \\ ${x}\n😀",
        "moment": at("2018-01-01 00:00:00.5"),
        "list": [1.5],
    }
    schema = "text string, moment timestamp_ntz, list array<double>, absent int"
    assert collect_rows(literal_dataframe(spark, [row], schema)) == [
        (*row.values(), None)
    ]
    assert literal_dataframe(spark, [], schema).count() == 0


def test_spread_repartitions_only_inputs_with_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert spread(spark.range(100, numPartitions=1)).rdd.getNumPartitions() == cores
    assert "Exchange" not in get_physical_plan(
        spread(spark.range(100, numPartitions=cores + 1))
    )


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    finished = []

    def fail():
        raise Stop

    assert run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(Stop):
        run_concurrently(spark, fail, lambda: finished.append(spark.range(3).count()))
    assert finished == [3]
