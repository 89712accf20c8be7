"""Record-level parsing and validation of shop exports.

Files in storage are read with Spark's CSV reader. It can't read file contents held in a column, so
those are split with SQL expressions. Both paths produce rows of cells, and one generic check applies
the schema rules of all feeds in a single pass.
"""

import json
from collections.abc import Collection
from dataclasses import asdict
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from doorstep.errors import DataQualityError
from doorstep.functions import parsing
from doorstep.functions.sql import pushdown_barrier, literal, aliased_columns, is_in
from doorstep.ingestion import export_files
from doorstep.ingestion.feeds import DOUBLE, FEEDS, INT, TIMESTAMP, get_feed_fields
from doorstep.operators.frames import spread
from doorstep.operators.joins import lookup_join
from doorstep.sources.exports import read_records
from doorstep.sources.scratch import materialize, new_scratch_path
from doorstep.sources.tables import Partitioning, Table

_FIELD_TYPE = """
    struct<name: string, data_type: string, required: boolean, unique: boolean,
           minimum: double, maximum: double, allowed: array<string>, length: int>"""
_FEED_SCHEMAS_JSON = json.dumps(
    {feed: list(map(asdict, fields)) for feed, fields in FEEDS.items()}
)
# Field definitions for the row's feed. The JSON is a literal, so Spark parses it at planning time.
_FIELDS = f"from_json({literal(_FEED_SCHEMAS_JSON)}, 'map<string, array<{_FIELD_TYPE}>>')[feed]"

_FAILED_CHECK = f"""
    CASE WHEN positions[index] = 0 THEN IF(record_number = 0, 'missing_column', NULL)
         WHEN record_number = 0 THEN NULL
         WHEN value IS NULL THEN IF(field.required, 'not_null', NULL)
         WHEN CASE field.data_type
                   WHEN '{INT}' THEN {parsing.parse_int("value")} IS NULL
                   WHEN '{DOUBLE}' THEN {parsing.parse_decimal("value")} IS NULL
                   WHEN '{TIMESTAMP}' THEN {parsing.parse_timestamp("value")} IS NULL
              END THEN 'type'
         WHEN field.minimum > try_cast(value AS DOUBLE) THEN 'range'
         WHEN field.maximum < try_cast(value AS DOUBLE) THEN 'range'
         WHEN NOT array_contains(field.allowed, value) THEN 'allowed_values'
         WHEN field.length <> length(value) THEN 'length'
    END"""

_FILE_ROWS = "files"
_LARGE_FILE_BYTES = 1 << 20
_RECORDS_PER_CHUNK = 1000
_FILE_METADATA_COLUMNS = ("file_path", "drop_id", "feed", "verdict")
_HEADER_POSITIONS = f"""
    IF(header IS NULL, NULL, transform({_FIELDS}, field -> int(array_position(header, field.name))))
    AS positions"""


class ParsedExports:
    """Records parsed once from ``source_files`` and materialized in a scratch table.

    All files are audited, but only valid files belonging to ``feeds`` are parsed.
    """

    def __init__(self, files_df: DataFrame, feeds: Collection[str] = tuple(FEEDS)):
        self._fields = {feed: get_feed_fields(feed) for feed in feeds}
        spark = files_df.sparkSession
        by_feed = Partitioning(f"IF(record_number = 0, {literal(_FILE_ROWS)}, feed)")
        self._table = Table(
            spark, new_scratch_path(spark, "export_records"), partitioning=by_feed
        )
        self._table.replace(_split_records(export_files.audit_files(files_df), feeds))
        self._rows = self._table.read()

    @cached_property
    def completeness(self) -> DataFrame:
        """The availability of each expected feed in each drop."""
        return export_files.completeness(self._table.read([_FILE_ROWS]))

    def failures(self, *, strict: bool = False) -> DataFrame:
        """Return all validation failures. A missing column is reported once, as record 0.

        Args:
            strict: Raise ``DataQualityError`` if any check fails.
        """
        failures = _find_failed_cells(self._rows, _FAILED_CHECK)
        keyed_feeds = [
            feed
            for feed, fields in self._fields.items()
            if any(f.unique for f in fields)
        ]
        if keyed_feeds:
            failures = failures.unionByName(
                _find_duplicate_values(self._table.read(keyed_feeds))
            )
        if strict and (
            counts := failures.groupBy("column_name", "check_name").count().collect()
        ):
            summary = "; ".join(
                f"{column} {check} ({n})" for column, check, n in sorted(counts)
            )
            raise DataQualityError(
                f"The exports break their declared schemas: {summary}"
            )
        return failures

    def outcomes(self, failures: DataFrame) -> DataFrame:
        """Return each file's load outcome given ``failures``. Files are never partially loaded."""
        files_df = self._rows.groupBy("file_path", "drop_id", "feed", "verdict").agg(
            *aliased_columns(
                record_count="bigint(max(IF(positions IS NULL, NULL, record_number)))"
            )
        )
        failure_counts_df = failures.groupBy("file_path").agg(
            *aliased_columns(failures="count(*)")
        )
        drops_df = self.completeness.selectExpr(
            "drop_id", "is_drop_complete"
        ).distinct()
        return lookup_join(
            files_df.join(failure_counts_df, "file_path", "left"), drops_df, "drop_id"
        ).selectExpr(
            "file_path",
            "drop_id",
            "feed",
            f"""CASE WHEN verdict <> 'ok' THEN 'bad_file'
                     WHEN NOT {is_in("feed", self._fields)} THEN 'unknown_feed'
                     WHEN NOT is_drop_complete THEN 'incomplete_drop'
                     WHEN failures > 0 THEN 'invalid'
                     WHEN record_count = 0 THEN 'no_records'
                     ELSE 'loaded' END AS outcome""",
            "record_count",
            "IF(record_count IS NULL, NULL, coalesce(failures, 0)) AS failure_count",
        )

    def loaded_rows(
        self, feed: str, outcomes_df: DataFrame, **type_overrides: str
    ) -> DataFrame:
        """Return the records of a feed's loaded files, cast to its schema, with ``drop_id``.

        Args:
            type_overrides: Per-column type overrides, cast directly from the raw strings.
        """
        # Rejected files are usually few enough to broadcast, which avoids shuffling the records.
        rejected_df = outcomes_df.where(
            f"feed = {literal(feed)} AND outcome <> 'loaded'"
        )
        records_df = lookup_join(
            self._table.read([feed]), rejected_df, "file_path", how="left_anti"
        )
        types = {
            field.name: field.data_type for field in self._fields[feed]
        } | type_overrides
        return records_df.selectExpr(
            "drop_id",
            *(
                f"try_cast(cells[{i}] AS {types[name]}) AS {name}"
                for i, name in enumerate(types)
            ),
        )


def read_feed(files_df: DataFrame, feed: str, **type_overrides: str) -> DataFrame:
    """Return one feed's loadable records without parsing other feeds or writing landing tables."""
    exports = ParsedExports(files_df, [feed])
    return exports.loaded_rows(
        feed, exports.outcomes(exports.failures()), **type_overrides
    )


def _split_records(audited: DataFrame, feeds: Collection[str]) -> DataFrame:
    """Return a metadata row (record 0) for every file, plus one row per parsed data record.

    ``cells`` holds a record's fields in schema order. ``positions`` holds the 1-based position of
    each schema column in the file, or 0 if the column is missing.
    """
    should_parse = f"verdict = 'ok' AND {is_in('feed', feeds)}"
    split_fn = _split_values if "file_bytes" in audited.columns else _split_real_files
    return split_fn(audited, should_parse).selectExpr(
        *_FILE_METADATA_COLUMNS,
        "positions",
        "record_number",
        "transform(positions, position -> nullif(get(fields, position - 1), '')) AS cells",
    )


def _split_values(audited: DataFrame, is_parsed: str) -> DataFrame:
    def explode_records(files_df: DataFrame) -> DataFrame:
        text_expr = f"IF({is_parsed}, string(file_bytes), NULL)"
        text_df = files_df.selectExpr(
            *_FILE_METADATA_COLUMNS, f"{pushdown_barrier(text_expr)} AS text"
        )
        with_header_df = text_df.selectExpr(
            "*", f"{pushdown_barrier(parsing.parse_csv_header('text'))} AS header"
        )
        records_expr = f"coalesce({parsing.split_csv_records('text')}, array(''))"
        return with_header_df.selectExpr(
            *_FILE_METADATA_COLUMNS, "text", _HEADER_POSITIONS
        ).selectExpr(
            "* EXCEPT (text)", f"posexplode({records_expr}) AS (record_number, record)"
        )

    is_large = f"size_bytes > {_LARGE_FILE_BYTES}"
    small_df = explode_records(spread(audited.where(f"({is_large}) IS NOT TRUE")))
    # Only record boundary detection has to run in the task that holds the file. Repartition large
    # files into chunks to parallelize the remaining work.
    chunk_id = expr(f"record_number DIV {_RECORDS_PER_CHUNK}")
    records_df = small_df.union(
        explode_records(audited.where(is_large)).repartition("file_path", chunk_id)
    )
    return records_df.selectExpr(
        "*", f"{pushdown_barrier(parsing.parse_csv_fields('record'))} AS fields"
    )


def _split_real_files(audited: DataFrame, is_parsed: str) -> DataFrame:
    records_df = materialize(read_records(audited.where(is_parsed)), "export_lines")
    offsets_df = records_df.groupBy("file_key").agg(
        *aliased_columns(header_place="min(place)")
    )
    header_expr = (
        f"IF({is_parsed}, {parsing.parse_csv_header('first_line || chr(10)')}, NULL)"
    )
    with_header_df = audited.selectExpr(
        "*", f"{pushdown_barrier(header_expr)} AS header"
    )
    files_df = with_header_df.selectExpr(
        *_FILE_METADATA_COLUMNS, "file_key", _HEADER_POSITIONS
    )
    numbered_df = lookup_join(
        records_df, files_df.join(offsets_df, "file_key"), "file_key"
    ).selectExpr("*", "place - header_place AS record_number")
    metadata_df = files_df.selectExpr("*", "0L AS record_number")
    return numbered_df.where("record_number > 0").unionByName(
        metadata_df, allowMissingColumns=True
    )


def _find_failed_cells(records_df: DataFrame, check: str) -> DataFrame:
    """Return cells where ``check`` (SQL over ``field``, ``index`` and ``value``) names a failure.

    Cells are validated within their row, and only the failures are exploded into separate rows.
    """
    checked_cells = f"""
        transform({_FIELDS}, (field, index) -> transform(array(cells[index]), value ->
            struct(field.name AS column_name, {check} AS check_name, value AS failure_value))[0])"""
    return records_df.where("positions IS NOT NULL").selectExpr(
        "file_path",
        "bigint(record_number) AS record_number",
        f"inline(filter({checked_cells}, cell -> cell.check_name IS NOT NULL))",
    )


def _find_duplicate_values(records_df: DataFrame) -> DataFrame:
    is_key = "field.unique AND record_number > 0 AND value IS NOT NULL"
    candidates_df = _find_failed_cells(records_df, f"IF({is_key}, 'unique', NULL)")
    key_columns = ["failure_value", "file_path", "column_name"]
    duplicates_df = candidates_df.groupBy(*key_columns).count().where("count > 1")
    return lookup_join(candidates_df, duplicates_df, *key_columns, how="left_semi")
