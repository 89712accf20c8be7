"""File-level validation of shop exports, run before any records are parsed."""

from pyspark.sql import DataFrame

from doorstep.errors import DataQualityError
from doorstep.functions.sql import literal, aliased_columns
from doorstep.ingestion.feeds import FEEDS

_IS_CSV = r"(file_path RLIKE r'(?i)\.csv\z')"


def require_csv_files(files_df: DataFrame) -> None:
    """Raise if there are no CSV files, which indicates a bad export or source path."""
    if files_df.where(_IS_CSV).isEmpty():
        raise DataQualityError("There is no CSV file among the source files")


def audit_files(files_df: DataFrame) -> DataFrame:
    """Add each file's ``size_bytes`` and ``verdict`` (``ok`` or the first failed check)."""
    if "file_bytes" in files_df.columns:
        files_df = files_df.selectExpr(
            "*",
            "bigint(length(file_bytes)) AS size_bytes",
            "is_valid_utf8(string(file_bytes)) AS is_utf8",
            r"substring_index(string(file_bytes), '\n', 1) AS first_line",
        )
    return files_df.selectExpr(
        "*",
        rf"""CASE WHEN size_bytes IS NULL THEN 'unreadable'
                  WHEN NOT {_IS_CSV} THEN 'bad_extension'
                  WHEN size_bytes = 0 THEN 'empty'
                  WHEN NOT is_utf8 THEN 'bad_encoding'
                  WHEN btrim(first_line, ' \t\r') <> '' THEN 'ok'
                  ELSE 'blank_header' END AS verdict""",
    )


def completeness(audited_df: DataFrame) -> DataFrame:
    """Classify each expected feed in each drop as ``present``, ``broken`` or ``absent``."""
    feed_aggregates = ", ".join(
        f"""struct({feed} AS feed,
                   count_if(feed = {feed}) AS file_count,
                   bool_or(feed = {feed} AND verdict = 'ok') AS is_usable)"""
        for feed in map(literal, FEEDS)
    )
    drops_df = audited_df.groupBy("drop_id").agg(
        *aliased_columns(feeds=f"array({feed_aggregates})")
    )
    return drops_df.selectExpr("*", "inline(feeds)").selectExpr(
        "drop_id",
        "feed",
        "file_count",
        """CASE WHEN is_usable THEN 'present'
                WHEN file_count > 0 THEN 'broken'
                ELSE 'absent' END AS feed_state""",
        "NOT array_contains(feeds.is_usable, false) AS is_drop_complete",
    )
