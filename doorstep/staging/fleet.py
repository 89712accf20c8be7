"""Staging for driver rosters and delivery attempts, removing duplicates caused by resends."""

from pyspark.sql import DataFrame

from doorstep.functions.sql import aliased_columns
from doorstep.operators.picks import get_latest_rows


def rosters(raw_df: DataFrame) -> DataFrame:
    """Return one row per driver and roster snapshot."""
    return _rename_driver_columns(raw_df).distinct()


def drivers(raw_df: DataFrame) -> DataFrame:
    """Return the latest roster record for each driver."""
    return get_latest_rows(_rename_driver_columns(raw_df), ["driver_id"], "snapshot_at")


def attempts(raw_df: DataFrame) -> DataFrame:
    """Return one row per attempt, including invalid attempts."""
    return deduplicate_attempts_with_counts(raw_df).drop("copies")


def deduplicate_attempts_with_counts(raw_df: DataFrame) -> DataFrame:
    """Return one row per attempt, with its number of occurrences in the feed as ``copies``.

    Duplicates match on every column except ``synced_at``, so those columns form the grouping key.
    Spark can then use a hash aggregate instead of sorting, and push filters on them to the scan.
    """
    key_columns = [name for name in raw_df.columns if name != "synced_at"]
    return raw_df.groupBy(*key_columns).agg(
        *aliased_columns(synced_at="min(synced_at)", copies="count(*)")
    )


def _rename_driver_columns(raw_df: DataFrame) -> DataFrame:
    return raw_df.selectExpr(
        "driver_id",
        "full_name AS driver_name",
        "vehicle_type",
        "zone_id AS home_zone_id",
        "hire_date",
        "driver_status",
        "snapshot_at",
    )
