"""The attempt fact table (one row per delivery attempt) and the failure-reason bridge table."""

from pyspark.sql import DataFrame

from doorstep.domain import REASON_CATEGORIES
from doorstep.functions.keys import date_key, surrogate_key, weather_key
from doorstep.functions.sql import aliased_columns, is_in
from doorstep.operators.joins import lookup_join
from doorstep.settings import DateRange
from doorstep.staging.weather import with_weather_flag
from doorstep.zones.grid import with_zone

ATTEMPT_DATE = "date(attempt_timestamp)"
SUCCEEDED = "(attempt_status = 'success')"
FAILED = "(attempt_status = 'failed')"
HAS_KNOWN_REASON = is_in("failed_reason_id", REASON_CATEGORIES)

# Attempt count aggregates. Unrecognized statuses count only toward the total.
ATTEMPT_COUNTS = {
    "total_attempts": "count(*)",
    "successful_attempts": f"count_if({SUCCEEDED})",
    "failed_attempts": f"count_if({FAILED})",
}

# Columns that depend on the order's other attempts and change when a new attempt arrives.
ORDER_FLAGS = ("is_final_attempt", "order_attempts")

_STAGED_COLUMNS = (
    "attempt_id",
    "order_id",
    "driver_id",
    "zone_id",
    "attempt_number",
    "attempt_timestamp",
    "attempt_status",
)
FACT_COLUMNS = (
    *_STAGED_COLUMNS,
    "attempt_date_key",
    "zone_key",
    "weather_key",
    "failed_reason_key",
    "driver_key",
    "version_number",
    "is_first_attempt",
    *ORDER_FLAGS,
    "is_home_zone_driver",
)


def order_totals(attempts: DataFrame) -> DataFrame:
    """Return the highest attempt number and the attempt count for each order."""
    return attempts.groupBy("order_id").agg(
        *aliased_columns(last_number="max(attempt_number)", order_attempts="count(*)")
    )


def with_order_flags(attempts: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Flag the highest-numbered attempt of each order and add the order's attempt count.

    Uses an aggregate and a join, since a window would send all of an order's rows to one task.
    Pass ``totals`` if they can be computed from a cheaper plan than that of ``attempts``.
    """
    totals = order_totals(attempts) if totals is None else totals
    return lookup_join(attempts, totals, "order_id", how="inner").selectExpr(
        "* EXCEPT (last_number)", "attempt_number = last_number AS is_final_attempt"
    )


def with_driver_version(
    df: DataFrame,
    driver_versions: DataFrame,
    *columns: str,
    day: str = ATTEMPT_DATE,
    how: str = "left",
) -> DataFrame:
    """Add ``columns`` from the driver version effective on ``day``, using a point-in-time join."""
    effective_ranges = driver_versions.selectExpr(
        "driver_id",
        "row_effective_date AS covers_from",
        "row_end_date AS covers_to",
        *columns,
    )
    range_condition = f"{day} >= covers_from AND {day} <= covers_to"
    joined = lookup_join(
        df, effective_ranges, "driver_id", where=range_condition, how=how
    )
    return joined.drop("covers_from", "covers_to")


def with_dimension_keys(
    attempts: DataFrame,
    zones: DataFrame,
    weather: DataFrame,
    driver_versions: DataFrame,
    calendar: DateRange,
) -> DataFrame:
    """Convert staged attempts to fact rows, preserving any existing order flags and reason key.

    An attempt with no matching dimension row is kept and gets a null foreign key.
    """
    if "failed_reason_key" not in attempts.columns:
        reason_key = (
            f"IF({HAS_KNOWN_REASON}, {surrogate_key('failed_reason_id')}, NULL)"
        )
        attempts = attempts.selectExpr("*", f"{reason_key} AS failed_reason_key")
    df = with_weather_flag(attempts, weather, "attempt_timestamp")
    df = with_driver_version(
        df, driver_versions, "driver_key", "version_number", "home_zone_id"
    )
    df = with_zone(df, zones, "zone_key").selectExpr(
        "*",
        f"{date_key('attempt_timestamp', calendar)} AS attempt_date_key",
        f"IF(has_weather, {weather_key('zone_id', 'attempt_timestamp')}, NULL) AS weather_key",
        "attempt_number = 1 AS is_first_attempt",
        "home_zone_id = zone_id AS is_home_zone_driver",
    )
    return df.selectExpr(*(name for name in FACT_COLUMNS if name in df.columns))


def find_stale_attempts(
    fact: DataFrame, zones: DataFrame, weather: DataFrame, driver_versions: DataFrame
) -> DataFrame:
    """Return stored attempts whose keys ``with_dimension_keys`` would change, without the old keys.

    Zones and weather are append-only, so only attempts missing one of those keys are checked there.
    """
    missing_keys = fact.where("weather_key IS NULL OR zone_key IS NULL")
    missing_keys = with_weather_flag(missing_keys, weather, "attempt_timestamp")
    newly_matched = with_zone(missing_keys, zones, "true AS has_zone").where(
        "weather_key IS NULL AND has_weather OR zone_key IS NULL AND has_zone"
    )
    version_changed = with_driver_version(
        fact, driver_versions, "version_number AS due", "home_zone_id"
    ).where(
        "NOT (version_number <=> due AND is_home_zone_driver <=> (home_zone_id = zone_id))"
    )
    columns = [*_STAGED_COLUMNS, "failed_reason_key", *ORDER_FLAGS]
    return (
        newly_matched.select(*columns)
        .union(version_changed.select(*columns))
        .distinct()
    )


def failed_reason_bridge(attempts: DataFrame) -> DataFrame:
    """Build the bridge table, with one row per order and known reason among its failed attempts.

    An order's weights sum to 1, so order measures can be summed through the bridge without
    double counting.
    """
    failures = attempts.where(f"{FAILED} AND {HAS_KNOWN_REASON}")
    per_reason = failures.groupBy("order_id", "failed_reason_id").agg(
        *aliased_columns(
            failed_reason_key=surrogate_key("failed_reason_id"),
            occurrences="count(*)",
            first_attempt_number="min(attempt_number)",
            last_attempt_number="max(attempt_number)",
        )
    )
    # Each window partition has at most one row per known failure reason.
    return per_reason.selectExpr(
        "*", "1 / count(*) OVER (PARTITION BY order_id) AS weight"
    )
