"""Check driver versions for overlaps and missing days, and reconcile facts with their sources."""

from pyspark.sql import DataFrame

from doorstep.errors import DataQualityError
from doorstep.functions.sql import literal, aliased_columns, unpivot
from doorstep.marts.attempts import SUCCEEDED
from doorstep.marts.drivers import END_OF_TIME, days_covered
from doorstep.operators.frames import union_all
from doorstep.operators.intervals import find_overlapping_pairs
from doorstep.operators.joins import lookup_join
from doorstep.settings import DateRange


def find_history_overlaps(history: DataFrame) -> DataFrame:
    """Return version pairs that overlap when their validity timestamps are truncated to dates.

    A version ends at the instant the next one starts, so after truncation both cover that day, and
    a join by date would duplicate its attempts. The driver dimension prevents this fan-out.
    """
    first_listed = history.groupBy("driver_id").agg(
        *aliased_columns(first_listed="min(valid_from)")
    )
    date_ranges = lookup_join(history, first_listed, "driver_id").selectExpr(
        "driver_id",
        "valid_from",
        "IF(valid_from = first_listed, hire_date, date(valid_from)) AS first_day",
        f"coalesce(date(valid_to), {literal(END_OF_TIME)}) AS last_day",
    )
    return find_overlapping_pairs(
        date_ranges, "driver_id", "valid_from", "first_day", "last_day"
    )


def find_version_overlaps(versions: DataFrame) -> DataFrame:
    """Return driver dimension version pairs with overlapping date ranges. Expected to be empty."""
    return find_overlapping_pairs(
        versions, "driver_id", "version_number", "row_effective_date", "row_end_date"
    )


def require_no_overlaps(versions: DataFrame) -> None:
    """Raise ``DataQualityError`` if two versions of a driver have overlapping date ranges."""
    if overlap := find_version_overlaps(versions).first():
        raise DataQualityError(
            f"Driver versions overlap, for example {overlap.asDict()}"
        )


def check_calendar_coverage(
    versions: DataFrame, driver_days: DataFrame, calendar: DateRange
) -> DataFrame:
    """Check each version's daily fact row count, and that its driver has one current version."""
    actual = driver_days.groupBy("driver_id", "version_number").agg(
        *aliased_columns(days="count(*)", active="count_if(is_active_day)")
    )
    expected = versions.selectExpr(
        "*", "count_if(is_current) OVER (PARTITION BY driver_id) AS current_versions"
    )
    comparison = expected.join(
        actual, ["driver_id", "version_number"], "left"
    ).selectExpr(
        "driver_id",
        "version_number",
        f"{days_covered(calendar)} AS expected_days",
        "coalesce(days, 0) AS actual_days",
        "coalesce(active, 0) AS active_days",
        "current_versions",
    )
    return comparison.selectExpr(
        "*", "actual_days = expected_days AND current_versions = 1 AS passed"
    )


def reconcile_facts(
    raw_attempts: DataFrame,
    versions: DataFrame,
    attempt_fact: DataFrame,
    driver_days: DataFrame,
    calendar: DateRange,
) -> DataFrame:
    """Reconcile the attempt and driver facts with their inputs to find dropped or duplicated rows.

    Attempts dated outside the calendar have no row in the daily driver fact, so the last two checks
    differ by exactly those attempts.
    """

    def compute_metrics(df: DataFrame, value_column: str, **checks: str) -> DataFrame:
        return df.selectExpr(f"{unpivot(checks)} AS (check_name, {value_column})")

    id_count = "count(DISTINCT attempt_id)"
    metrics = [
        compute_metrics(
            attempt_fact, "fact", attempt_rows="count(*)", attempt_ids=id_count
        ),
        compute_metrics(
            raw_attempts, "source", attempt_rows=id_count, attempt_ids=id_count
        ),
        compute_metrics(
            driver_days,
            "fact",
            driver_day_rows="count(*)",
            driver_day_attempts="sum(total_attempts)",
            driver_day_successes="sum(successful_attempts)",
        ),
        compute_metrics(
            versions, "source", driver_day_rows=f"sum({days_covered(calendar)})"
        ),
        compute_metrics(
            attempt_fact.where("driver_key IS NOT NULL"),
            "source",
            driver_day_attempts="count(*)",
            driver_day_successes=f"count_if({SUCCEEDED})",
        ),
    ]
    totals = aliased_columns(
        fact_value="coalesce(sum(fact), 0)", source_value="coalesce(sum(source), 0)"
    )
    comparison = union_all(metrics).groupBy("check_name").agg(*totals)
    return comparison.selectExpr(
        "*",
        "fact_value - source_value AS difference",
        "fact_value = source_value AS passed",
    )
