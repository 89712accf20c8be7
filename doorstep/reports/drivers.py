"""Fleet and driver performance reports. Rates use summed attempts, never averaged daily rates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from doorstep.functions.dates import month_label
from doorstep.functions.measures import share
from doorstep.functions.sql import literal, aliased_columns
from doorstep.marts.attempts import ATTEMPT_DATE, FAILED, SUCCEEDED, with_driver_version
from doorstep.marts.drivers import days_covered
from doorstep.operators.joins import lookup_join
from doorstep.settings import DateRange
from doorstep.staging.weather import ZoneWeatherLoader, with_weather
from doorstep.zones.grid import with_zone

_POOLED_SUCCESS_RATE = "try_divide(sum(successful_attempts), sum(total_attempts))"


def kpi_summary(
    driver_days: DataFrame, driver_versions: DataFrame, calendar: DateRange
) -> DataFrame:
    """Compute the fleet success rate and the share of in-calendar driver versions with attempts."""
    join_keys = ["driver_id", "version_number"]
    attempt_totals = driver_days.groupBy(*join_keys).agg(
        *aliased_columns(
            total_attempts="sum(total_attempts)",
            successful_attempts="sum(successful_attempts)",
        )
    )
    per_version = driver_versions.where(f"{days_covered(calendar)} > 0").join(
        attempt_totals, join_keys, "left"
    )
    return per_version.agg(
        *aliased_columns(
            driver_success_rate=_POOLED_SUCCESS_RATE,
            driver_versions="count(*)",
            active_versions="count_if(total_attempts > 0)",
            active_driver_rate=share("total_attempts > 0"),
        )
    )


def worst(driver_days: DataFrame, min_attempts: int, top: int) -> DataFrame:
    """Rank drivers with at least ``min_attempts`` by lowest success rate across all versions."""
    return (
        driver_days.where("total_attempts > 0")
        .groupBy("driver_id")
        .agg(
            *aliased_columns(
                total_attempts="sum(total_attempts)",
                success_rate=_POOLED_SUCCESS_RATE,
                zones_per_active_day="avg(zones_covered)",
            )
        )
        .where(f"total_attempts >= {min_attempts}")
        .orderBy("success_rate", "driver_id")
        .limit(top)
    )


def drilldown(
    driver_id: str,
    attempts: DataFrame,
    driver_versions: DataFrame,
    dim_zone: DataFrame,
    load_zone_weather: ZoneWeatherLoader,
    calendar: DateRange,
) -> DataFrame:
    """Aggregate one driver's attempts by day and zone, latest first.

    Attempts without a match in every dimension are excluded.
    """
    driver_filter = f"driver_id = {literal(driver_id)}"
    driver_attempts = attempts.where(
        f"{driver_filter} AND {calendar.contains('attempt_timestamp')}"
    )
    matched_attempts = with_driver_version(
        driver_attempts, driver_versions.where(driver_filter), how="left_semi"
    )
    measures = {
        "total_attempts": "count(*)",
        "failed_attempts": f"count_if({FAILED})",
        "failure_rate": share(FAILED),
    }
    daily_stats = matched_attempts.groupBy(
        "zone_id", *aliased_columns(attempt_date=ATTEMPT_DATE)
    ).agg(*aliased_columns(**measures))
    weather = load_zone_weather(driver_attempts)
    stats_with_severity = with_weather(
        daily_stats, weather, "attempt_date", "severity", how="inner", is_excerpt=True
    )
    stats_with_zone = with_zone(
        stats_with_severity, dim_zone, "zone_label", how="inner"
    )
    report = stats_with_zone.selectExpr(
        "attempt_date", "zone_label", "severity", *measures
    )
    return report.orderBy(desc("attempt_date"), "zone_label")


def daily_orders(raw_attempts: DataFrame, orders: DataFrame) -> DataFrame:
    """Count the distinct orders handled, delivered and failed per driver and working day."""
    handled_orders = (
        raw_attempts.where("driver_id IS NOT NULL")
        .groupBy("driver_id", *aliased_columns(attempt_date=ATTEMPT_DATE), "order_id")
        .agg(
            *aliased_columns(
                was_delivered=f"bool_or({SUCCEEDED})", has_failed=f"bool_or({FAILED})"
            )
        )
    )
    outcomes = orders.selectExpr("order_id", "is_breach", "transit_days")
    per_day = lookup_join(handled_orders, outcomes, "order_id").groupBy(
        "driver_id", "attempt_date"
    )
    return per_day.agg(
        *aliased_columns(
            orders_handled="count(*)",
            orders_delivered="count_if(was_delivered)",
            orders_failed="count_if(has_failed)",
            orders_late="count_if(was_delivered AND is_breach)",
            avg_transit_days="avg(transit_days) FILTER (WHERE was_delivered)",
        )
    )


def hiring_trend(drivers: DataFrame) -> DataFrame:
    """Count staged drivers by hire month and vehicle type, with the monthly total on each row."""
    hires = drivers.groupBy(
        *aliased_columns(hire_month=month_label("hire_date")), "vehicle_type"
    ).agg(*aliased_columns(driver_count="count(*)"))
    return hires.selectExpr(
        "*", "sum(driver_count) OVER (PARTITION BY hire_month) AS month_driver_count"
    ).orderBy("hire_month", "vehicle_type")
