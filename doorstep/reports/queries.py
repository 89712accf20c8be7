"""Report entry points. ``source`` is a built warehouse or a directory of raw tables.

Rankings exclude groups below a minimum sample size, whose rates would be mostly noise.
"""

from pyspark.sql import DataFrame, SparkSession

from doorstep.plans.warehouse import open_models
from doorstep.reports import attempts, drivers, orders, weather, zones


def order_kpi_summary(spark: SparkSession, source: str) -> DataFrame:
    """Report volume, completion, breach rate, durations and cancellations for the clean window."""
    models = open_models(spark, source)
    return orders.kpi_summary(models.order_outcomes, models.settings)


def monthly_order_trend(spark: SparkSession, source: str) -> DataFrame:
    """Report order volume, completion, breach rate and durations by purchase month."""
    models = open_models(spark, source)
    return orders.monthly_trend(models.order_outcomes, models.settings)


def lifecycle_stage_durations(spark: SparkSession, source: str) -> DataFrame:
    """Report the mean, median and p90 duration and the late rate for each order stage."""
    return orders.stage_durations(open_models(spark, source).order_outcomes)


def approx_lead_time_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the p50, p90 and p95 delivery lead time per state and month."""
    models = open_models(spark, source).with_one_point_scan()
    return orders.lead_time_percentiles(models.zoned_orders, models.zone_centroids)


def daily_order_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Report open, in-transit and overdue order counts and mean backlog age per state and day."""
    models = open_models(spark, source).with_one_point_scan()
    return orders.backlog(
        models.zoned_orders, models.zone_centroids, models.settings.calendar
    )


def zone_breach_ranking(
    spark: SparkSession, source: str, min_orders: int = 30, top: int = 20
) -> DataFrame:
    """Rank zones by highest late-delivery rate in the clean window."""
    models = open_models(spark, source).with_one_point_scan()
    return orders.zone_breach_ranking(
        models.zoned_orders, models.zone_centroids, models.settings, min_orders, top
    )


def state_quarter_breaches(
    spark: SparkSession, source: str, min_orders: int = 101, top: int = 10
) -> DataFrame:
    """Find the (state, quarter) pairs with the highest late-delivery rate."""
    models = open_models(spark, source).with_one_point_scan()
    return orders.state_quarter_breaches(
        models.zoned_orders,
        models.zone_centroids,
        models.settings.clean_window,
        min_orders,
        top,
    )


def zone_breach_hotspots(
    spark: SparkSession, source: str, min_orders: int = 51, top: int = 20
) -> DataFrame:
    """Find the zones with the most late deliveries, as a starting point for a drill-down."""
    models = open_models(spark, source).with_one_point_scan()
    return orders.breach_hotspots(
        models.zoned_orders, models.dim_zone, models.settings.calendar, min_orders, top
    )


def zone_weather_drilldown(
    spark: SparkSession, source: str, zone_label: str | None = None
) -> DataFrame:
    """Break down one zone's late deliveries by weather severity.

    Defaults to the zone with the most late deliveries.
    """
    models = open_models(spark, source).with_one_point_scan()
    candidate_zones = models.dim_zone
    if zone_label is not None:
        candidate_zones = candidate_zones.where(
            candidate_zones.zone_label == zone_label
        )
    return weather.zone_drilldown(
        models.zoned_orders,
        models.stage_weather,
        models.rated_weather,
        candidate_zones,
        models.settings.calendar,
    )


def zone_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile every active zone by order volume, attempt failures and driver workload."""
    models = open_models(spark, source).with_one_point_scan()
    return zones.profile(models.orders_per_zone, models.stage_attempts, models.dim_zone)


def zone_driver_coverage(spark: SparkSession, source: str, top: int = 10) -> DataFrame:
    """Compare orders, home-zone drivers and address density in the highest-volume staffed zones."""
    models = open_models(spark, source).with_one_point_scan()
    return zones.driver_coverage(
        models.orders_per_zone, models.stage_drivers, models.zone_centroids, top
    )


def attempt_kpi_summary(spark: SparkSession, source: str) -> DataFrame:
    """Report attempt volume, first-attempt success, attempts per order and the failure rate."""
    columns = ("order_id", "attempt_number", "attempt_status")
    return attempts.build_kpi_summary(
        open_models(spark, source).attempt_columns(*columns)
    )


def repeat_attempt_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Report the distribution of attempts per order and the share of orders with more than one."""
    return attempts.repeat_distribution(
        open_models(spark, source).attempt_columns("order_id")
    )


def failed_reason_mix(spark: SparkSession, source: str) -> DataFrame:
    """Count failures per reason and compare each reason category with its target share."""
    models = open_models(spark, source)
    return attempts.reason_mix(
        models.bridge_order_failed_reason, models.dim_failed_reason
    )


def failed_reason_order_impact(spark: SparkSession, source: str) -> DataFrame:
    """Allocate order value, late orders and undelivered orders across failure reasons."""
    models = open_models(spark, source)
    return attempts.reason_impact(
        models.bridge_order_failed_reason,
        models.order_outcomes,
        models.order_item_totals,
        models.dim_failed_reason,
    )


def repeated_failure_patterns(spark: SparkSession, source: str) -> DataFrame:
    """Report whether orders with repeated failures fail for the same reason or different ones."""
    return attempts.failure_patterns(
        open_models(spark, source).bridge_order_failed_reason
    )


def approx_zone_month_reach(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct order and driver counts per zone and month."""
    return attempts.approx_zone_month_distinct_counts(
        open_models(spark, source).raw("delivery_attempts")
    )


def driver_kpi_summary(spark: SparkSession, source: str) -> DataFrame:
    """Report the fleet's pooled success rate and the share of driver versions with attempts."""
    models = open_models(spark, source)
    return drivers.kpi_summary(
        models.driver_work_days, models.driver_versions, models.settings.calendar
    )


def worst_drivers(
    spark: SparkSession, source: str, min_attempts: int = 101, top: int = 20
) -> DataFrame:
    """Rank high-volume drivers by lowest success rate, with their average zones per active day."""
    return drivers.worst(open_models(spark, source).driver_work_days, min_attempts, top)


def driver_drilldown(
    spark: SparkSession, source: str, driver_id: str = "DRV0126"
) -> DataFrame:
    """Break down one driver's attempts and failures by day, zone and weather severity."""
    models = open_models(spark, source)
    return drivers.drilldown(
        driver_id,
        models.stage_attempts,
        models.driver_versions,
        models.dim_zone,
        models.rated_weather_of,
        models.settings.calendar,
    )


def driver_daily_orders(spark: SparkSession, source: str) -> DataFrame:
    """Report the orders that each driver handled, delivered and failed per working day."""
    models = open_models(spark, source)
    return drivers.daily_orders(models.raw("delivery_attempts"), models.order_outcomes)


def driver_hiring_trend(spark: SparkSession, source: str) -> DataFrame:
    """Count hired drivers by month and vehicle type."""
    return drivers.hiring_trend(open_models(spark, source).stage_drivers)


def weather_delivery_impact(spark: SparkSession, source: str) -> DataFrame:
    """Compare transit time, breach rate and attempt failure rate across weather severities."""
    models = open_models(spark, source)
    return weather.delivery_impact(
        models.zoned_orders, models.stage_attempts, models.rated_weather
    )


def failures_by_weather_and_state(spark: SparkSession, source: str) -> DataFrame:
    """Report the attempt failure rate by weather severity and state."""
    models = open_models(spark, source)
    delivery_attempts = models.attempt_columns(
        "zone_id", "attempt_timestamp", "attempt_status"
    )
    return weather.failures_by_state(
        delivery_attempts, models.rated_weather, models.zone_centroids
    )


def worst_first_attempt_zones(
    spark: SparkSession, source: str, min_orders: int = 51, top: int = 10
) -> DataFrame:
    """Find the (zone, weather severity) pairs with the lowest first-attempt success rate."""
    models = open_models(spark, source)
    return weather.worst_first_attempts(
        models.stage_attempts, models.rated_weather, models.dim_zone, min_orders, top
    )


def approx_weather_thresholds(spark: SparkSession, source: str) -> DataFrame:
    """Estimate per-zone heat and rain thresholds, for histories too large for exact percentiles."""
    return weather.approx_thresholds(open_models(spark, source).stage_weather)


def zone_temperature_pivot(
    spark: SparkSession, source: str, zone_count: int = 3
) -> DataFrame:
    """Pivot daily maximum temperatures for the densest zones to check weather data coverage."""
    models = open_models(spark, source)
    return weather.temperature_pivot(
        models.raw("weather_daily"), models.zone_centroids, zone_count
    )
