"""Weather impact reports. Orders and attempts on days without weather data are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from doorstep.functions.measures import approx_percentiles, share
from doorstep.functions.sql import array_of, literal, aliased_columns
from doorstep.marts.attempts import ATTEMPT_DATE, FAILED
from doorstep.reports.attempts import FIRST_ATTEMPT_MEASURES
from doorstep.settings import DateRange
from doorstep.sources.scratch import materialize
from doorstep.staging.weather import ZONE_DAY, with_weather, zone_days
from doorstep.zones.grid import with_zone

SEVERITY_DISPLAY_ORDER = ("High", "Medium", "Low", "Unknown")


def delivery_impact(
    orders: DataFrame, attempts: DataFrame, rated_weather: DataFrame
) -> DataFrame:
    """Compute transit time, breach rate and attempt failure rate by weather severity."""
    delivery_events = orders.where("delivered_at IS NOT NULL").selectExpr(
        "zone_id",
        "delivered_at AS moment",
        "true AS is_order",
        "transit_days",
        "is_breach",
    )
    attempt_events = attempts.selectExpr(
        "zone_id",
        "attempt_timestamp AS moment",
        "false AS is_order",
        f"{FAILED} AS has_failed",
    )
    # Union both event types before the join, so weather is classified and shuffled only once.
    events = delivery_events.unionByName(attempt_events, allowMissingColumns=True)
    per_severity = _with_severity(events, rated_weather, "moment").groupBy("severity")
    return per_severity.agg(
        *aliased_columns(
            delivered_orders="count_if(is_order)",
            avg_transit_days="avg(transit_days)",
            breach_rate=share("is_breach", among="is_order"),
            total_attempts="count_if(NOT is_order)",
            failure_rate=share("has_failed", among="NOT is_order"),
        )
    )


def failures_by_state(
    attempts: DataFrame, rated_weather: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute the attempt failure rate by weather severity and state."""
    daily_counts = attempts.groupBy("zone_id", *aliased_columns(day=ATTEMPT_DATE)).agg(
        *aliased_columns(attempts="count(*)", failures=f"count_if({FAILED})")
    )
    return (
        with_zone(
            _with_severity(daily_counts, rated_weather, "day"),
            zones,
            "dominant_state",
            how="inner",
        )
        .groupBy("severity", "dominant_state")
        .agg(
            *aliased_columns(
                total_attempts="sum(attempts)",
                failure_rate="sum(failures) / sum(attempts)",
            )
        )
    )


def worst_first_attempts(
    attempts: DataFrame,
    rated_weather: DataFrame,
    dim_zone: DataFrame,
    min_orders: int,
    top: int,
) -> DataFrame:
    """Return the (zone, severity) pairs with the lowest first-attempt success rate."""
    per_zone_severity = (
        _with_severity(attempts, rated_weather, "attempt_timestamp")
        .groupBy("zone_id", "severity")
        .agg(*aliased_columns(**FIRST_ATTEMPT_MEASURES))
        .where(f"total_orders >= {min_orders}")
    )
    return (
        with_zone(per_zone_severity, dim_zone, "zone_label", how="inner")
        .selectExpr("zone_label", "severity", *FIRST_ATTEMPT_MEASURES)
        .orderBy("first_attempt_success_rate", "zone_label", "severity")
        .limit(top)
    )


def zone_drilldown(
    orders: DataFrame,
    staged_weather: DataFrame,
    rated_weather: DataFrame,
    dim_zone: DataFrame,
    calendar: DateRange,
) -> DataFrame:
    """Break down late deliveries by severity for the zone in ``dim_zone`` with the most breaches.

    The zone is selected eagerly, using only the join keys of ``staged_weather``. ``rated_weather``
    is then filtered so that severity is computed for that zone only.
    """
    count_columns = aliased_columns(
        total_orders="count(*)", total_breaches="count_if(is_breach)"
    )
    sum_columns = aliased_columns(
        total_orders="sum(total_orders)", total_breaches="sum(total_breaches)"
    )
    delivered = orders.where(calendar.contains("delivered_at"))
    daily_counts = delivered.groupBy(
        "zone_id", *aliased_columns(weather_date="date(delivered_at)")
    ).agg(*count_columns)
    matched_days = daily_counts.join(
        staged_weather.select(*ZONE_DAY).hint("merge"), list(ZONE_DAY), "left_semi"
    )
    daily_counts = materialize(
        with_zone(matched_days, dim_zone, "zone_label", how="inner"), "delivery_days"
    )
    per_zone = daily_counts.groupBy("zone_id", "zone_label").agg(*sum_columns)
    worst_zone = per_zone.orderBy(desc("total_breaches"), "zone_label").first()
    zone_filter = f"zone_id = {literal(worst_zone and worst_zone.zone_id)}"
    worst_zone_days = daily_counts.where(zone_filter).join(
        rated_weather.where(zone_filter), list(ZONE_DAY)
    )
    per_severity = worst_zone_days.groupBy("severity", "zone_label").agg(*sum_columns)
    report = per_severity.selectExpr(
        "severity",
        "zone_label",
        f"int(array_position({array_of(SEVERITY_DISPLAY_ORDER)}, severity)) AS severity_rank",
        "total_orders",
        "total_breaches",
        "total_breaches / total_orders AS breach_rate",
    )
    return report.orderBy("severity_rank").limit(len(SEVERITY_DISPLAY_ORDER))


def approx_thresholds(weather: DataFrame) -> DataFrame:
    """Estimate per-zone heat and rain severity thresholds with bounded-size quantile sketches."""
    return weather.groupBy("zone_id").agg(
        *aliased_columns(
            n_observations="count(*)",
            **approx_percentiles("temp_avg_c", temp_p90=0.90, temp_p95=0.95),
            **approx_percentiles("precipitation_mm", rain_p90=0.90, rain_p95=0.95),
        )
    )


def temperature_pivot(
    raw_weather: DataFrame, zones: DataFrame, zone_count: int
) -> DataFrame:
    """Pivot daily maximum temperatures by zone, for the densest zones with weather data."""
    zones_with_weather = zones.join(
        raw_weather.select("zone_id").distinct(), "zone_id", "left_semi"
    )
    densest_zones = zones_with_weather.orderBy(desc("point_count"), "zone_id").limit(
        zone_count
    )
    sorted_ids_expr = "sort_array(collect_list(struct(-point_count, zone_id))).zone_id"
    ranked_zones = densest_zones.selectExpr(f"{sorted_ids_expr} AS ids").selectExpr(
        "ids", "explode(ids) AS zone_id"
    )
    daily_weather = zone_days(with_zone(raw_weather, densest_zones, how="left_semi"))
    readings = with_zone(
        daily_weather.where("temp_max_c IS NOT NULL"), ranked_zones, "ids"
    )
    id_exprs = {
        f"zone_{index + 1}": f"get(ids, {index})" for index in range(zone_count)
    }
    pivot_exprs = {
        f"{prefix}_id": f"max({id_expr})" for prefix, id_expr in id_exprs.items()
    } | {
        f"{prefix}_temp_max_c": f"max(temp_max_c) FILTER (WHERE zone_id = {id_expr})"
        for prefix, id_expr in id_exprs.items()
    }
    return (
        readings.groupBy("weather_date")
        .agg(*aliased_columns(**pivot_exprs))
        .orderBy("weather_date")
    )


def _with_severity(
    df: DataFrame, rated_weather: DataFrame, time_column: str
) -> DataFrame:
    return with_weather(df, rated_weather, time_column, "severity", how="inner")
