"""The date, zone, weather and failure-reason dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from doorstep.domain import NEUTRAL, REASON_CATEGORIES, WEATHER_READINGS
from doorstep.functions.dates import each_day, is_weekend
from doorstep.functions.keys import date_key, surrogate_key, weather_key
from doorstep.functions.measures import round_for_comparison
from doorstep.functions.sql import array_of, literal, unpivot
from doorstep.operators.key_sets import filter_by_key_bitmap
from doorstep.settings import DateRange, Settings
from doorstep.sources.scratch import materialize
from doorstep.staging.weather import ZONE_DAY
from doorstep.zones.grid import with_zone

# Per-zone temperature and precipitation percentile thresholds for medium and high severity.
SEVERITY_FRACTIONS = (0.90, 0.95)
# With fewer days than this, a zone's percentiles are too unreliable to classify severity.
MIN_OBSERVATIONS = 30


def dim_date(
    holidays: DataFrame, campaigns: DataFrame, settings: Settings
) -> DataFrame:
    """Build the date dimension: one row per day, with its holiday, campaign and impact tiers."""
    calendar = settings.calendar
    days = holidays.sparkSession.sql(
        f"SELECT explode({each_day(literal(calendar.first), literal(calendar.last))}) AS full_date"
    )
    for seed, date_column in ((holidays, "holiday_date"), (campaigns, "event_date")):
        # Safe to broadcast: a seed table has at most one row per calendar day.
        lookup = broadcast(seed.where(calendar.contains(date_column)))
        days = days.join(lookup, expr(f"full_date = {date_column}"), "left")
    return days.selectExpr(
        f"{date_key('full_date', calendar)} AS date_key",
        "full_date",
        "dayofweek(full_date) - 1 AS day_of_week",
        "month(full_date) AS month",
        "quarter(full_date) AS quarter",
        "year(full_date) AS year",
        f"{is_weekend('full_date')} AS is_weekend",
        "holiday_date IS NOT NULL AS is_holiday",
        "local_name AS holiday_name",
        f"coalesce(holiday_impact_tier, {literal(NEUTRAL)}) AS holiday_impact_tier",
        "event_date IS NOT NULL AS is_commercial_event",
        "event_name",
        f"coalesce(event_tier, {literal(NEUTRAL)}) AS event_tier",
        f"{settings.clean_window.contains('full_date')} AS is_clean_window",
    )


def dim_zone(zones: DataFrame) -> DataFrame:
    """Build the zone dimension with a key and label, e.g. ``AV-0007`` for a state's seventh zone."""
    # The window size is bounded by the number of grid cells in the service area.
    zone_number = "row_number() OVER (PARTITION BY dominant_state ORDER BY zone_id)"
    return zones.selectExpr(
        "zone_id",
        f"{surrogate_key('zone_id')} AS zone_key",
        "centroid_lat",
        "centroid_lng",
        "point_count",
        "dominant_state",
        f"format_string('%s-%04d', dominant_state, {zone_number}) AS zone_label",
    )


def with_weather_severity(weather: DataFrame) -> DataFrame:
    """Add a ``severity`` to each staged zone-day, based on that zone's percentiles.

    If a zone's 95th percentile of precipitation is 0, every day with a reading meets the threshold.
    """
    # Staged weather has one row per zone and day, so the number of days bounds the window size.
    zone_window = "OVER (PARTITION BY zone_id)"
    fractions = array_of(SEVERITY_FRACTIONS)
    with_percentiles = weather.selectExpr(
        "*",
        f"count(*) {zone_window} AS n_observations",
        f"percentile(temp_avg_c, {fractions}) {zone_window} AS heat",
        f"percentile(precipitation_mm, {fractions}) {zone_window} AS rain",
    )
    is_medium, is_high = (
        f"""temp_avg_c >= {round_for_comparison(f"heat[{level}]")}
            OR precipitation_mm >= {round_for_comparison(f"rain[{level}]")}"""
        for level in range(len(SEVERITY_FRACTIONS))
    )
    return with_percentiles.selectExpr(
        "* EXCEPT (heat, rain)",
        f"""CASE WHEN n_observations < {MIN_OBSERVATIONS} THEN 'Unknown'
                 WHEN {is_high} THEN 'High'
                 WHEN {is_medium} THEN 'Medium'
                 ELSE 'Low' END AS severity""",
    )


def dim_weather(
    classified_weather: DataFrame, zones: DataFrame, calendar: DateRange
) -> DataFrame:
    """Build the weather dimension by adding weather, zone and date keys to classified zone-days."""
    return with_zone(classified_weather, zones, "zone_key").selectExpr(
        *ZONE_DAY,
        f"{weather_key(*ZONE_DAY)} AS weather_key",
        "zone_key",
        f"{date_key('weather_date', calendar)} AS date_key",
        *WEATHER_READINGS,
        "n_observations",
        "severity",
    )


def filter_referenced_weather(
    weather: DataFrame, orders: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Filter weather to zone-days with a delivery or attempt, the only ones dashboards can join to."""
    delivery_days = orders.selectExpr("zone_id", "date(delivered_at) AS weather_date")
    attempt_days = attempts.selectExpr(
        "zone_id", "date(attempt_timestamp) AS weather_date"
    )
    zone_days = materialize(delivery_days.union(attempt_days).distinct(), "zone_days")
    # Force a sort-merge join: the zone-days compress so well that Spark would otherwise broadcast
    # millions of rows based on their file size.
    return filter_by_key_bitmap(weather, zone_days, ZONE_DAY).join(
        zone_days.hint("merge"), list(ZONE_DAY), "left_semi"
    )


def filter_weather_by_fact_keys(
    weather: DataFrame, orders: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Filter weather to the rows referenced by the foreign keys of incrementally merged facts.

    In those facts, closed orders have no key for late-arriving weather.
    """
    keys = attempts.select("weather_key").union(orders.select("delivery_weather_key"))
    candidates = filter_by_key_bitmap(weather, keys, ["weather_key"])
    return candidates.join(keys.distinct(), "weather_key", "left_semi").select(
        *weather.columns
    )


def dim_failed_reason(spark: SparkSession) -> DataFrame:
    """Build the failure-reason dimension."""
    categories = {
        reason: literal(category) for reason, category in REASON_CATEGORIES.items()
    }
    reasons = spark.sql(f"SELECT {unpivot(categories)} AS (failed_reason_id, category)")
    return reasons.selectExpr(
        "*", f"{surrogate_key('failed_reason_id')} AS failed_reason_key"
    )
