"""End-to-end pipelines from the sources through the landing area to the warehouse, in one target."""

import logging

from pyspark.sql import DataFrame

from doorstep.functions.sql import aliased_columns
from doorstep.ingestion import loads, weather_runs
from doorstep.ingestion.landing import LandingArea
from doorstep.marts.attempts import ATTEMPT_DATE
from doorstep.operators.frames import union_all
from doorstep.plans import build
from doorstep.plans.seeds import ensure_zone_and_zip_seeds
from doorstep.plans.warehouse import MART_KEYS, Warehouse
from doorstep.session import run_concurrently
from doorstep.sources.raw import read_table
from doorstep.sources.tables import Table
from doorstep.staging.weather import ZONE_DAY

log = logging.getLogger(__name__)

# Maps each landing table to its staging view.
_STAGING_VIEW_BY_SOURCE = {
    "orders": "stage_orders",
    "order_items": "stage_order_items",
    "customers": "stage_customers",
    "geolocation": "stage_geolocation",
    "payments": "stage_payments",
    "reviews": "stage_reviews",
    "products": "stage_products",
    "sellers": "stage_sellers",
    "categories": "stage_category_names",
    "weather_daily": "stage_weather",
    "drivers": "stage_drivers",
    "delivery_attempts": "stage_attempts",
}


def land_and_build(data_dir: str, landing_area: LandingArea) -> DataFrame:
    """Ingest all sources, build the warehouse, and return staging view and mart row counts."""
    responses = read_table(landing_area.spark, data_dir, "weather_responses")
    run_concurrently(
        landing_area.spark,
        lambda: loads.ingest_all(data_dir, landing_area),
        lambda: weather_runs.land_runs(responses, landing_area),
    )
    warehouse = Warehouse(
        landing_area.spark, data_dir, landing_area.target, landing=landing_area.target
    )
    build.build_warehouse(warehouse.with_settled_drops())
    staging_counts = build.row_counts(
        {name: warehouse[view] for name, view in _STAGING_VIEW_BY_SOURCE.items()}
    )
    mart_counts = build.row_counts(
        {name: warehouse[name] for name in MART_KEYS}, "zone", "weather"
    )
    return union_all(
        [
            mart_counts.selectExpr("'mart' AS layer", "*"),
            staging_counts.selectExpr("'staging' AS layer", "*"),
        ]
    )


def backfill_weather(
    warehouse: Warehouse, max_runs: int | None, lock_minutes: float
) -> DataFrame:
    """Ingest fetch runs, write ``dim_weather`` and the next ``fetch_plan``, and return a summary."""
    spark = warehouse.spark
    landing_area = LandingArea(spark, warehouse.weather_landing, lock_minutes)
    responses = read_table(spark, warehouse.data_dir, "weather_responses")
    run_concurrently(
        spark,
        lambda: weather_runs.land_runs(responses, landing_area, max_runs),
        lambda: ensure_zone_and_zip_seeds(warehouse),
    )
    raw_weather = warehouse.raw("weather_daily")
    plan_table = Table(spark, f"{warehouse.target}/fetch_plan")
    pending_count, dim_weather = run_concurrently(
        spark,
        lambda: plan_table.replace(
            weather_runs.fetch_plan(warehouse.zone_centroids, raw_weather)
        ),
        lambda: warehouse.store("dim_weather"),
    )
    log.info(
        f"{pending_count} zone(s) remain; see {plan_table.path}"
        if pending_count
        else "The fetch is complete"
    )
    attempts = warehouse.attempt_columns("zone_id", "attempt_timestamp")
    return _summarize_backfill(
        warehouse.zone_centroids, raw_weather, dim_weather, attempts
    )


def _summarize_backfill(
    zones: DataFrame,
    raw_weather: DataFrame,
    dim_weather: DataFrame,
    attempts: DataFrame,
) -> DataFrame:
    """Summarize the backfill per zone, unioning the three inputs into one zone-day aggregation."""
    run_id_expr = (
        "fetch_run_id"
        if "fetch_run_id" in raw_weather.columns
        else "bigint(NULL) AS fetch_run_id"
    )
    facts = [
        raw_weather.selectExpr(*ZONE_DAY, f"struct(loaded_at, {run_id_expr}) AS load"),
        dim_weather.where("severity = 'High'").selectExpr(*ZONE_DAY, "true AS is_high"),
        attempts.selectExpr(
            "zone_id", f"{ATTEMPT_DATE} AS weather_date", "true AS is_attempt"
        ),
    ]
    daily_aggs = aliased_columns(
        had="bool_or(load IS NOT NULL AND load.fetch_run_id IS NULL)",
        winner="max(load)",
        high="count(is_high)",
        attempts="count(is_attempt)",
    )
    zone_aggs = {
        "days_before": "count_if(had)",
        "days_after": "count(winner)",
        "fetched_days": "count(winner.fetch_run_id)",
        "high_days": "sum(high)",
        "attempts_gained": "sum(IF(winner IS NULL OR had, 0, attempts))",
    }
    daily_stats = union_all(facts).groupBy(*ZONE_DAY).agg(*daily_aggs)
    return zones.join(
        daily_stats.groupBy("zone_id").agg(*aliased_columns(**zone_aggs)),
        "zone_id",
        "left",
    ).selectExpr(
        "zone_id",
        """CASE WHEN days_before > 0 THEN 'landed'
                WHEN days_after > 0 THEN 'fetched'
                ELSE 'pending' END AS fetch_state""",
        *(f"coalesce({name}, 0) AS {name}" for name in zone_aggs),
    )
