"""Entry points that build the whole warehouse from the raw tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.ingestion.landing import LandingArea
from doorstep.ingestion.ledger import STALE_AFTER_MINUTES
from doorstep.plans import build, chains
from doorstep.plans.warehouse import Warehouse, open_for_update
from doorstep.settings import DEFAULT_SETTINGS, DateRange, Period, Settings


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    calendar: DateRange = DEFAULT_SETTINGS.calendar,
    clean_window: DateRange = DEFAULT_SETTINGS.clean_window,
    period: Period = DEFAULT_SETTINGS.period,
    landing: str | None = None,
    merge_facts: bool = False,
    weather_landing: str | None = None,
) -> DataFrame:
    """Build, write and validate the star schema, and return row and key counts per mart.

    If ``landing`` (an ingestion run's target) is set, shop and fleet data are read from it. Fetched
    weather ingested there, or into ``weather_landing``, extends the raw weather table. With
    ``merge_facts``, the existing order and attempt facts are upserted instead of overwritten.
    """
    settings = Settings(calendar, clean_window, period)
    warehouse = Warehouse(spark, data_dir, target, settings, landing, weather_landing)
    return build.build_warehouse(warehouse, merge_facts=merge_facts)


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: Period = DEFAULT_SETTINGS.period,
) -> DataFrame:
    """Refresh a warehouse, or build it if the target is empty, and report each mart's growth.

    A refresh reuses the stored zones, zip map and settings. Closed orders are left unchanged, while
    existing attempts get dimension keys for late-arriving weather and rosters.
    """
    return build.refresh_warehouse(open_for_update(spark, data_dir, target, period))


def exports_to_marts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    lock_minutes: float = STALE_AFTER_MINUTES,
) -> DataFrame:
    """Ingest exports, fleet feeds and fetched weather, and build the star schema from them."""
    return chains.land_and_build(data_dir, LandingArea(spark, target, lock_minutes))


def weather_backfill(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_runs: int | None = None,
    lock_minutes: float = STALE_AFTER_MINUTES,
) -> DataFrame:
    """Ingest fetched weather, recompute severity, plan the next fetch, and report zone coverage."""
    return chains.backfill_weather(
        open_for_update(spark, data_dir, target), max_runs, lock_minutes
    )


def mart_schema_report(spark: SparkSession, source: str) -> DataFrame:
    """List the columns and types that each stored mart exposes to dashboards.

    If ``source`` holds raw tables rather than a warehouse, the marts are built first.
    """
    return build.mart_schemas(build.open_or_build_marts(spark, source))
