"""Entry points that validate or ingest the raw inputs in ``data_dir``.

Output is written under ``target``, or to a new working directory by default. Writes to a table are
rejected if its latest load is unfinished and started less than ``lock_minutes`` ago.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from doorstep.ingestion import (
    export_files,
    ledger,
    loads,
    round_trip,
    weather_responses,
    weather_rules,
    weather_runs,
)
from doorstep.ingestion.export_records import ParsedExports
from doorstep.ingestion.fleet import VALIDATION_COLUMNS
from doorstep.ingestion.landing import LandingArea, LoadMode
from doorstep.operators.frames import spread, union_all
from doorstep.plans.models import Models
from doorstep.session import run_concurrently
from doorstep.sources.exports import read_exports
from doorstep.sources.raw import read_as_delivered, read_table

# End timestamp of the load history in the source data.
END_OF_LOAD_HISTORY = datetime(2019, 1, 1)


def ingestion_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    shop_mode: LoadMode = LoadMode.FULL_REFRESH,
    fleet_mode: LoadMode = LoadMode.FULL_REFRESH,
    lock_minutes: float = ledger.STALE_AFTER_MINUTES,
) -> DataFrame:
    """Land shop exports, the driver roster and delivery attempts; summarize the landing tables."""
    area = LandingArea(spark, target, lock_minutes)
    return loads.ingest_all(data_dir, area, shop_mode, fleet_mode)


def ingest_source_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    lock_minutes: float = ledger.STALE_AFTER_MINUTES,
) -> DataFrame:
    """Audit, parse, validate and land the nine CSV feeds; return the outcome for each file."""
    area = LandingArea(spark, target, lock_minutes)
    return loads.ingest_exports(read_exports(spark, data_dir), area).verdicts


def ingest_driver_roster(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    lock_minutes: float = ledger.STALE_AFTER_MINUTES,
) -> DataFrame:
    """Validate, cache and land the latest roster; return validation results per driver."""
    area = LandingArea(spark, target, lock_minutes)
    result = loads.ingest_roster(
        read_as_delivered(spark, data_dir, "driver_rosters"), area
    )
    return result.verdicts.drop("snapshot_at")


def ingest_delivery_attempts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    lock_minutes: float = ledger.STALE_AFTER_MINUTES,
) -> DataFrame:
    """Validate, cache and land delivery attempts; return validation results per attempt."""
    area = LandingArea(spark, target, lock_minutes)
    result = loads.ingest_attempts(
        read_as_delivered(spark, data_dir, "delivery_attempts"), area
    )
    return result.verdicts.selectExpr(
        "attempt_id",
        "order_id",
        "attempt_number",
        "attempt_status",
        *VALIDATION_COLUMNS,
    )


def ingest_weather_runs(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_runs: int | None = None,
    lock_minutes: float = ledger.STALE_AFTER_MINUTES,
) -> DataFrame:
    """Land each pending fetch run atomically and return the landed weather.

    A scheduled job can cap its work with ``max_runs``. The next call resumes where it stopped.
    """
    area = LandingArea(spark, target, lock_minutes)
    responses = read_table(spark, data_dir, "weather_responses")
    weather_runs.land_runs(responses, area, max_runs)
    return weather_runs.read_landed_runs(area).drop("loaded_at")


def raw_cache_round_trip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cache raw weather, rosters and attempts as CSV, and check that they read back unchanged."""
    area = LandingArea(spark, target)

    def check_round_trip(name: str) -> DataFrame:
        df = read_table(spark, data_dir, name)
        return round_trip.cache_and_compare(name, df, area.cache(f"raw_{name}"))

    jobs = [partial(check_round_trip, name) for name in round_trip.CACHED_TABLES]
    return union_all(run_concurrently(spark, *jobs))


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each exported file is a readable, non-empty, UTF-8 .csv file with a header."""
    files = read_exports(spark, data_dir)
    export_files.require_csv_files(files)
    return export_files.audit_files(files).selectExpr(
        "file_path", "feed", "size_bytes", "verdict"
    )


def source_schema_failures(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List every exported field that violates its feed's schema; if ``strict``, fail on any."""
    return ParsedExports(read_exports(spark, data_dir)).failures(strict=strict)


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the nine feeds have a usable file in each export."""
    files = read_exports(spark, data_dir)
    return export_files.completeness(export_files.audit_files(files))


def weather_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather response's validation result and whether the request is retryable."""
    return weather_responses.audit_responses(_checked_responses(spark, data_dir))


def weather_response_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the valid daily weather responses into one row per zone and day."""
    return weather_responses.days(_checked_responses(spark, data_dir))


def weather_hourly_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly weather to daily min/max temperature and total and 15:00 precipitation."""
    return weather_responses.aggregate_hourly_to_daily(
        _checked_responses(spark, data_dir)
    )


def weather_fetch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requested, successful and failed zones and the rows received per fetch run."""
    return weather_responses.compute_fetch_metrics(_checked_responses(spark, data_dir))


def weather_schema_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed weather against its value ranges and zone-day uniqueness constraint."""
    return weather_rules.find_landed_failures(
        read_as_delivered(spark, data_dir, "weather_daily")
    )


def weather_fetch_plan(
    spark: SparkSession,
    data_dir: str,
    zones_per_batch: int = weather_runs.ZONES_PER_BATCH,
    batches_per_run: int = weather_runs.BATCHES_PER_RUN,
    weather_landing: str | None = None,
) -> DataFrame:
    """Assign zones with no landed weather to request batches and scheduled fetch runs.

    Runs in ``weather_landing``, the target of ``ingest_weather_runs``, also count as landed.
    """
    models = Models(spark, data_dir, weather_landing=weather_landing)
    zones = models.zone_centroids
    landed = models.raw("weather_daily")
    return weather_runs.fetch_plan(zones, landed, zones_per_batch, batches_per_run)


def load_ledger(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert load start and end events into the ledger, and return one row per run."""
    stored_ledger = LandingArea(spark, target).ledger
    stored_ledger.upsert(read_table(spark, data_dir, "load_events"))
    return stored_ledger.runs()


def load_lock_status(
    spark: SparkSession,
    data_dir: str,
    now: datetime = END_OF_LOAD_HISTORY,
    stale_after_minutes: float = ledger.STALE_AFTER_MINUTES,
) -> DataFrame:
    """Return each table's latest load, distinguishing active loads from crashed ones."""
    runs = ledger.aggregate_run_messages(read_table(spark, data_dir, "load_events"))
    return ledger.get_lock_status(runs, now, stale_after_minutes)


def _checked_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_responses.validate_responses(
        spread(read_table(spark, data_dir, "weather_responses"))
    )
