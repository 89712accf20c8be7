"""Entry points that stream a raw table from ``data_dir`` until all available files are processed.

Tables and checkpoints are stored under ``target``, or in a new scratch folder. Later calls with the
same target read only new files. Each batch rewrites the affected partitions.
"""

from pyspark.sql import DataFrame, SparkSession

from doorstep.plans import updates
from doorstep.plans.warehouse import Warehouse
from doorstep.settings import Period
from doorstep.sources.raw import stream_table
from doorstep.sources.scratch import new_scratch_path
from doorstep.sources.tables import Partitioning, Table
from doorstep.streaming import deliveries, weather
from doorstep.streaming.batches import FILES_PER_BATCH


def stream_weather_responses(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest each weather response exactly once and summarize the landed rows by zone."""
    folder = _stream_folder(spark, target, "weather_responses")
    landed_table = Table(spark, f"{folder}/landed")
    rejected_table = Table(spark, f"{folder}/rejected")
    responses = stream_table(spark, data_dir, "weather_responses", files_per_batch)
    weather.land_responses(
        responses, landed_table, rejected_table, f"{folder}/checkpoint"
    ).awaitTermination()
    return weather.summarize_landed_by_zone(landed_table.read())


def stream_weather_dedupe(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    zone_buckets: int = weather.ZONE_BUCKETS,
) -> DataFrame:
    """Maintain the latest row per zone-day from weather loads with duplicates and revisions."""
    folder = _stream_folder(spark, target, "current_weather")
    weather_table = Table(
        spark,
        f"{folder}/zone_days",
        partitioning=weather.zone_partitioning(zone_buckets),
    )
    loads = stream_table(spark, data_dir, "weather_daily", files_per_batch)
    weather.upsert_latest_loads(
        loads, weather_table, f"{folder}/checkpoint"
    ).awaitTermination()
    return weather_table.read()


def stream_order_fact_merge(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Merge a stream of order records into the warehouse's order fact table."""
    return updates.stream_order_fact(
        Warehouse(spark, data_dir, target), files_per_batch
    )


def stream_driver_daily_attempts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    period: Period = Period.MONTH,
) -> DataFrame:
    """Count daily attempts per driver from the live feed, handling duplicates and late rows."""
    folder = _stream_folder(spark, target, "driver_days")
    date_partitioning = Partitioning.by_period("attempt_date", period)
    seen_table = Table(spark, f"{folder}/seen", partitioning=date_partitioning)
    counts_table = Table(spark, f"{folder}/counts", partitioning=date_partitioning)
    attempts = stream_table(spark, data_dir, "delivery_attempts", files_per_batch)
    deliveries.count_driver_days(
        attempts, seen_table, counts_table, f"{folder}/checkpoint"
    ).awaitTermination()
    return counts_table.read()


def _stream_folder(spark: SparkSession, target: str | None, name: str) -> str:
    return f"{target}/streams/{name}" if target else new_scratch_path(spark, name)
