"""Streams that ingest weather responses and maintain the latest weather per zone-day."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from doorstep.functions.sql import aliased_columns
from doorstep.ingestion import weather_responses
from doorstep.operators.frames import cached, spread
from doorstep.sources.tables import Partitioning, Table
from doorstep.staging.weather import zone_days
from doorstep.streaming import batches

ZONE_BUCKETS = 64


def land_responses(
    responses: DataFrame,
    landed_table: Table,
    rejected_table: Table,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append valid responses' daily rows to ``landed_table`` and failures to ``rejected_table``.

    Each table records its last committed batch ID, which makes replays idempotent. The tables
    must therefore always be used with the same checkpoint.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = weather_responses.validate_responses(
            spread(batch_df)
        ).selectExpr("* EXCEPT (body)", "IF(verdict = 'ok', NULL, body) AS body")
        with cached(validated_df):
            landed_table.append_once(
                weather_responses.days(validated_df), "stream_batch", batch_id
            )
            rejected_df = validated_df.where("verdict <> 'ok'").drop("entries")
            rejected_table.append_once(rejected_df, "stream_batch", batch_id)

    return batches.start(responses, checkpoint, write_batch, every)


def summarize_landed_by_zone(landed_df: DataFrame) -> DataFrame:
    """Return counts, date range and total precipitation of the landed weather for each zone."""
    grouped_by_zone = landed_df.where("zone_id IS NOT NULL").groupBy("zone_id")
    return grouped_by_zone.agg(
        *aliased_columns(
            responses="count(DISTINCT response_id)",
            landed_rows="count(*)",
            distinct_days="count(DISTINCT weather_date)",
            first_date="min(weather_date)",
            last_date="max(weather_date)",
            total_precipitation_mm="sum(precipitation_mm)",
        )
    )


def zone_partitioning(num_buckets: int = ZONE_BUCKETS) -> Partitioning:
    """Hash-partition by zone, since each load covers a few zones over a long date range."""
    return Partitioning(f"string(pmod(xxhash64(zone_id), {num_buckets}))", gather=True)


def upsert_latest_loads(
    loads: DataFrame, weather_table: Table, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each zone-day's latest load into ``weather_table``, which uses ``zone_partitioning``.

    Existing and incoming rows are compared by load time, so arrival order doesn't matter.
    """

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        partitions = (
            weather_table.partitions_of(batch_df) if weather_table.exists else []
        )
        if partitions:
            batch_df = batch_df.unionByName(
                weather_table.read(partitions), allowMissingColumns=True
            )
        weather_table.rewrite(partitions, zone_days(batch_df))

    return batches.start(loads, checkpoint, merge_batch, every)
