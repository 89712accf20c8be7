"""Streams that maintain the order fact table and daily attempt counts per driver."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from doorstep.functions.sql import aliased_columns, is_in
from doorstep.marts.attempts import ATTEMPT_COUNTS, ATTEMPT_DATE
from doorstep.marts.incremental import ToFactRows, merge_orders
from doorstep.operators.joins import lookup_join, prefilter_for_join
from doorstep.sources.tables import Table
from doorstep.staging import shop
from doorstep.streaming import batches

_DRIVER_DAY = ("driver_id", "attempt_date")


def merge_order_fact(
    orders: DataFrame,
    fact_table: Table,
    to_fact_rows: ToFactRows,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of raw orders into the fact table, using the batch merge logic."""

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_orders(fact_table, shop.latest_orders(batch_df), to_fact_rows)

    return batches.start(orders, checkpoint, merge_batch, every)


def count_driver_days(
    attempts: DataFrame,
    seen_table: Table,
    counts_table: Table,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain daily attempt counts per driver, handling duplicates and late-arriving rows.

    ``seen_table`` stores deduplicated attempts. Each batch appends its new attempts there, then
    recomputes the affected driver-days in ``counts_table``. Counts are never incremented, which
    prevents double counting. Both tables must be partitioned by the same ``attempt_date`` period.
    """

    def update_counts(batch_df: DataFrame, _batch_id: int) -> None:
        incoming_df = batch_df.where("driver_id IS NOT NULL").selectExpr(
            "attempt_id",
            "driver_id",
            f"{ATTEMPT_DATE} AS attempt_date",
            "attempt_status",
        )
        if not seen_table.exists:
            seen_table.append(incoming_df.distinct())
            counts_table.replace(_aggregate_driver_days(seen_table.read()))
            return
        # Duplicates share an attempt date, so only the dates in this batch need to be checked.
        partitions = seen_table.partitions_of(incoming_df)
        if not partitions:
            return
        (dates,) = incoming_df.selectExpr("collect_set(attempt_date)").first()
        date_filter = f"attempt_date IS NULL OR {is_in('attempt_date', [None, *dates])}"
        existing_df = prefilter_for_join(
            seen_table.read(partitions).where(date_filter), "attempt_id", incoming_df
        )
        seen_table.append(
            incoming_df.distinct().join(existing_df, "attempt_id", "left_anti")
        )
        affected_keys_df = incoming_df.select(*_DRIVER_DAY).distinct()
        candidates_df = seen_table.read(partitions).where(date_filter)
        affected_df = lookup_join(
            candidates_df, affected_keys_df, *_DRIVER_DAY, how="left_semi"
        )
        counts_table.upsert(
            _aggregate_driver_days(affected_df), _DRIVER_DAY, partitions
        )

    return batches.start(attempts, checkpoint, update_counts, every)


def _aggregate_driver_days(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy(*_DRIVER_DAY).agg(*aliased_columns(**ATTEMPT_COUNTS))
