"""Incremental updates of individual warehouse tables from the current raw tables."""

from functools import partial

from pyspark.sql import DataFrame

from doorstep.marts import attempts, incremental, orders
from doorstep.operators.frames import union_all
from doorstep.operators.key_sets import filter_by_key_bitmap
from doorstep.plans.seeds import ensure_zone_and_zip_seeds
from doorstep.plans.warehouse import Warehouse
from doorstep.sources.raw import stream_table
from doorstep.streaming.batches import FILES_PER_BATCH
from doorstep.streaming.deliveries import merge_order_fact


def update_driver_history(warehouse: Warehouse) -> DataFrame:
    """Merge new rosters into the driver history table and return the updated history."""
    table = warehouse.table("driver_history")
    incremental.merge_rosters(table, warehouse.stage_rosters)
    return warehouse.use("driver_history", table.read())


def update_order_fact(warehouse: Warehouse) -> DataFrame:
    """Upsert orders into the fact table and return it with each row's ``merge_action``."""
    table = warehouse.table("fact_order_lifecycle")
    if warehouse.is_computed("order_lifecycle"):
        build_fact = partial(orders.fact, calendar=warehouse.settings.calendar)
        actions = incremental.merge_orders(table, warehouse.order_lifecycle, build_fact)
    else:
        ensure_zone_and_zip_seeds(warehouse)
        actions = incremental.merge_orders(
            table, warehouse.stage_orders, warehouse.order_fact_of
        )
    fact_df = warehouse.use("fact_order_lifecycle", table.read())
    return fact_df.join(actions, "order_id", "left").fillna({"merge_action": "kept"})


def stream_order_fact(
    warehouse: Warehouse, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Upsert unprocessed order files into the fact table in micro-batches and return the table."""
    ensure_zone_and_zip_seeds(warehouse)
    table = warehouse.table("fact_order_lifecycle")
    order_stream = stream_table(
        warehouse.spark, warehouse.data_dir, "shop_orders", files_per_batch
    )
    checkpoint = f"{warehouse.target}/streams/order_fact/checkpoint"
    merge_order_fact(
        order_stream, table, warehouse.order_fact_of, checkpoint
    ).awaitTermination()
    return warehouse.use("fact_order_lifecycle", table.read())


def update_attempt_fact(warehouse: Warehouse, *, renew_keys: bool = True) -> DataFrame:
    """Insert new attempts into the fact table and return it with each row's ``load_action``.

    Args:
        renew_keys: First refresh existing rows' keys for late-arriving weather, zones and rosters.
    """
    ensure_zone_and_zip_seeds(warehouse)
    table = warehouse.table("fact_delivery_attempts")
    if renew_keys and table.exists:
        stale_attempts = attempts.find_stale_attempts(
            table.read(),
            warehouse.dim_zone,
            warehouse.stage_weather,
            warehouse.driver_versions,
        )
        incremental.refresh_attempt_keys(
            table, stale_attempts, warehouse.attempt_fact_of
        )
    actions = incremental.merge_attempts(
        table, warehouse.stage_attempts, warehouse.attempt_fact_of
    )
    fact_df = warehouse.use("fact_delivery_attempts", table.read())
    matched_df, unmatched_df = (
        filter_by_key_bitmap(fact_df, actions, ["attempt_id"], how)
        for how in ("semi", "anti")
    )
    fact_with_actions = union_all(
        [matched_df.join(actions, "attempt_id", "left"), unmatched_df]
    )
    return fact_with_actions.fillna({"load_action": "kept"})
