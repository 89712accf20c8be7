"""Incremental updates to stored tables, without a full rebuild.

Each update is a single write to a ``Table``. An interrupted update leaves the previous table
intact, and an update with no changes skips the write.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from doorstep.domain import CANCELED_STATUSES
from doorstep.functions.keys import from_date_key, to_date_key
from doorstep.functions.sql import aliased_columns, is_in
from doorstep.marts import attempts as attempt_mart
from doorstep.marts import drivers
from doorstep.operators.frames import observe_metrics, union_all
from doorstep.operators.joins import lookup_join, prefilter_for_join
from doorstep.operators.key_sets import filter_by_key_bitmap
from doorstep.settings import Period
from doorstep.sources.scratch import materialize
from doorstep.sources.tables import OPEN, UNDATED, Partitioning, Table

log = logging.getLogger(__name__)

ToFactRows = Callable[[DataFrame], DataFrame]

ORDER_IS_OPEN = (
    f"delivered_date_key IS NULL AND NOT {is_in('order_status', CANCELED_STATUSES)}"
)

# Only late-arriving rosters change closed versions, so most updates just append to that partition.
HISTORY_PARTITIONING = Partitioning.open_or_closed("valid_to IS NULL")

_ROSTER_BATCH = "roster_batch"


def order_partitioning(period: Period) -> Partitioning:
    """Partition by purchase period, storing open orders separately as closed ones are immutable."""
    by_purchase = Partitioning.by_period(from_date_key("purchase_date_key"), period)
    return by_purchase.with_open_apart(ORDER_IS_OPEN)


def merge_rosters(history: Table, rosters: DataFrame) -> None:
    """Merge staged rosters, in any order, into a history table that uses ``HISTORY_PARTITIONING``.

    Roster rows are first appended to a journal table next to the history. The journal identifies
    new rows and allows a driver's full history to be rebuilt when a row arrives late.
    """
    journal = Table(history.spark, f"{history.path}_rosters")
    latest_batch = _append_to_journal(journal, rosters)
    applied_batch = history.notes.get(_ROSTER_BATCH, 0)
    if latest_batch == applied_batch:
        return
    snapshots = journal.read()
    metadata = {_ROSTER_BATCH: latest_batch}
    if not history.exists:
        history.replace(drivers.history(snapshots), notes=metadata)
        return
    is_pending = f"batch > {applied_batch}"
    has_late_rows = f"""
        min(snapshot_at) FILTER (WHERE {is_pending})
        < max(snapshot_at) FILTER (WHERE NOT {is_pending})"""
    flagged_drivers = snapshots.groupBy("driver_id").agg(
        *aliased_columns(is_late=has_late_rows)
    )
    late_drivers, late_count = _materialize_and_count(
        flagged_drivers.where("is_late"), "late_drivers"
    )

    def exclude_late_drivers(df: DataFrame) -> DataFrame:
        return (
            lookup_join(df, late_drivers, "driver_id", how="left_anti")
            if late_count
            else df
        )

    versions = drivers.history(
        exclude_late_drivers(snapshots.where(is_pending)),
        exclude_late_drivers(history.read([OPEN])),
    )
    if not late_count:
        history.rewrite([OPEN], versions, notes=metadata)
        return
    log.warning(
        "Late roster rows: the history of %d driver(s) is worked out anew", late_count
    )
    rebuilt_versions = drivers.history(
        lookup_join(snapshots, late_drivers, "driver_id", how="left_semi")
    )
    closed_versions = exclude_late_drivers(history.read().where("valid_to IS NOT NULL"))
    history.replace(
        union_all([versions, rebuilt_versions, closed_versions]), notes=metadata
    )


def merge_orders(fact: Table, orders: DataFrame, to_fact_rows: ToFactRows) -> DataFrame:
    """Upsert staged orders into an order fact table that uses ``order_partitioning``.

    New orders are inserted and open ones replaced. Closed orders are left unchanged and filtered
    out before ``to_fact_rows`` runs its lookups. They are matched only within the purchase periods
    of the incoming orders, so moving a closed order to another period requires a full rebuild.

    Returns:
        The ``order_id`` and ``merge_action`` of the orders that were inserted or updated.
    """
    if not fact.exists:
        fact.replace(to_fact_rows(orders))
        return orders.selectExpr("order_id", "'inserted' AS merge_action")
    orders_as_closed = orders.selectExpr(
        "*",
        f"{to_date_key('purchased_at')} AS purchase_date_key",
        "0 AS delivered_date_key",
    )
    open_partitions = [name for name in fact.partitions if name.endswith(OPEN)]
    candidates = fact.read(
        [*fact.partitions_of(orders_as_closed), UNDATED, *open_partitions]
    )
    existing = candidates.selectExpr("order_id", f"{ORDER_IS_OPEN} AS was_open")
    incoming = orders.join(
        prefilter_for_join(existing, "order_id", orders), "order_id", "left"
    )
    upserts, count = _materialize_and_count(
        incoming.where("was_open IS NOT FALSE"), "orders"
    )
    if count:
        open_orders = fact.read(open_partitions)
        fact_rows = to_fact_rows(upserts.drop("was_open"))
        changed, count = _materialize_and_count(
            fact_rows.exceptAll(open_orders), "changed_orders"
        )
        if count:
            stale_partitions = fact.partitions_of(
                open_orders.join(changed, "order_id", "left_semi")
            )
            fact.upsert(changed, ["order_id"], stale_partitions)
    return upserts.selectExpr(
        "order_id", "IF(was_open, 'updated', 'inserted') AS merge_action"
    )


def merge_attempts(
    fact: Table, attempts: DataFrame, to_fact_rows: ToFactRows
) -> DataFrame:
    """Insert new staged attempts into the attempt fact table.

    New attempts are detected by ID rather than timestamp, so late arrivals aren't lost. When an
    order gets a new attempt, its existing attempts keep their keys and have their order flags
    recomputed. Only the partitions containing those attempts are rewritten.

    Returns:
        The ``attempt_id`` and ``load_action`` of the attempts that were inserted or updated.
    """
    if not fact.exists:
        fact.replace(to_fact_rows(attempt_mart.with_order_flags(attempts)))
        return attempts.selectExpr("attempt_id", "'inserted' AS load_action")
    existing = fact.read().drop(*attempt_mart.ORDER_FLAGS)
    candidates = prefilter_for_join(existing, "attempt_id", attempts)
    new_attempts, count = _materialize_and_count(
        attempts.join(candidates, "attempt_id", "left_anti"), "attempts"
    )
    if not count:
        return new_attempts.selectExpr("attempt_id", "'inserted' AS load_action")
    affected_orders = new_attempts.select("order_id").distinct()
    affected_attempts = lookup_join(
        filter_by_key_bitmap(existing, new_attempts, ["order_id"]),
        affected_orders,
        "order_id",
        how="left_semi",
    )
    inserted = to_fact_rows(new_attempts).selectExpr("*", "'inserted' AS load_action")
    updated = affected_attempts.selectExpr("*", "'updated' AS load_action")
    totals = attempt_mart.order_totals(union_all([new_attempts, affected_attempts]))
    flagged = attempt_mart.with_order_flags(inserted.unionByName(updated), totals)
    changed = materialize(flagged, "changed_attempts")
    stale_partitions = fact.partitions_of(changed.where("load_action = 'updated'"))
    _replace_attempts(
        fact, changed, changed.selectExpr(*attempt_mart.FACT_COLUMNS), stale_partitions
    )
    return changed.selectExpr("attempt_id", "load_action")


def refresh_attempt_keys(
    fact: Table, stale_attempts: DataFrame, to_fact_rows: ToFactRows
) -> None:
    """Recompute the foreign keys of stored attempts whose dimensions have changed."""
    attempts, count = _materialize_and_count(stale_attempts, "outdated_attempts")
    if count:
        log.info("%d stored attempt(s) get new keys", count)
        _replace_attempts(
            fact, attempts, to_fact_rows(attempts), fact.partitions_of(attempts)
        )


def _replace_attempts(
    fact: Table, ids: DataFrame, upserts: DataFrame, partitions: list[str]
) -> None:
    """Upsert the rows for the attempt ``ids``. Most unchanged rows are copied without a shuffle."""
    existing = fact.read(partitions)
    join_keys = ["attempt_id"]
    unchanged_dfs = [
        filter_by_key_bitmap(existing, ids, join_keys, "anti"),
        filter_by_key_bitmap(existing, ids, join_keys).join(
            ids, join_keys, "left_anti"
        ),
    ]
    fact.rewrite(
        partitions,
        upserts.unionByName(union_all(unchanged_dfs)) if partitions else upserts,
    )


def _append_to_journal(journal: Table, rosters: DataFrame) -> int:
    """Append new roster rows to the journal as one batch and return the latest batch number."""
    latest_batch = journal.notes.get(_ROSTER_BATCH, 0)
    if latest_batch:
        new_rows = lookup_join(
            rosters, journal.read(), "driver_id", "snapshot_at", how="left_anti"
        )
        rosters, count = _materialize_and_count(new_rows, "rosters")
        if not count:
            return latest_batch
    batch = latest_batch + 1
    journal.append_once(
        rosters.selectExpr("*", f"{batch} AS batch"), _ROSTER_BATCH, batch
    )
    return batch


def _materialize_and_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    df, observation = observe_metrics(df, count="count(*)")
    return materialize(df, label), observation.get["count"]
