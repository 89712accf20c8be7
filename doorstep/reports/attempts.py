"""Reports on delivery attempt failure rates and reasons.

Shares of a total use a window over the aggregated report, which has only a few rows.
"""

from pyspark.sql import DataFrame

from doorstep.domain import CATEGORY_TARGETS
from doorstep.functions.dates import month_label
from doorstep.functions.measures import approx_distinct, share
from doorstep.functions.sql import map_lookup, aliased_columns
from doorstep.marts.attempts import FAILED, SUCCEEDED

# The denominator is orders, not first attempts, so a missing first attempt counts as a failure.
FIRST_ATTEMPT_MEASURES = {
    "total_orders": "count(DISTINCT order_id)",
    "first_attempt_success_rate": f"""
        try_divide(count_if(attempt_number = 1 AND {SUCCEEDED}), count(DISTINCT order_id))""",
}


def build_kpi_summary(attempts: DataFrame) -> DataFrame:
    """Aggregate the staged attempts into a single row of KPIs."""
    return attempts.agg(
        *aliased_columns(
            total_attempts="count(*)",
            **FIRST_ATTEMPT_MEASURES,
            attempts_per_order="try_divide(count(*), count(DISTINCT order_id))",
            failure_rate=share(FAILED),
        )
    )


def repeat_distribution(attempts: DataFrame) -> DataFrame:
    """Return a histogram of attempts per order, with the share of orders above each count."""
    per_order = attempts.groupBy("order_id").agg(
        *aliased_columns(attempts_per_order="count(*)")
    )
    histogram = per_order.groupBy("attempts_per_order").agg(
        *aliased_columns(order_count="count(*)")
    )
    total = "sum(order_count) OVER ()"
    running_total = "sum(order_count) OVER (ORDER BY attempts_per_order)"
    return histogram.selectExpr(
        "*",
        f"order_count / {total} AS order_share",
        f"({total} - {running_total}) / {total} AS share_with_more",
    )


def reason_mix(bridge: DataFrame, reasons: DataFrame) -> DataFrame:
    """Count failures and orders per known reason, and compare category shares with targets."""
    per_reason = bridge.groupBy("failed_reason_id").agg(
        *aliased_columns(failures="sum(occurrences)", orders="count(*)")
    )
    reason_counts = reasons.join(per_reason, "failed_reason_id", "left").selectExpr(
        "failed_reason_id",
        "category",
        "coalesce(failures, 0) AS failed_attempts",
        "coalesce(orders, 0) AS orders_affected",
    )
    total = "sum(failed_attempts) OVER ()"
    category_total = "sum(failed_attempts) OVER (PARTITION BY category)"
    shares = reason_counts.selectExpr(
        "*",
        f"try_divide(failed_attempts, {total}) AS reason_share",
        f"try_divide({category_total}, {total}) AS category_share",
        f"{map_lookup('category', CATEGORY_TARGETS)} AS category_target",
    )
    return shares.selectExpr(
        "*", "category_share - category_target AS category_deviation"
    )


def reason_impact(
    bridge: DataFrame, orders: DataFrame, item_totals: DataFrame, reasons: DataFrame
) -> DataFrame:
    """Allocate known orders to failure reasons, using bridge weights to avoid double counting."""
    agg_exprs = {
        "weighted_orders": "sum(weight)",
        "weighted_late_orders": "sum(weight) FILTER (WHERE is_breach)",
        "weighted_unsuccessful_orders": "sum(weight) FILTER (WHERE NOT is_successful)",
        "weighted_price": "sum(weight * price)",
    }
    # The bridge has at most nine rows per order, so both joins can share one partitioning.
    allocations = bridge.join(orders, "order_id").join(
        item_totals.selectExpr("order_id", "total_price AS price"), "order_id", "left"
    )
    per_reason = allocations.groupBy("failed_reason_id").agg(
        *aliased_columns(**agg_exprs)
    )
    return reasons.join(per_reason, "failed_reason_id", "left").selectExpr(
        "failed_reason_id",
        "category",
        *(f"coalesce({name}, 0) AS {name}" for name in agg_exprs),
    )


def failure_patterns(bridge: DataFrame) -> DataFrame:
    """Count orders with failures by distinct reason count and maximum occurrences of a reason."""
    per_order = bridge.groupBy("order_id").agg(
        *aliased_columns(
            reason_count="count(*)",
            max_repeats="max(occurrences)",
            failures="sum(occurrences)",
        )
    )
    patterns = per_order.groupBy("reason_count", "max_repeats").agg(
        *aliased_columns(order_count="count(*)", failed_attempts="sum(failures)")
    )
    return patterns.selectExpr(
        "*", "order_count / sum(order_count) OVER () AS order_share"
    )


def approx_zone_month_distinct_counts(feed: DataFrame) -> DataFrame:
    """Estimate distinct order and driver counts per zone and month from the raw feed.

    Only sketches are shuffled, and duplicates don't affect them, so the feed needs no staging.
    """
    grouped = feed.groupBy(
        "zone_id", *aliased_columns(attempt_month=month_label("attempt_timestamp"))
    )
    return grouped.agg(
        *aliased_columns(
            feed_rows="count(*)",
            approx_orders=approx_distinct("order_id"),
            approx_drivers=approx_distinct("driver_id"),
        )
    )
