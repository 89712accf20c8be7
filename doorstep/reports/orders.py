"""Order volume, completion, late-delivery and duration reports.

Input orders must include their outcome columns and, for geographic reports, ``zone_id``. An order
counts as delivered if its delivery date is within the calendar, regardless of its status.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, expr

from doorstep.domain import CANCELED_STATUSES
from doorstep.functions.dates import month_label
from doorstep.functions.measures import approx_percentiles, percentage, share
from doorstep.functions.sql import literal, aliased_columns, is_in
from doorstep.operators.percentiles import exact_percentiles
from doorstep.settings import DateRange, Settings
from doorstep.zones.grid import with_zone

# SQL expression for the duration of each order stage, in days.
STAGE_DAYS = {
    "approval": "approval_lag_hours / 24",
    "carrier": "carrier_lag_days",
    "transit": "transit_days",
    "fulfillment": "fulfillment_days",
}

BREACH_MEASURES = {
    "total_orders": "count(*)",
    "total_breaches": "count_if(is_breach)",
    "breach_rate": share("is_breach"),
}

_ONE_MINUTE_IN_DAYS = 1 / (24 * 60)


def kpi_summary(orders: DataFrame, settings: Settings) -> DataFrame:
    """Return a single row of KPIs for orders purchased in the clean window."""
    cancellation_rate = percentage(is_in("order_status", CANCELED_STATUSES))
    return _filter_by_purchase_date(orders, settings.clean_window).agg(
        *aliased_columns(
            **_kpi_measures(settings.calendar), cancellation_rate_pct=cancellation_rate
        )
    )


def monthly_trend(orders: DataFrame, settings: Settings) -> DataFrame:
    """Compute order KPIs for each purchase month in the clean window."""
    orders_in_window = _filter_by_purchase_date(orders, settings.clean_window)
    per_month = orders_in_window.groupBy(
        *aliased_columns(order_month=month_label("purchased_at"))
    )
    return per_month.agg(*aliased_columns(**_kpi_measures(settings.calendar))).orderBy(
        "order_month"
    )


def stage_durations(orders: DataFrame) -> DataFrame:
    """Compute each stage's mean, exact median and exact p90 duration, and its late rate."""
    stage_structs = ", ".join(
        f"""struct({literal(stage)} AS stage,
                   count({duration_expr}) AS order_count,
                   avg({duration_expr}) AS mean_days,
                   avg(int(is_breach)) FILTER (WHERE {duration_expr} IS NOT NULL) AS late_rate)"""
        for stage, duration_expr in STAGE_DAYS.items()
    )
    stage_stats = orders.selectExpr(f"inline(array({stage_structs}))")
    quantiles = {"median_days": 0.5, "p90_days": 0.9}
    percentiles = exact_percentiles(orders, STAGE_DAYS, quantiles, _ONE_MINUTE_IN_DAYS)
    return stage_stats.join(percentiles, expr("stage = measure"), "left").selectExpr(
        "stage", "order_count", "mean_days", *quantiles, "late_rate"
    )


def lead_time_percentiles(orders: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute approximate purchase-to-delivery time percentiles per state and purchase month."""
    delivered = orders.where("delivered_at IS NOT NULL")
    per_state_month = with_zone(
        delivered, zones, "dominant_state", how="inner"
    ).groupBy(
        "dominant_state", *aliased_columns(order_month=month_label("purchased_at"))
    )
    percentile_exprs = approx_percentiles(
        "fulfillment_days", p50_days=0.5, p90_days=0.9, p95_days=0.95
    )
    return per_state_month.agg(
        *aliased_columns(order_count="count(*)", **percentile_exprs)
    )


def backlog(orders: DataFrame, zones: DataFrame, calendar: DateRange) -> DataFrame:
    """Count open orders per state and day, from purchase to the day before delivery, if any.

    To avoid exploding orders into one row per day, each order emits a +1 delta on the day it
    enters a count and a -1 delta on the day it leaves. Running sums per state then give the
    counts. The calendar bounds the size of each window partition.
    """
    calendar_end_exclusive = f"date_add({literal(calendar.last)}, 1)"
    non_canceled_orders = orders.where(
        f"{is_in('order_status', CANCELED_STATUSES)} IS NOT TRUE"
    )
    intervals = with_zone(non_canceled_orders, zones, "dominant_state").selectExpr(
        "coalesce(dominant_state, 'unmapped') AS state",
        "unix_date(date(purchased_at)) AS bought",
        f"greatest(date(purchased_at), {literal(calendar.first)}) AS opens",
        f"least(date(delivered_at), {calendar_end_exclusive}) AS closes",
        "coalesce(date(handed_over_at), closes) AS leaves",
        "coalesce(date(estimated_at), closes) AS falls_due",
    )
    deltas_expr = """
        stack(4, opens, 1, bought, 0, 0,
                 least(greatest(leaves, opens), closes), 0, 0, 1, 0,
                 least(greatest(falls_due, opens), closes), 0, 0, 0, 1,
                 closes, -1, -bought, -1, -1)"""
    total_columns = (
        "open_orders",
        "purchase_days",
        "in_transit_orders",
        "overdue_orders",
    )
    state_window = "OVER (PARTITION BY state ORDER BY day)"
    return (
        intervals.where("opens < closes AND bought IS NOT NULL")
        .selectExpr("state", f"{deltas_expr} AS (day, {', '.join(total_columns)})")
        .groupBy("state", "day")
        .agg(*aliased_columns(**{name: f"sum({name})" for name in total_columns}))
        .selectExpr(
            "state",
            f"sequence(day, date_sub(lead(day) {state_window}, 1)) AS days",
            *(f"sum({name}) {state_window} AS {name}" for name in total_columns),
        )
        .where("open_orders > 0")
        .selectExpr("explode(days) AS report_date", "state", *total_columns)
        .selectExpr(
            "* EXCEPT (purchase_days)",
            "(unix_date(report_date) * open_orders - purchase_days) / open_orders AS mean_age_days",
        )
    )


def zone_breach_ranking(
    orders: DataFrame, zones: DataFrame, settings: Settings, min_orders: int, top: int
) -> DataFrame:
    """Rank zones by highest breach rate in the clean window. Orders with no zone form one group."""
    delivered = _filter_by_delivery_date(
        _filter_by_purchase_date(orders, settings.clean_window), settings.calendar
    )
    measures = {
        "delivered_orders": "count(*)",
        "breach_rate_pct": percentage("is_breach"),
        "avg_transit_days": "round(avg(transit_days), 2)",
    }
    per_zone = delivered.groupBy("zone_id").agg(*aliased_columns(**measures))
    return (
        with_zone(
            per_zone.where(f"delivered_orders >= {min_orders}"), zones, "dominant_state"
        )
        .selectExpr("zone_id", "dominant_state", *measures)
        .orderBy(desc("breach_rate_pct"), asc_nulls_last("zone_id"))
        .limit(top)
    )


def state_quarter_breaches(
    orders: DataFrame,
    zones: DataFrame,
    clean_window: DateRange,
    min_orders: int,
    top: int,
) -> DataFrame:
    """Rank (state, delivery quarter) pairs in the clean window by highest breach rate."""
    delivered = with_zone(
        _filter_by_delivery_date(orders, clean_window),
        zones,
        "dominant_state",
        how="inner",
    )
    period_columns = aliased_columns(
        year="year(delivered_at)", quarter="quarter(delivered_at)"
    )
    return (
        delivered.groupBy("dominant_state", *period_columns)
        .agg(
            *aliased_columns(
                delivered_orders="count(*)", breach_rate=share("is_breach")
            )
        )
        .where(f"delivered_orders >= {min_orders}")
        .orderBy(desc("breach_rate"), "dominant_state", "year", "quarter")
        .limit(top)
    )


def breach_hotspots(
    orders: DataFrame,
    dim_zone: DataFrame,
    calendar: DateRange,
    min_orders: int,
    top: int,
) -> DataFrame:
    """Return the zones with the most late deliveries."""
    per_zone = (
        _filter_by_delivery_date(orders, calendar)
        .groupBy("zone_id")
        .agg(*aliased_columns(**BREACH_MEASURES))
    )
    eligible_zones = per_zone.where(f"total_orders >= {min_orders}")
    return (
        with_zone(eligible_zones, dim_zone, "zone_label", "dominant_state", how="inner")
        .selectExpr("zone_label", "dominant_state", *BREACH_MEASURES)
        .orderBy(desc("total_breaches"), desc("breach_rate"), "zone_label")
        .limit(top)
    )


def _filter_by_purchase_date(orders: DataFrame, date_range: DateRange) -> DataFrame:
    return orders.where(date_range.contains("purchased_at"))


def _filter_by_delivery_date(orders: DataFrame, date_range: DateRange) -> DataFrame:
    return orders.where(date_range.contains("delivered_at"))


def _kpi_measures(calendar: DateRange) -> dict[str, str]:
    is_delivered = calendar.contains("delivered_at")
    avg_exprs = {
        f"avg_{duration}": f"round(avg({duration}) FILTER (WHERE {is_delivered}), 2)"
        for duration in ("transit_days", "delay_days", "fulfillment_days")
    }
    return {
        "total_orders": "count(*)",
        "completion_rate_pct": percentage("is_successful", among="is_eligible"),
        "breach_rate_pct": percentage("is_breach", among=is_delivered),
        **avg_exprs,
    }
