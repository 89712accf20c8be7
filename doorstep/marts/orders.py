"""The order lifecycle from purchase to delivery, and its accumulating snapshot fact table."""

from datetime import datetime

from pyspark.sql import DataFrame

from doorstep.domain import CANCELED_STATUSES, WEATHER_READINGS
from doorstep.functions.dates import days_between, hours_between
from doorstep.functions.keys import date_key, surrogate_key, weather_key
from doorstep.functions.sql import literal, aliased_columns, is_in
from doorstep.settings import DateRange
from doorstep.staging.shop import MONEY
from doorstep.staging.weather import with_weather
from doorstep.zones.grid import assign_order_zones

# The five foreign keys to the role-playing date dimension, mapped to their milestone columns.
DATE_ROLES = {
    "purchase_date_key": "purchased_at",
    "approved_date_key": "approved_at",
    "carrier_date_key": "handed_over_at",
    "delivered_date_key": "delivered_at",
    "estimated_date_key": "estimated_at",
}

# Columns derived from the order row alone. Out-of-order milestones produce negative durations,
# which consumers can filter out using ``transit_quality``.
OUTCOMES = {
    "approval_lag_hours": hours_between("purchased_at", "approved_at"),
    "carrier_lag_days": days_between("approved_at", "handed_over_at"),
    "transit_days": days_between("handed_over_at", "delivered_at"),
    "fulfillment_days": days_between("purchased_at", "delivered_at"),
    "delay_days": days_between("estimated_at", "delivered_at"),
    "transit_quality": """
        CASE WHEN delivered_at > handed_over_at THEN 'valid'
             WHEN delivered_at = handed_over_at THEN 'zero_duration'
             WHEN delivered_at < handed_over_at THEN 'negative_duration'
             ELSE 'missing_timestamp' END""",
    "is_breach": "delivered_at > estimated_at",
    "is_eligible": "handed_over_at IS NOT NULL",
    "is_successful": """
        handed_over_at IS NOT NULL AND delivered_at IS NOT NULL AND order_status = 'delivered'""",
    "is_unresolved": f"""
        handed_over_at IS NOT NULL
        AND NOT {is_in("order_status", ("delivered", *CANCELED_STATUSES))}""",
}

ITEM_TOTALS = ("total_price", "total_freight", "item_count")

LIFECYCLE_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "zone_id",
    *OUTCOMES,
    *WEATHER_READINGS,
    *ITEM_TOTALS,
)


def item_totals(items: DataFrame) -> DataFrame:
    """Compute exact price and freight totals and the item count for each order that has items."""
    return items.groupBy("order_id").agg(
        *aliased_columns(
            total_price=f"CAST(sum(price) AS {MONEY})",
            total_freight=f"CAST(sum(freight_value) AS {MONEY})",
            item_count="count(*)",
        )
    )


def as_of(orders: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Revert delivered orders to their state at the cutoff, flagging changed ones ``is_masked``.

    Handover and delivery timestamps after the cutoff are nulled independently, and the status is
    reverted to match. Without a cutoff, nothing is masked.
    """
    if cutoff is None:
        return orders.selectExpr("*", "false AS is_masked")
    mask_handover, mask_delivery = (
        f"((order_status = 'delivered' AND {milestone} > {literal(cutoff)}) IS TRUE)"
        for milestone in ("handed_over_at", "delivered_at")
    )
    return orders.selectExpr(
        "* EXCEPT (order_status, handed_over_at, delivered_at)",
        f"""CASE WHEN {mask_handover} THEN 'processing'
                 WHEN {mask_delivery} THEN 'shipped'
                 ELSE order_status END AS order_status""",
        f"IF({mask_handover}, NULL, handed_over_at) AS handed_over_at",
        f"IF({mask_delivery}, NULL, delivered_at) AS delivered_at",
        f"{mask_handover} OR {mask_delivery} AS is_masked",
    )


def with_outcomes(orders: DataFrame) -> DataFrame:
    """Add the stage durations and outcome flags."""
    return orders.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in OUTCOMES.items())
    )


def lifecycle(
    orders: DataFrame,
    totals: DataFrame,
    customers: DataFrame,
    zip_map: DataFrame,
    weather: DataFrame,
) -> DataFrame:
    """Enrich each order with its item totals, zone, delivery-day weather and outcomes."""
    orders_with_zones = assign_order_zones(
        orders.join(totals, "order_id", "left"), customers, zip_map
    )
    enriched = with_weather(
        orders_with_zones.drop("zip_code_prefix", "state", "has_customer"),
        weather,
        "delivered_at",
        *WEATHER_READINGS,
        "true AS has_weather",
    )
    return with_outcomes(enriched)


def fact(lifecycles: DataFrame, calendar: DateRange) -> DataFrame:
    """Build the order fact: one row per order, with zone, weather and milestone date keys."""
    return lifecycles.selectExpr(
        "order_id",
        "customer_id",
        f"{surrogate_key('zone_id')} AS customer_zone_key",
        *_date_keys(calendar),
        f"IF(has_weather, {weather_key('zone_id', 'delivered_at')}, NULL) AS delivery_weather_key",
        "order_status",
        "is_masked",
        *OUTCOMES,
        *ITEM_TOTALS,
    )


def fact_without_lookups(orders: DataFrame, calendar: DateRange) -> DataFrame:
    """Build the order fact columns that can be derived from the staged orders alone."""
    return with_outcomes(as_of(orders, None)).selectExpr(
        "order_id", *_date_keys(calendar), "order_status", "is_masked", *OUTCOMES
    )


def _date_keys(calendar: DateRange) -> list[str]:
    return [
        f"{date_key(milestone, calendar)} AS {key}"
        for key, milestone in DATE_ROLES.items()
    ]
