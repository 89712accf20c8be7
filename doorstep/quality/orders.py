"""Assertions on the order fact table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from doorstep.functions.sql import map_lookup, unpivot

# Maps each rule to the SQL predicate that flags an order.
RULES = {
    "flag_logic": "is_successful AND (NOT is_eligible OR is_unresolved)",
    "quality_vs_duration": """
        NOT coalesce(CASE transit_quality
                          WHEN 'missing_timestamp' THEN transit_days IS NULL
                          WHEN 'negative_duration' THEN transit_days < 0
                          WHEN 'zero_duration' THEN transit_days = 0
                          WHEN 'valid' THEN transit_days > 0
                     END, false)""",
    "quality_vs_timestamps": """
        NOT coalesce(CASE transit_quality
                          WHEN 'missing_timestamp' THEN (delivered_at - handed_over_at) IS NULL
                          WHEN 'negative_duration' THEN delivered_at < handed_over_at
                          WHEN 'zero_duration' THEN delivered_at = handed_over_at
                          WHEN 'valid' THEN delivered_at > handed_over_at
                     END, false)""",
    "masked_rows": "is_masked",
    "terminal_keys": """
        is_successful AND (purchase_date_key IS NULL OR carrier_date_key IS NULL
                           OR delivered_date_key IS NULL OR estimated_date_key IS NULL)""",
    "unresolved": "is_unresolved",
    "delivered_anomaly": "order_status = 'delivered' AND NOT is_successful",
    "negative_duration": "transit_quality = 'negative_duration'",
    "milestone_order": """
        approved_at < purchased_at
        OR handed_over_at < approved_at
        OR delivered_at < handed_over_at""",
}

# Expected order counts for known source anomalies; all other rules expect zero. Counts must match
# exactly, since a deviation in either direction means the source or the logic has changed.
BASELINES = {
    "unresolved": 1107,
    "delivered_anomaly": 9,
    "negative_duration": 23,
    "milestone_order": 23,
}

_MILESTONES = ("purchased_at", "approved_at", "handed_over_at", "delivered_at")


def evaluate_assertions(
    fact: DataFrame, orders: DataFrame, baselines: Mapping[str, int] = BASELINES
) -> DataFrame:
    """Count the orders flagged by each rule in a single pass and compare with the baselines."""
    counts = unpivot(
        {rule: f"count_if({predicate})" for rule, predicate in RULES.items()}
    )
    expected = (
        f"bigint({map_lookup('rule', dict.fromkeys(RULES, 0) | dict(baselines))})"
    )
    return (
        _with_milestones(fact, orders)
        .selectExpr(f"{counts} AS (rule, order_count)")
        .selectExpr(
            "*", f"{expected} AS expected_count", f"order_count = {expected} AS passed"
        )
    )


def offenders(fact: DataFrame, orders: DataFrame, rule: str | None = None) -> DataFrame:
    """Return orders flagged by ``rule`` (default: any rule), with their status and milestones."""
    rules = {rule: RULES[rule]} if rule else RULES
    evaluated = _with_milestones(fact, orders).selectExpr(
        "*", f"{unpivot(rules)} AS (rule, matches)"
    )
    return evaluated.where("matches").selectExpr(
        "order_id", "rule", "order_status", *_MILESTONES
    )


def _with_milestones(fact: DataFrame, orders: DataFrame) -> DataFrame:
    return fact.join(orders.selectExpr("order_id", *_MILESTONES), "order_id", "left")
