"""Validate delivery attempts against each other, orders, weather and the driver roster."""

from pyspark.sql import DataFrame

from doorstep.domain import ATTEMPT_STATUSES, EXTREME_WEATHER_REASON
from doorstep.errors import DataQualityError
from doorstep.functions.sql import literal, map_lookup, is_in, unpivot
from doorstep.marts.attempts import (
    ATTEMPT_DATE,
    FAILED,
    HAS_KNOWN_REASON,
    SUCCEEDED,
    with_driver_version,
)
from doorstep.operators.joins import lookup_join
from doorstep.operators.sequences import number_rows
from doorstep.staging.fleet import deduplicate_attempts_with_counts
from doorstep.staging.weather import with_weather

# Maps each feed rule to the SQL predicate that identifies a violation.
FEED_RULES = {
    "bad_status": f"NOT {is_in('attempt_status', ATTEMPT_STATUSES)}",
    "failed_without_reason": f"{FAILED} AND failed_reason_id IS NULL",
    "success_with_reason": f"{SUCCEEDED} AND failed_reason_id IS NOT NULL",
    "unknown_reason": f"NOT {HAS_KNOWN_REASON}",
    "number_gap": "attempt_number <> position",
    "time_not_increasing": "attempt_timestamp <= previous_attempt_timestamp",
    "success_not_last": f"{SUCCEEDED} AND position < group_size",
    "unknown_order": "order_status IS NULL",
    "no_handover": "handed_over_at IS NULL",
    "zone_mismatch": "zone_id IS DISTINCT FROM order_zone_id",
    "final_outcome": f"""
        position = group_size
        AND {SUCCEEDED} <> (delivered_at IS NOT NULL AND order_status = 'delivered')""",
    "success_time": f"{SUCCEEDED} AND attempt_timestamp IS DISTINCT FROM delivered_at",
    "weather_reason": f"failed_reason_id = {literal(EXTREME_WEATHER_REASON)} AND rained IS NULL",
    "unknown_driver": "driver_id IS NOT NULL AND driver_status IS NULL",
    "hired_later": f"hire_date > {ATTEMPT_DATE}",
    "driver_not_active": "driver_status <> 'active'",
    "without_driver": "driver_id IS NULL",
    "before_handover": "attempt_timestamp <= handed_over_at",
}
# These violations also occur in valid data, so they are counted but never fail the audit.
SOFT_RULES = ("without_driver", "before_handover")

# Maps each assertion on the attempt fact table to its severity and violation predicate.
FACT_RULES = {
    "before_handover": ("warn", FEED_RULES["before_handover"]),
    "driver_not_working": (
        "error",
        f"driver_status <> 'active' OR hire_date > {ATTEMPT_DATE}",
    ),
    "final_outcome": ("error", f"is_final_attempt AND {SUCCEEDED} <> is_successful"),
}


def audit_rules(
    raw_attempts: DataFrame,
    orders: DataFrame,
    heavy_rain: DataFrame,
    drivers: DataFrame,
) -> DataFrame:
    """Count violations per rule. ``duplicate_id`` counts rows beyond the first for each ID.

    Args:
        raw_attempts: The attempt feed before deduplication.
        orders: Staged orders with their ``zone_id``.
        drivers: The latest roster record for each driver.
    """
    attempts = deduplicate_attempts_with_counts(raw_attempts)
    df = number_rows(
        attempts,
        ["order_id"],
        ["attempt_number", "attempt_id"],
        previous=["attempt_timestamp"],
    )
    milestones = orders.selectExpr(
        "order_id",
        "zone_id AS order_zone_id",
        "order_status",
        "handed_over_at",
        "delivered_at",
    )
    df = lookup_join(df, milestones, "order_id")
    df = with_weather(df, heavy_rain, "attempt_timestamp", "true AS rained")
    df = lookup_join(
        df, drivers.selectExpr("driver_id", "hire_date", "driver_status"), "driver_id"
    )
    count_exprs = {"duplicate_id": "coalesce(sum(copies - 1), 0)"}
    count_exprs |= {
        rule: f"count_if({predicate})" for rule, predicate in FEED_RULES.items()
    }
    return df.selectExpr(f"{unpivot(count_exprs)} AS (rule, violations)").selectExpr(
        "*", f"NOT {is_in('rule', SOFT_RULES)} AS is_hard"
    )


def require_no_hard_violations(audit: DataFrame) -> None:
    """Raise ``DataQualityError`` listing the violated hard rules, if there are any."""
    if violated_rules := audit.where("is_hard AND violations > 0").collect():
        summary = ", ".join(f"{row.rule} ({row.violations})" for row in violated_rules)
        raise DataQualityError(f"The attempt feed violates hard rules: {summary}")


def find_assertion_failures(
    attempts: DataFrame, orders: DataFrame, versions: DataFrame
) -> DataFrame:
    """Validate attempts against their order and driver version, returning one row per violation.

    Args:
        attempts: Attempts with their order flags.
        orders: Orders with their outcomes.
    """
    outcomes = orders.selectExpr("order_id", "handed_over_at", "is_successful")
    df = lookup_join(attempts, outcomes, "order_id")
    df = with_driver_version(df, versions, "driver_status", "hire_date")
    predicates = {rule: predicate for rule, (_, predicate) in FACT_RULES.items()}
    severities = {rule: severity for rule, (severity, _) in FACT_RULES.items()}
    evaluated = df.selectExpr(
        "attempt_id", "order_id", f"{unpivot(predicates)} AS (rule, broken)"
    )
    return evaluated.where("broken").selectExpr(
        "attempt_id", "rule", "order_id", f"{map_lookup('rule', severities)} AS level"
    )
