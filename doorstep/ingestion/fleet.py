"""Validation rules for the two fleet feeds: driver rosters and delivery attempts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from doorstep.domain import (
    ATTEMPT_STATUSES,
    DRIVER_STATUSES,
    VEHICLE_TYPES,
    ZONE_ID_LENGTH,
)
from doorstep.functions.sql import literal, aliased_columns, is_in
from doorstep.operators.frames import union_all
from doorstep.operators.joins import lookup_join
from doorstep.operators.key_sets import filter_by_key_bitmap
from doorstep.sources.raw import require_columns
from doorstep.sources.scratch import materialize
from doorstep.staging import fleet

VALIDATION_COLUMNS = ("broken_rules", "is_accepted")

# Each rule name maps to a SQL predicate that is true when a row violates it.
DRIVER_RULES = {
    "driver_status": f"NOT {is_in('driver_status', DRIVER_STATUSES)}",
    "vehicle_type": f"NOT {is_in('vehicle_type', VEHICLE_TYPES)}",
    "zone_id": f"length(home_zone_id) <> {ZONE_ID_LENGTH}",
}
ATTEMPT_RULES = {
    "attempt_number": "attempt_number < 1",
    "attempt_status": f"NOT {is_in('attempt_status', ATTEMPT_STATUSES)}",
    "driver_id": "driver_id IS NULL",
    "reason": "(attempt_status = 'failed') <> (failed_reason_id IS NOT NULL)",
    "sequence": "is_misnumbered IS NOT NULL",
    "zone_id": f"length(zone_id) <> {ZONE_ID_LENGTH}",
}


def validate_latest_roster(rosters_df: DataFrame) -> DataFrame:
    """Return deduplicated drivers from the latest roster snapshot with their rule violations."""
    require_columns(rosters_df, "driver_rosters")
    latest_ts = rosters_df.selectExpr("max(snapshot_at)").scalar()
    return _apply_validation_rules(
        fleet.rosters(rosters_df.where(col("snapshot_at") == latest_ts)), DRIVER_RULES
    )


def validate_attempts(raw_df: DataFrame) -> DataFrame:
    """Return deduplicated delivery attempts with their rule violations.

    If an order's n attempts aren't numbered exactly 1 to n, they all fail the ``sequence`` rule.
    """
    require_columns(raw_df, "delivery_attempts")
    attempts_df = materialize(fleet.attempts(raw_df), "attempts")
    sequence_check_df = attempts_df.groupBy("order_id").agg(
        *aliased_columns(is_misnumbered="""
                min(attempt_number) <> 1
                OR max(attempt_number) <> count(*)
                OR count(DISTINCT attempt_number) <> count(*)""")
    )
    misnumbered_df = materialize(
        sequence_check_df.where("is_misnumbered"), "misnumbered"
    )
    candidates_df, unmatched_df = (
        filter_by_key_bitmap(attempts_df, misnumbered_df, ["order_id"], how)
        for how in ("semi", "anti")
    )
    flagged_df = union_all(
        [lookup_join(candidates_df, misnumbered_df, "order_id"), unmatched_df]
    )
    return _apply_validation_rules(flagged_df, ATTEMPT_RULES).drop("is_misnumbered")


def _apply_validation_rules(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    # A predicate that evaluates to null counts as a violation.
    violation_exprs = ", ".join(
        f"IF(({predicate}) IS NOT FALSE, {literal(name)}, NULL)"
        for name, predicate in rules.items()
    )
    validated_df = df.selectExpr(
        "*", f"concat_ws(',', {violation_exprs}) AS broken_rules"
    )
    return validated_df.selectExpr("*", "broken_rules = '' AS is_accepted")
