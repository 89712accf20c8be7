"""Rule-based scoring of the risk that a delivery needs more than one attempt."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from doorstep.domain import HIGH_BOOST, MEGA_BOOST
from doorstep.functions.measures import share
from doorstep.functions.sql import literal, map_lookup, aliased_columns
from doorstep.marts.attempts import FAILED
from doorstep.operators.joins import lookup_join
from doorstep.staging.weather import with_weather


@dataclass(frozen=True)
class RiskWeights:
    """Additive weights for each risk factor. The total score is capped at ``ceiling``."""

    base: float = 0.05
    zone: float = 0.10
    per_late_day: float = 0.15
    heavy_rain: float = 0.20
    mega_boost: float = 0.30
    high_boost: float = 0.15
    ceiling: float = 0.85


def compute_zone_risks(
    attempts: DataFrame, zones: DataFrame, weights: RiskWeights, max_zone_risk: float
) -> DataFrame:
    """Compute each zone's failure rate minus the base risk, clamped to [0, ``max_zone_risk``].

    Zones with no attempts get the default zone weight.
    """
    failure_rates = attempts.groupBy("zone_id").agg(
        *aliased_columns(total_attempts="count(*)", failure_rate=share(FAILED))
    )
    excess = f"least(greatest(failure_rate - {literal(weights.base)}, 0), {literal(max_zone_risk)})"
    return zones.join(failure_rates, "zone_id", "left").selectExpr(
        "zone_id",
        "coalesce(total_attempts, 0) AS total_attempts",
        "failure_rate",
        f"IF(failure_rate IS NULL, {literal(weights.zone)}, {excess}) AS zone_risk",
    )


def with_mean_scores(zones: DataFrame, scores: DataFrame) -> DataFrame:
    """Add the scored order count and mean risk score for each zone."""
    zone_stats = scores.groupBy("zone_id").agg(
        *aliased_columns(scored_orders="count(*)", mean_risk_score="avg(risk_score)")
    )
    return zones.join(zone_stats, "zone_id", "left").fillna({"scored_orders": 0})


def risk_scores(
    orders: DataFrame,
    heavy_rain: DataFrame,
    holidays: DataFrame,
    campaigns: DataFrame,
    weights: RiskWeights,
    zone_risks: DataFrame | None = None,
) -> DataFrame:
    """Score each successfully delivered order that has a zone.

    Demand peaks strain the fleet, so they add risk; low-demand days don't reduce it. When a
    campaign day is also a holiday, the campaign's tier takes precedence.

    Args:
        zone_risks: Overrides for the default zone weight, with ``zone_id`` and ``zone_risk``
            columns. If a zone has multiple rows, the maximum is used.
    """
    delivered = orders.where("is_successful AND zone_id IS NOT NULL")
    zone_risk = literal(weights.zone)
    if zone_risks is not None:
        max_risks = zone_risks.groupBy("zone_id").agg(
            *aliased_columns(zone_risk="max(double(zone_risk))")
        )
        delivered = lookup_join(delivered, max_risks, "zone_id")
        zone_risk = f"coalesce(zone_risk, {zone_risk})"
    enriched = with_weather(
        delivered, heavy_rain, "delivered_at", "true AS had_heavy_rain", is_excerpt=True
    )
    # Safe to broadcast: both seeds have one row per date, regardless of order volume.
    for seed, date_col in ((holidays, "holiday_date"), (campaigns, "event_date")):
        enriched = enriched.join(
            broadcast(seed), expr(f"date(delivered_at) = {date_col}"), "left"
        )
    bonuses = {MEGA_BOOST: weights.mega_boost, HIGH_BOOST: weights.high_boost}
    factors = enriched.selectExpr(
        "order_id",
        "zone_id",
        f"{zone_risk} AS zone_risk",
        "greatest(floor(delay_days), 0) AS late_days",
        "had_heavy_rain IS NOT NULL AS is_heavy_rain",
        f"{map_lookup('coalesce(event_tier, holiday_impact_tier)', bonuses, 0.0)} AS event_bonus",
    )
    score = f"""
        {literal(weights.base)} + zone_risk
        + {literal(weights.per_late_day)} * late_days
        + IF(is_heavy_rain, {literal(weights.heavy_rain)}, 0) + event_bonus"""
    return factors.selectExpr(
        "* EXCEPT (zone_risk)",
        f"least({score}, {literal(weights.ceiling)}) AS risk_score",
    )
