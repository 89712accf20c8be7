"""Dispatch planning entry points. ``source`` is a built warehouse or a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.dispatch import assignment, risk
from doorstep.plans.models import Models
from doorstep.plans.warehouse import open_models
from doorstep.sources.scratch import new_scratch_path
from doorstep.sources.tables import Table
from doorstep.staging.weather import heavy_rain_days


def delivery_risk_scores(
    spark: SparkSession,
    source: str,
    zone_risk: float = risk.RiskWeights.zone,
    zone_risks: str | None = None,
) -> DataFrame:
    """Score each delivered order's risk of failed attempts from delays, rain and demand peaks.

    ``zone_risks`` is the path to a table or Parquet file with zone_id and zone_risk columns. Zones
    missing from it default to ``zone_risk``.
    """
    overrides = None
    if zone_risks:
        table = Table(spark, str(zone_risks))
        overrides = table.read() if table.exists else spark.read.parquet(table.path)
    return _compute_risk_scores(
        open_models(spark, source), risk.RiskWeights(zone=zone_risk), overrides
    )


def zone_risk_calibration(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    base_risk: float = risk.RiskWeights.base,
    max_zone_risk: float = 0.30,
    default_zone_risk: float = risk.RiskWeights.zone,
) -> DataFrame:
    """Calibrate each zone's risk from its attempts and use it to score delivered orders.

    Writes the ``zone_risks`` and ``risk_scores`` tables under ``target``.
    """
    models = open_models(spark, source)
    output_dir = target or new_scratch_path(spark, "dispatch")
    weights = risk.RiskWeights(base=base_risk, zone=default_zone_risk)
    risk_table, score_table = (
        Table(spark, f"{output_dir}/{name}") for name in ("zone_risks", "risk_scores")
    )
    attempts = models.attempt_columns("zone_id", "attempt_status")
    risk_table.replace(
        risk.compute_zone_risks(attempts, models.zone_centroids, weights, max_zone_risk)
    )
    score_table.replace(_compute_risk_scores(models, weights, risk_table.read()))
    return risk.with_mean_scores(risk_table.read(), score_table.read())


def driver_assignment(spark: SparkSession, source: str) -> DataFrame:
    """Propose a driver for each attempt from its zone, falling back to its state, then any zone."""
    models = open_models(spark, source)
    models.keep("zone_centroids", "stage_drivers")
    return assignment.assign_drivers(
        models.stage_attempts, models.stage_drivers, models.zone_centroids
    )


def driver_locality_mix(spark: SparkSession, source: str) -> DataFrame:
    """Compare the distribution of locality tiers for proposed and actual drivers."""
    models = open_models(spark, source)
    return assignment.count_attempts_by_tier(
        models.stage_attempts,
        models.stage_drivers,
        models.driver_versions,
        models.zone_centroids,
    )


def _compute_risk_scores(
    models: Models, weights: risk.RiskWeights, zone_risks: DataFrame | None
) -> DataFrame:
    return risk.risk_scores(
        models.zoned_orders,
        heavy_rain_days(models.stage_weather),
        models.holiday_seed,
        models.commercial_event_seed,
        weights,
        zone_risks,
    )
