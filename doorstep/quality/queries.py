"""Data quality entry points. ``source`` is a built warehouse or a directory of raw tables.

For raw tables, the fact tables under test are built and materialized first, so the checks run on
the same data that consumers would read.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from doorstep.plans.build import open_or_build_marts
from doorstep.plans.warehouse import open_models
from doorstep.quality import attempts, drivers, orders, suite
from doorstep.quality.declarations import get_declared_test
from doorstep.sources.scratch import materialize
from doorstep.staging.weather import heavy_rain_days


def staging_test_report(spark: SparkSession, source: str) -> DataFrame:
    """Test the keys, accepted values and relationships of the staged sources before the build."""
    return suite.staging_tests(open_models(spark, source))


def model_test_report(spark: SparkSession, source: str) -> DataFrame:
    """Run the uniqueness, not-null, accepted-value, relationship, expression and range tests."""
    models = open_models(spark, source)
    models.keep("zone_centroids", "zip_zone_map", "stage_weather", "driver_versions")
    models.keep("fact_delivery_attempts")
    return suite.declared_tests(models)


def model_test_offenders(
    spark: SparkSession,
    source: str,
    test: str = "relationships:fact_delivery_attempts.order_id",
) -> DataFrame:
    """List the rows that fail a declared test; by default, attempts with no matching order."""
    return get_declared_test(test).offenders(open_models(spark, source))


def star_schema_integrity(spark: SparkSession, source: str) -> DataFrame:
    """Verify dimension key uniqueness and the referential integrity of the fact tables."""
    return suite.star_schema_tests(open_or_build_marts(spark, source))


def order_fact_assertions(
    spark: SparkSession, source: str, baselines: Mapping[str, int] = orders.BASELINES
) -> DataFrame:
    """Check the order fact's invariants, and compare its known anomalies with their baselines."""
    models = open_models(spark, source)
    models.keep("order_fact_core")
    return suite.order_assertions(models, baselines)


def order_fact_offenders(
    spark: SparkSession, source: str, rule: str | None = None
) -> DataFrame:
    """List the orders flagged by the order assertions, optionally for a single rule."""
    models = open_models(spark, source)
    return orders.offenders(models.order_fact_core, models.stage_orders, rule)


def attempt_rule_audit(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Audit the attempt feed against nineteen rules; if ``strict``, fail on any hard violation."""
    models = open_models(spark, source)
    audit = attempts.audit_rules(
        models.raw("delivery_attempts"),
        models.zoned_orders,
        heavy_rain_days(models.stage_weather),
        models.stage_drivers,
    )
    if strict:
        audit = materialize(audit, "attempt_rule_audit")
        attempts.require_no_hard_violations(audit)
    return audit


def attempt_assertion_failures(spark: SparkSession, source: str) -> DataFrame:
    """List the attempts that are inconsistent with their order lifecycle or driver status."""
    return suite.attempt_assertions(open_models(spark, source))


def layer_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the attempt and driver facts with their inputs."""
    models = open_models(spark, source)
    models.keep("driver_versions", "stage_attempts")
    models.keep("fact_delivery_attempts", "fact_driver_daily")
    return suite.reconciliation(models)


def driver_version_overlaps(spark: SparkSession, source: str) -> DataFrame:
    """Find history versions that overlap at date granularity; fail if dimension versions do."""
    models = open_models(spark, source)
    models.keep("driver_history")
    drivers.require_no_overlaps(models.driver_versions)
    return drivers.find_history_overlaps(models.driver_history)


def driver_calendar_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Verify that each driver version has the expected number of days in the daily fact table."""
    models = open_models(spark, source)
    models.keep("fact_driver_daily")
    return suite.calendar_coverage(models)
