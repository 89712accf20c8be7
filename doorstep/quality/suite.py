"""Apply data quality checks to a set of models, and define the checks that every build runs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from doorstep.plans.models import Models
from doorstep.quality import attempts, drivers, model_tests, orders
from doorstep.quality.declarations import (
    FEED_TESTS,
    MODEL_TESTS,
    STAGING_TESTS,
    STAR_SCHEMA_TESTS,
)


def staging_tests(models: Models) -> DataFrame:
    """Run the staging tests, including those for the shop feeds if they were landed."""
    tests = STAGING_TESTS + (FEED_TESTS if models.landing else ())
    return model_tests.report(
        [test for test in tests if test.model not in models.unread], models
    )


def star_schema_tests(models: Models) -> DataFrame:
    """Run the star schema integrity tests on the marts."""
    return model_tests.report(STAR_SCHEMA_TESTS, models)


def declared_tests(models: Models) -> DataFrame:
    """Run the declared model tests."""
    return model_tests.report(MODEL_TESTS, models)


def order_assertions(
    models: Models, baselines: Mapping[str, int] = orders.BASELINES
) -> DataFrame:
    """Evaluate the assertions on the order fact table."""
    return orders.evaluate_assertions(
        models.order_fact_core, models.stage_orders, baselines
    )


def attempt_assertions(models: Models) -> DataFrame:
    """Return the attempts that fail an assertion on the attempt fact table."""
    return attempts.find_assertion_failures(
        models.flagged_attempts, models.order_outcomes, models.driver_versions
    )


def version_overlaps(models: Models) -> DataFrame:
    """Return overlapping versions in the driver dimension."""
    return drivers.find_version_overlaps(models.driver_versions)


def calendar_coverage(models: Models) -> DataFrame:
    """Check each driver version's calendar coverage in the daily fact table."""
    return drivers.check_calendar_coverage(
        models.driver_versions, models.fact_driver_daily, models.settings.calendar
    )


def reconciliation(models: Models) -> DataFrame:
    """Reconcile the attempt and driver facts with their inputs."""
    return drivers.reconcile_facts(
        models.raw("delivery_attempts"),
        models.driver_versions,
        models.fact_delivery_attempts,
        models.fact_driver_daily,
        models.settings.calendar,
    )


@dataclass(frozen=True)
class Check:
    """A check function and the SQL predicate that selects findings from its results."""

    run: Callable[[Models], DataFrame]
    is_finding: str = "true"


BUILD_CHECKS = {
    "staging_test_report": Check(staging_tests, "test_status <> 'pass'"),
    "star_schema_integrity": Check(star_schema_tests, "test_status <> 'pass'"),
    "model_test_report": Check(declared_tests, "test_status <> 'pass'"),
    "order_fact_assertions": Check(order_assertions, "NOT passed"),
    "attempt_assertion_failures": Check(attempt_assertions),
    "dim_driver_overlaps": Check(version_overlaps),
    "driver_calendar_coverage": Check(calendar_coverage, "NOT passed"),
    "layer_reconciliation": Check(reconciliation, "NOT passed"),
}
