"""Test that data quality checks that pass on valid builds detect corrupted data."""

import pytest
from pyspark.sql.functions import col, expr, lit

from doorstep.errors import DataQualityError, DoorstepError
from doorstep.plans.warehouse import open_models
from doorstep.quality import attempts, drivers, model_tests, orders, queries
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    make_dataframe,
    collect_rows,
)


@pytest.fixture(scope="module")
def warehouse(spark, warehouse_dir):
    return open_models(spark, warehouse_dir)


def test_each_model_test_type_counts_and_lists_violations(spark):
    child_rows = [(1, "a"), (1, "b"), (1, "b"), (9, "c"), (None, "a"), (None, None)]
    models = {
        "child": make_dataframe(spark, child_rows, "id int, kind string"),
        "parent": make_dataframe(spark, [(1,), (1,), (None,)], "key int"),
    }
    expected = {
        model_tests.Unique("child", "id"): (1, "error"),
        model_tests.Unique("child", "kind", together_with=("id",)): (1, "error"),
        model_tests.NotNull("child", "id", severity="warn"): (2, "warn"),
        model_tests.NotNull("child", "kind", where="id = 1"): (0, "pass"),
        model_tests.AcceptedValues("child", "kind", ("a", "b")): (1, "error"),
        model_tests.InRange("child", "id", 1, 8): (1, "error"),
        model_tests.Expression("child", "id", "id > 1"): (3, "error"),
        model_tests.Relationship("child", "id", "parent", "key"): (1, "error"),
    }
    assert_same_rows(
        model_tests.report(expected, models),
        [
            (test.kind, "child", test.column, *result)
            for test, result in expected.items()
        ],
    )
    for test, (failures, _) in expected.items():
        assert test.offenders(models).count() == failures


@pytest.mark.parametrize(
    ("column", "damage", "caught_by"),
    [
        ("is_eligible", "false", {"flag_logic"}),
        ("transit_days", "NULL", {"quality_vs_duration"}),
        (
            "transit_quality",
            "'zero_duration'",
            {"quality_vs_duration", "quality_vs_timestamps"},
        ),
        ("is_masked", "true", {"masked_rows"}),
        ("carrier_date_key", "NULL", {"terminal_keys"}),
    ],
)
def test_corrupted_order_violates_expected_rules(
    warehouse, sample_dir, column, damage, caught_by
):
    invalid_ids = set(
        run_sql_definition("order_fact_offenders", sample_dir)["order_id"].to_pylist()
    )
    outcomes = run_sql_definition("order_outcomes", sample_dir).to_pylist()
    order_id = min(
        {order["order_id"] for order in outcomes if order["is_successful"]}
        - invalid_ids
    )
    order_df = warehouse.fact_order_lifecycle.where(col("order_id") == order_id)
    violations_df = orders.offenders(
        order_df.withColumn(column, expr(damage)), warehouse.stage_orders
    )
    assert {rule for _, rule, *_ in collect_rows(violations_df)} == caught_by


def test_violations_are_looked_up_by_test_name(spark, warehouse, warehouse_dir):
    test_name = "not_null:fact_delivery_attempts.driver_key"
    expected_df = warehouse.fact_delivery_attempts.where("driver_key IS NULL")
    assert_same_rows(
        queries.model_test_offenders(spark, warehouse_dir, test_name), expected_df
    )
    with pytest.raises(DoorstepError, match="No test"):
        queries.model_test_offenders(spark, warehouse_dir, "unique:nothing.id")


def test_violation_count_must_equal_baseline(spark, warehouse_dir):
    unresolved_count = queries.order_fact_offenders(
        spark, warehouse_dir, "unresolved"
    ).count()
    for baseline in (unresolved_count - 1, unresolved_count, unresolved_count + 1):
        result_df = queries.order_fact_assertions(
            spark, warehouse_dir, {"unresolved": baseline}
        )
        assert result_df.where("rule = 'unresolved'").first().passed == (
            baseline == unresolved_count
        )


def test_strict_audit_reports_every_violated_hard_rule(spark, awkward_dir):
    with pytest.raises(DataQualityError) as exc_info:
        queries.attempt_rule_audit(spark, awkward_dir, strict=True)
    reported_rules = {
        rule for rule in attempts.FEED_RULES if rule in str(exc_info.value)
    }
    assert reported_rules == set(attempts.FEED_RULES) - set(attempts.SOFT_RULES)


def test_soft_violations_pass_strict_audit(spark):
    audit_rows = [("without_driver", 5, False), ("bad_status", 0, True)]
    attempts.require_no_hard_violations(
        make_dataframe(
            spark, audit_rows, "rule string, violations bigint, is_hard boolean"
        )
    )


def test_driver_versions_overlapping_on_boundary_date_are_rejected(warehouse):
    drivers.require_no_overlaps(warehouse.dim_driver)
    extended_end_date = expr("IF(is_current, row_end_date, row_end_date + 1)")
    with pytest.raises(DataQualityError, match="overlap"):
        drivers.require_no_overlaps(
            warehouse.dim_driver.withColumn("row_end_date", extended_end_date)
        )


def test_coverage_check_detects_missing_day_and_multiple_current_versions(warehouse):
    versions_df = warehouse.dim_driver
    daily_df = warehouse.fact_driver_daily
    calendar = warehouse.settings.calendar
    gap_result_df = drivers.check_calendar_coverage(
        versions_df, daily_df.where("date_key <> 20180101"), calendar
    )
    assert (
        gap_result_df.where("NOT passed").count()
        == daily_df.where("date_key = 20180101").count()
        > 0
    )
    all_current_df = versions_df.withColumn("is_current", lit(True))
    all_current_result_df = drivers.check_calendar_coverage(
        all_current_df, daily_df, calendar
    )
    assert collect_rows(
        all_current_result_df.where("version_number > 1").select("passed").distinct()
    ) == [(False,)]


def test_reconciliation_detects_duplicate_and_missing_rows(warehouse):
    attempts_df = warehouse.fact_delivery_attempts
    daily_df = warehouse.fact_driver_daily
    result_df = drivers.reconcile_facts(
        warehouse.raw("delivery_attempts"),
        warehouse.dim_driver,
        attempts_df.union(attempts_df.where("attempt_number = 3")),
        daily_df.where("is_active_day"),
        warehouse.settings.calendar,
    )
    differences = dict(collect_rows(result_df.select("check_name", "difference")))
    assert (
        differences["attempt_rows"] == attempts_df.where("attempt_number = 3").count()
    )
    assert differences["attempt_ids"] == 0
    assert (
        differences["driver_day_rows"] == -daily_df.where("NOT is_active_day").count()
    )
