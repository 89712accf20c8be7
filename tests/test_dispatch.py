"""Tests for driver assignment (against a cross join of attempts and drivers) and risk scores."""

from collections import Counter
from datetime import date

from doorstep.dispatch import assignment, queries, risk
from doorstep.plans.models import Models
from doorstep.staging.weather import heavy_rain_days
from tests.awkward import ZONE_IDS
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    make_dataframe,
    collect_rows,
)


def test_each_attempt_is_assigned_eligible_driver_from_nearest_pool(spark, awkward_dir):
    candidates = collect_rows(run_sql_definition("driver_candidates", awkward_dir))
    expected = {attempt_id: rest for attempt_id, *rest in candidates}
    assignments = collect_rows(queries.driver_assignment(spark, awkward_dir))
    assert sorted(attempt_id for attempt_id, *_ in assignments) == sorted(expected)
    assert {tier for _, tier, _, _ in assignments} == set(assignment.TIERS)
    for attempt_id, tier, candidate_count, driver_id in assignments:
        assert [tier, candidate_count] == expected[attempt_id][:2]
        assert driver_id in expected[attempt_id][2]


def test_assignment_is_balanced_and_independent_of_partitioning(spark):
    driver_rows = [
        (f"d{day}", "home", date(2018, 1, day), "active") for day in range(1, 8)
    ]
    drivers_df = make_dataframe(
        spark,
        driver_rows,
        "driver_id string, home_zone_id string, hire_date date, driver_status string",
    )
    zones_df = make_dataframe(spark, [], "zone_id string, dominant_state string")
    attempts_df = spark.range(5000).selectExpr(
        "string(id) attempt_id",
        "'home' zone_id",
        "TIMESTAMP_NTZ '2018-01-05' attempt_timestamp",
    )
    assignments = collect_rows(
        assignment.assign_drivers(attempts_df, drivers_df, zones_df)
    )
    attempts_per_driver = Counter(driver_id for *_, driver_id in assignments)
    assert sorted(attempts_per_driver) == ["d1", "d2", "d3", "d4", "d5"]
    assert all(900 < count < 1100 for count in attempts_per_driver.values())
    repartitioned_df = assignment.assign_drivers(
        attempts_df.repartition(3), drivers_df.repartition(2), zones_df
    )
    assert sorted(collect_rows(repartitioned_df)) == sorted(assignments)


def test_zone_risk_overrides_default(spark, awkward_dir):
    models = Models(spark, awkward_dir)
    scores_df = risk.risk_scores(
        models.zoned_orders,
        heavy_rain_days(models.stage_weather),
        models.holiday_seed,
        models.commercial_event_seed,
        risk.RiskWeights(),
        zone_risks=make_dataframe(
            spark, [(ZONE_IDS[0], 0.3)], "zone_id string, zone_risk double"
        ),
    )
    expected = [
        (
            order_id,
            zone_id,
            *factors,
            min(score + 0.2, 0.85) if zone_id == ZONE_IDS[0] else score,
        )
        for order_id, zone_id, *factors, score in collect_rows(
            run_sql_definition("delivery_risk_scores", awkward_dir)
        )
    ]
    assert_same_rows(scores_df, expected)
