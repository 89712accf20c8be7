"""Tests for the most error-prone business rules, with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from doorstep.ingestion import ledger
from doorstep.marts import attempts, dimensions, drivers, orders
from doorstep.quality.attempts import FEED_RULES, audit_rules
from doorstep.reports import attempts as attempt_reports
from doorstep.reports import drivers as driver_reports
from doorstep.reports import orders as order_reports
from doorstep.settings import DEFAULT_SETTINGS, DateRange
from doorstep.staging import fleet, shop
from tests.support import assert_same_rows, at, make_dataframe, collect_rows

BASE_ATTEMPT = {
    "attempt_id": "a",
    "order_id": "o",
    "driver_id": "d",
    "zone_id": "north",
    "attempt_number": 1,
    "attempt_timestamp": at("2018-01-05"),
    "attempt_status": "success",
    "failed_reason_id": None,
    "synced_at": at("2018-02-01"),
}


def january(day: float | None):
    return None if day is None else at("2018-01-01") + timedelta(day - 1)


def make_staged_orders(spark, *order_specs):
    """Build staged orders purchased and approved on 1 January.

    Each spec is (order ID, status, handover day, delivery day, estimated delivery day).
    """
    rows = [
        (order_id, "c", status, january(1), january(1), *map(january, days))
        for order_id, status, *days in order_specs
    ]
    return shop.orders(make_dataframe(spark, rows, "shop_orders"))


def feed(spark, *overrides: dict):
    return make_dataframe(
        spark,
        [(BASE_ATTEMPT | override).values() for override in overrides],
        "delivery_attempts",
    )


@pytest.fixture(scope="module")
def versions(spark):
    """Build versions of a driver hired on the 2nd, renamed on the 4th, moved twice on the 5th."""
    rosters = [
        ("d", name, "car", zone_id, date(2018, 1, 2), "active", january(day))
        for name, zone_id, day in [
            ("Old", "north", 3),
            ("New", "north", 4),
            ("New", "east", 5.25),
            ("New", "south", 5.5),
        ]
    ]
    return drivers.build_versions(
        drivers.history(fleet.rosters(make_dataframe(spark, rosters, "driver_rosters")))
    )


def test_order_kpi_summary(spark):
    staged_df = make_staged_orders(
        spark,
        ("on the dot", "delivered", 2, 5, 5),
        ("late", "delivered", 2, 11, 5),
        ("backwards", "canceled", 4, 3, 5),
        ("stuck", "shipped", 2, None, 5),
        ("past the calendar", "delivered", 2, 400, 5),
        ("never sent", "unavailable", None, None, 5),
    )
    summary_df = order_reports.kpi_summary(
        orders.with_outcomes(staged_df), DEFAULT_SETTINGS
    )
    assert summary_df.first().asDict() == {
        "total_orders": 6,
        "completion_rate_pct": 60.0,
        "breach_rate_pct": 33.33,
        "avg_transit_days": 3.67,
        "avg_delay_days": 1.33,
        "avg_fulfillment_days": 5.33,
        "cancellation_rate_pct": 33.33,
    }


def test_as_of_masks_milestones_after_cutoff_for_delivered_orders_only(spark):
    staged_df = make_staged_orders(
        spark,
        ("at the cutoff", "delivered", 2, 5, 9),
        ("on its way", "delivered", 2, 6, 9),
        ("in the shop", "delivered", 6, 7, 9),
        ("backwards", "delivered", 6, 4, 9),
        ("canceled", "canceled", 6, 7, 9),
    )
    snapshot_df = orders.as_of(staged_df, january(5)).selectExpr(
        "order_id",
        "order_status",
        "day(handed_over_at)",
        "day(delivered_at)",
        "is_masked",
    )
    assert_same_rows(
        snapshot_df,
        [
            ("at the cutoff", "delivered", 2, 5, False),
            ("on its way", "shipped", 2, None, True),
            ("in the shop", "processing", None, None, True),
            ("backwards", "processing", None, 4, True),
            ("canceled", "canceled", 6, 7, False),
        ],
    )


def test_latest_same_day_version_is_effective_for_entire_day(spark, versions):
    ranges_df = versions.select(
        "driver_name", "home_zone_id", "row_effective_date", "row_end_date"
    )
    assert_same_rows(
        ranges_df,
        [
            ("Old", "north", date(2018, 1, 2), date(2018, 1, 4)),
            ("New", "south", date(2018, 1, 5), date.max),
        ],
    )
    attempts_df = feed(
        spark, *({"attempt_timestamp": january(day)} for day in (1, 2, 4.9, 5))
    )
    joined_df = attempts.with_driver_version(attempts_df, versions, "version_number")
    actual_df = joined_df.selectExpr("day(attempt_timestamp)", "version_number")
    assert_same_rows(actual_df, [(1, None), (2, 1), (4, 1), (5, 2)])


def test_success_rate_is_null_on_idle_days_and_weighted_by_attempts(spark, versions):
    failure = {"attempt_status": "failed"}
    attempts_df = feed(
        spark, {"attempt_timestamp": january(2)}, failure, failure, failure
    )
    daily_df = drivers.build_daily_fact(
        attempts_df, versions, DateRange(date(2018, 1, 1), date(2018, 1, 5))
    )
    assert_same_rows(
        daily_df.select("date_key", "total_attempts", "success_rate"),
        [
            (20180102, 1, 1.0),
            (20180103, 0, None),
            (20180104, 0, None),
            (20180105, 3, 0.0),
        ],
    )
    assert collect_rows(driver_reports.worst(daily_df, min_attempts=4, top=1)) == [
        ("d", 4, 0.25, 1.0)
    ]


def test_order_without_first_attempt_lowers_first_attempt_rate(spark):
    attempts_df = fleet.attempts(
        feed(spark, {}, {}, {"order_id": "other", "attempt_number": 2})
    )
    assert collect_rows(attempt_reports.build_kpi_summary(attempts_df)) == [
        (2, 2, 0.5, 1.0, 0.0)
    ]


def test_weather_severity_uses_per_zone_percentiles(spark):
    rows = [("mild", float(degrees), None) for degrees in range(41)]
    rows += (
        [("arid", None, 0.0)] * 29 + [("arid", None, None)] + [("new", 50.0, 99.0)] * 29
    )
    weather_df = make_dataframe(
        spark, rows, "zone_id string, temp_avg_c double, precipitation_mm double"
    )
    # The mild zone's 90th and 95th percentiles are 36 and 38 degrees.
    assert_same_rows(
        dimensions.with_weather_severity(weather_df)
        .groupBy("zone_id", "severity")
        .count(),
        [
            ("mild", "Low", 36),
            ("mild", "Medium", 2),
            ("mild", "High", 3),
            ("arid", "High", 29),
            ("arid", "Low", 1),
            ("new", "Unknown", 29),
        ],
    )


def test_zone_numbers_over_four_digits_are_not_truncated(spark):
    zones_df = spark.range(10_000).selectExpr(
        "format_string('%05d', id) AS zone_id",
        "0D AS centroid_lat",
        "0D AS centroid_lng",
        "1L AS point_count",
        "'AV' AS dominant_state",
    )
    labels = dict(
        collect_rows(dimensions.dim_zone(zones_df).select("zone_id", "zone_label"))
    )
    assert (labels["00006"], labels["09999"]) == ("AV-0007", "AV-10000")


def test_failure_takes_precedence_on_timestamp_tie_without_start_event(spark):
    messages = [
        ("run", "shop", "orders", "append", "success", 9, None, january(1)),
        ("run", "shop", "orders", "append", "failed", None, "disk full", january(1)),
    ]
    runs_df = ledger.aggregate_run_messages(
        make_dataframe(spark, messages, "load_events")
    )
    assert collect_rows(runs_df) == [(*messages[1], january(1))]


def test_each_feed_defect_violates_only_its_corresponding_rule(spark):
    failure = {
        "attempt_status": "failed",
        "failed_reason_id": "FR01",
        "attempt_timestamp": january(3),
    }
    success = {"attempt_number": 2}
    # Each order has a failed attempt followed by a successful one, with these overrides applied.
    overrides_by_order = {
        "sound": ({}, {}),
        "sound in the rain": (
            {"failed_reason_id": "FR09", "attempt_timestamp": january(4)},
            {},
        ),
        "bad_status": ({"attempt_status": "FAILED"}, {}),
        "failed_without_reason": ({"failed_reason_id": None}, {}),
        "success_with_reason": ({}, {"failed_reason_id": "FR01"}),
        "unknown_reason": ({"failed_reason_id": "FR10"}, {}),
        "number_gap": ({}, {"attempt_number": 3}),
        "time_not_increasing": ({"attempt_timestamp": january(5)}, {}),
        "success_not_last": (BASE_ATTEMPT, failure | {"attempt_timestamp": january(6)}),
        "no_handover": ({}, {}),
        "zone_mismatch": ({"zone_id": "south"}, {}),
        "final_outcome": ({}, failure | {"attempt_timestamp": january(6)}),
        "success_time": ({}, {"attempt_timestamp": january(6)}),
        "weather_reason": ({"failed_reason_id": "FR09"}, {}),
        "unknown_driver": ({"driver_id": "stranger"}, {}),
        "hired_later": ({"driver_id": "new"}, {"driver_id": "new"}),
        "driver_not_active": ({"driver_id": "resting"}, {}),
        "without_driver": ({"driver_id": None}, {}),
        "before_handover": ({"attempt_timestamp": january(2)}, {}),
    }
    attempt_specs = [
        defaults
        | override
        | {"order_id": order_id, "attempt_id": f"{order_id} {index}"}
        for order_id, overrides in overrides_by_order.items()
        for index, (defaults, override) in enumerate(
            zip((failure, success), overrides, strict=True)
        )
    ]
    order_specs = [
        (
            order_id,
            "shipped" if order_id == "success_not_last" else "delivered",
            None if order_id == "no_handover" else 2,
            5,
            9,
        )
        for order_id in overrides_by_order
    ]
    driver_rows = [
        ("d", date(2018, 1, 1), "active"),
        ("new", date(2018, 1, 5), "active"),
        ("resting", date(2018, 1, 1), "inactive"),
    ]
    audit_df = audit_rules(
        feed(spark, attempt_specs[0], *attempt_specs),
        make_staged_orders(spark, *order_specs).selectExpr("*", "'north' AS zone_id"),
        make_dataframe(
            spark, [("north", date(2018, 1, 4))], "zone_id string, weather_date date"
        ),
        make_dataframe(
            spark, driver_rows, "driver_id string, hire_date date, driver_status string"
        ),
    )
    expected = dict.fromkeys(["duplicate_id", *FEED_RULES], 1)
    # A missing handover is an order-level violation, so both of the order's attempts are counted.
    expected |= {"no_handover": 2, "unknown_order": 0}
    assert dict(collect_rows(audit_df.drop("is_hard"))) == expected


@pytest.mark.parametrize(
    "other", [[(1, 0.5)], [(1, 0.5), (1, 0.5001)], [(1, 0.5), (1, None)]]
)
def test_assert_same_rows_detects_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 0.5), (1, 0.5)], other)
