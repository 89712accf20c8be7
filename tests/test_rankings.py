"""Test ranking size thresholds, tie-breaking and other reports against hand-computed results."""

import json
from datetime import date

import pytest

from doorstep.demand.special_days import holiday_entries
from doorstep.dispatch.queries import delivery_risk_scores, zone_risk_calibration
from doorstep.reports import queries
from tests.support import (
    assert_same_rows,
    at,
    make_dataframe,
    collect_rows,
    write_tables,
)

BOUGHT, DUE, DELIVERED, LATER = (at(f"2018-02-0{day}") for day in (1, 2, 3, 4))

# Each zone has its own state and driver. Values are (total orders, late orders with a failed attempt).
ZONES = {
    "A": (29, 29),
    "B": (30, 15),
    "C": (50, 50),
    "D": (51, 17),
    "E": (100, 100),
    "F": (101, 0),
    "G": (102, 51),
    "H": (102, 51),
}
ZONE_IDS = {state: f"g16_r{1280 + i}_c2080" for i, state in enumerate(ZONES)}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    orders, attempts = [], []
    for state, (order_count, late_count) in ZONES.items():
        for i in range(order_count):
            order_id, is_late = f"{state}{i}", i < late_count
            milestones = (BOUGHT, BOUGHT, DUE, DELIVERED, DUE if is_late else LATER)
            outcome = ("failed", "FR01") if is_late else ("success", None)
            orders.append((order_id, state, "delivered", *milestones))
            attempts.append(
                (
                    order_id,
                    order_id,
                    state,
                    ZONE_IDS[state],
                    1,
                    DELIVERED,
                    *outcome,
                    LATER,
                )
            )
    return write_tables(
        tmp_path_factory.mktemp("rankings"),
        shop_orders=orders,
        delivery_attempts=attempts,
        shop_customers=[(state, state, state, "town", state) for state in ZONES],
        geo_points=[
            (state, -10 + n / 16, -50.0, "town", state) for n, state in enumerate(ZONES)
        ],
        driver_rosters=[
            (s, s, "car", ZONE_IDS[s], date(2017, 1, 1), "active", BOUGHT)
            for s in ZONES
        ],
        weather_daily=[
            (ZONE_IDS[s], DELIVERED.date(), 1, 1, 1, 0, "archive", LATER) for s in ZONES
        ],
        holiday_responses=[],
        commercial_events=[],
    )


@pytest.mark.parametrize(
    ("report", "column", "expected"),
    [
        (queries.zone_breach_ranking, "dominant_state", "CEBGHDF"),
        (queries.zone_breach_hotspots, "dominant_state", "EGHDF"),
        (queries.state_quarter_breaches, "dominant_state", "GHF"),
        (queries.worst_drivers, "driver_id", "GHF"),
        (queries.worst_first_attempt_zones, "zone_label", "EGHDF"),
    ],
)
def test_rankings_exclude_small_groups_and_break_ties_by_name(
    spark, data_dir, report, column, expected
):
    assert (
        "".join(row[column][0] for row in report(spark, data_dir).collect()) == expected
    )


def test_backlog_includes_order_until_day_before_delivery(spark, data_dir):
    expected = [(BOUGHT.date(), "B", 30, 0, 0, 0.0), (DUE.date(), "B", 30, 30, 15, 1.0)]
    assert_same_rows(
        queries.daily_order_backlog(spark, data_dir).where("state = 'B'"), expected
    )


def test_calibrated_zone_risks_are_saved_for_scoring_job(spark, data_dir, tmp_path):
    risks_by_zone = {
        row[0]: row[1:]
        for row in collect_rows(zone_risk_calibration(spark, data_dir, tmp_path))
    }
    assert risks_by_zone[ZONE_IDS["D"]] == pytest.approx(
        (51, 1 / 3, 1 / 3 - 0.05, 51, 1 / 3 + 0.15 / 3)
    )
    scores_df = delivery_risk_scores(
        spark, data_dir, zone_risks=tmp_path / "zone_risks"
    )
    actual_df = scores_df.where("order_id IN ('E0', 'F0')").select(
        "order_id", "risk_score"
    )
    assert_same_rows(actual_df, [("E0", 0.05 + 0.30 + 0.15), ("F0", 0.05)])


def test_latest_holiday_response_is_used_despite_duplicate_json_keys(spark):
    old_json = json.dumps(
        [{"date": "2018-05-01", "localName": "Old", "name": "", "countryCode": "BR"}]
    )
    new_json = old_json.replace(
        '"name"', '"note": 1, "note": 2, "localName": "New", "name"'
    )
    responses = [(1, 2018, 200, old_json, BOUGHT), (2, 2018, 200, new_json, LATER)]
    entries_df = holiday_entries(make_dataframe(spark, responses, "holiday_responses"))
    assert collect_rows(entries_df.select("local_name", "problem")) == [("New", None)]
