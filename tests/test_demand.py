"""Tests for impact tier boundaries and calendar seed validation and logging."""

import logging
from datetime import date

import pytest

from doorstep import domain
from doorstep.demand import impact, queries
from doorstep.errors import DataQualityError
from tests.support import make_dataframe, collect_rows

DAYS_SCHEMA = """
    order_count bigint, event_name string, holiday_name string, day_type string,
    is_clean_window boolean"""


def compute_impact_tiers(spark, days: list[tuple]) -> dict[str, str]:
    return dict(
        collect_rows(
            impact.rank_event_impact(make_dataframe(spark, days, DAYS_SCHEMA)).select(
                "name", "impact_tier"
            )
        )
    )


def test_tier_lower_bounds_are_inclusive(spark):
    expected = {
        "150": domain.MEGA_BOOST,
        "149": domain.HIGH_BOOST,
        "115": domain.HIGH_BOOST,
        "114": domain.NEUTRAL,
        "85": domain.NEUTRAL,
        "84": domain.MILD_DROP,
        "50": domain.MILD_DROP,
        "49": domain.SEVERE_DROP,
    }
    campaigns = [
        (int(order_count), order_count, None, impact.CAMPAIGN_DAY, True)
        for order_count in expected
    ]
    assert (
        compute_impact_tiers(
            spark, [(100, None, None, impact.NORMAL_DAY, True), *campaigns]
        )
        == expected
    )


def test_tier_is_neutral_without_baseline_days_in_window(spark):
    days = [
        (5, None, "Feast", impact.HOLIDAY, True),
        (100, None, None, impact.NORMAL_DAY, False),
    ]
    assert compute_impact_tiers(spark, days) == {"Feast": domain.NEUTRAL}


@pytest.mark.parametrize(
    ("bad_row", "problem"),
    [
        ((date(2018, 1, 1), "Other", domain.NEUTRAL), "'repeated_dates': 1"),
        ((date(2018, 1, 2), None, domain.NEUTRAL), "'rows_with_nulls': 1"),
        ((date(2018, 1, 2), "Other", "Tier_6"), "'unknown_tiers': 1"),
    ],
)
def test_invalid_seeds_are_rejected(spark, bad_row, problem):
    rows = [(date(2018, 1, 1), "Feast", domain.NEUTRAL), bad_row]
    seed_df = make_dataframe(spark, rows, "day date, name string, tier string")
    with pytest.raises(DataQualityError, match=problem):
        impact.validate_day_tiers(seed_df, "day", "tier")


def test_seeds_log_rejected_records_and_date_conflicts(spark, awkward_dir, caplog):
    caplog.set_level(logging.INFO, "doorstep")
    queries.holiday_seed(spark, awkward_dir)
    queries.commercial_event_seed(spark, awkward_dir)
    assert set(caplog.messages) == {
        "Holidays of 2016: bad_date (2)",
        "Holidays of 2017: no_usable_response (1)",
        "Holidays of 2018: bad_date (2)",
        "Holidays of 2018: missing_name (1)",
        "Holidays of 2018: other_country (2)",
        "2 day(s) are claimed by several campaigns, and 2 are holidays too",
    }
