"""Impact of holidays and campaigns on daily order volume, relative to normal days.

Orders are aggregated by day first, so all later steps, including window functions, operate on at
most one row per date.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from doorstep import domain
from doorstep.demand.special_days import with_day_names
from doorstep.errors import DataQualityError
from doorstep.functions.sql import array_of, literal, aliased_columns, is_in
from doorstep.settings import DateRange

CAMPAIGN_DAY = "Commercial_Event"
HOLIDAY = "Public_Holiday"
NORMAL_DAY = "Normal_Day"

# Minimum percent change from the baseline for each tier.
TIER_THRESHOLDS = {
    domain.MEGA_BOOST: 50,
    domain.HIGH_BOOST: 15,
    domain.NEUTRAL: -15,
    domain.MILD_DROP: -50,
}

# Gift-giving dates, for which customers order in advance.
GIFT_DAYS = (
    date(2017, 5, 14),
    date(2017, 6, 12),
    date(2017, 8, 13),
    date(2018, 5, 13),
    date(2018, 6, 12),
    date(2018, 8, 12),
)
# Day offsets from a gift day: the output range, and the subrange searched for the peak.
LEADUP_OFFSETS = (-30, 2)
PEAK_OFFSETS = (-15, -3)
SMOOTHING_NEIGHBOURS = 3


def count_daily_orders(orders: DataFrame) -> DataFrame:
    """Count staged orders by purchase date. Dates with no orders are omitted."""
    by_date = orders.groupBy(*aliased_columns(order_date="date(purchased_at)"))
    return by_date.agg(*aliased_columns(order_count="count(*)"))


def typed_days(
    orders: DataFrame,
    holidays: DataFrame,
    campaign_days: DataFrame,
    clean_window: DateRange,
) -> DataFrame:
    """Return daily order counts labelled by day type. Campaigns take precedence over holidays."""
    days = with_day_names(
        count_daily_orders(orders), "order_date", holidays, campaign_days
    )
    return days.selectExpr(
        "*",
        f"""CASE WHEN event_name IS NOT NULL THEN {literal(CAMPAIGN_DAY)}
                 WHEN holiday_name IS NOT NULL THEN {literal(HOLIDAY)}
                 ELSE {literal(NORMAL_DAY)} END AS day_type""",
        f"{clean_window.contains('order_date')} AS is_clean_window",
    )


def compute_day_type_stats(daily_orders: DataFrame) -> DataFrame:
    """Compute the mean, median and maximum daily orders per day type in the clean window."""
    by_day_type = daily_orders.where("is_clean_window").groupBy("day_type")
    return by_day_type.agg(
        *aliased_columns(
            day_count="count(*)",
            mean_orders="avg(order_count)",
            median_orders="percentile(order_count, 0.5)",
            max_orders="max(order_count)",
        )
    )


def rank_event_impact(daily_orders: DataFrame) -> DataFrame:
    """Rank and tier campaigns and holidays in the clean window against its normal-day mean.

    Days are grouped by name: a holiday is aggregated across years, each campaign separately.
    """
    event_stats = (
        daily_orders.where("is_clean_window")
        .groupBy(
            "day_type", *aliased_columns(name="coalesce(event_name, holiday_name)")
        )
        .agg(*aliased_columns(day_count="count(*)", avg_orders="avg(order_count)"))
    )
    is_normal = f"day_type = {literal(NORMAL_DAY)}"
    pct_change = "round(100 * (avg_orders - baseline_orders) / baseline_orders, 6)"
    with_baseline = (
        event_stats.selectExpr(
            "*", f"max(IF({is_normal}, avg_orders, NULL)) OVER () baseline_orders"
        )
        .where(f"NOT {is_normal}")
        .selectExpr("*", f"{pct_change} AS pct_vs_baseline")
    )
    return with_baseline.selectExpr(
        "*",
        f"{_impact_tier_expr('pct_vs_baseline')} AS impact_tier",
        "row_number() OVER (ORDER BY avg_orders DESC, day_type, name) AS impact_rank",
    )


def assign_holiday_tiers(holidays: DataFrame, ranking: DataFrame) -> DataFrame:
    """Add each holiday's impact tier by name, defaulting to neutral if it has no sales data."""
    return _with_impact_tier(
        holidays, ranking, HOLIDAY, "local_name", "holiday_impact_tier"
    )


def assign_campaign_tiers(campaign_days: DataFrame, ranking: DataFrame) -> DataFrame:
    """Add each campaign's tier to its days, defaulting to neutral if it has no sales data."""
    days = campaign_days.selectExpr("event_date", "event_name")
    return _with_impact_tier(days, ranking, CAMPAIGN_DAY, "event_name", "event_tier")


def with_holiday_overlap(campaign_days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Flag campaign days that are also holidays."""
    holiday_dates = broadcast(holidays.selectExpr("holiday_date"))
    return campaign_days.join(
        holiday_dates, expr("event_date = holiday_date"), "left"
    ).selectExpr(
        *campaign_days.columns, "holiday_date IS NOT NULL AS is_holiday_overlap"
    )


def validate_day_tiers(days: DataFrame, date_col: str, tier_col: str) -> None:
    """Raise ``DataQualityError`` if ``days`` has nulls, duplicate dates or unknown tiers."""
    has_null = " OR ".join(f"{column} IS NULL" for column in days.columns)
    violations = days.selectExpr(
        f"count_if({has_null}) AS rows_with_nulls",
        f"count({date_col}) - count(DISTINCT {date_col}) AS repeated_dates",
        f"count_if(NOT {is_in(tier_col, domain.IMPACT_TIERS)}) AS unknown_tiers",
    ).first()
    if any(violations):
        raise DataQualityError(
            f"The rated days by {date_col} are invalid: {violations.asDict()}"
        )


def gift_day_leadup(
    orders: DataFrame, gift_days: Sequence[date] = GIFT_DAYS
) -> DataFrame:
    """Return daily orders around each gift day, with a centred moving average and a peak flag."""
    start, end = LEADUP_OFFSETS
    periods = [
        DateRange(day + timedelta(start), day + timedelta(end)) for day in gift_days
    ]
    in_any_period = " OR ".join(period.contains("purchased_at") for period in periods)
    daily_orders = (
        count_daily_orders(orders.where(in_any_period))
        .selectExpr(f"explode({array_of(sorted(set(gift_days)))}) AS target_date", "*")
        .selectExpr("*", "datediff(order_date, target_date) AS day_offset")
        .where(f"day_offset BETWEEN {start} AND {end}")
    )
    window = f"""
        OVER (PARTITION BY target_date ORDER BY order_date
              ROWS BETWEEN {SMOOTHING_NEIGHBOURS} PRECEDING AND {SMOOTHING_NEIGHBOURS} FOLLOWING)"""
    smoothed = daily_orders.selectExpr(
        "target_date",
        "order_date",
        "day_offset",
        "order_count",
        f"""IF(count(*) {window} = {2 * SMOOTHING_NEIGHBOURS + 1},
               avg(order_count) {window}, NULL) AS smoothed_count""",
    )
    peak_start, peak_end = PEAK_OFFSETS
    peak_candidate = (
        f"IF(day_offset BETWEEN {peak_start} AND {peak_end}, smoothed_count, NULL)"
    )
    rank = f"row_number() OVER (PARTITION BY target_date ORDER BY {peak_candidate} DESC, order_date)"
    return smoothed.selectExpr(
        "*", f"{peak_candidate} IS NOT NULL AND {rank} = 1 AS is_peak"
    )


def _impact_tier_expr(pct_change: str) -> str:
    when_clauses = " ".join(
        f"WHEN {pct_change} >= {threshold} THEN {literal(tier)}"
        for tier, threshold in TIER_THRESHOLDS.items()
    )
    return f"""
        CASE WHEN {pct_change} IS NULL THEN {literal(domain.NEUTRAL)}
             {when_clauses}
             ELSE {literal(domain.SEVERE_DROP)} END"""


def _with_impact_tier(
    days: DataFrame, ranking: DataFrame, day_type: str, name_col: str, tier_col: str
) -> DataFrame:
    # Safe to broadcast: the ranking has at most one row per day in the clean window.
    tiers = ranking.where(f"day_type = {literal(day_type)}").selectExpr(
        "name", "impact_tier"
    )
    return days.join(broadcast(tiers), expr(f"{name_col} = name"), "left").selectExpr(
        *days.columns, f"coalesce(impact_tier, {literal(domain.NEUTRAL)}) AS {tier_col}"
    )
