"""Entry points for holidays, campaigns and daily demand.

``source`` is a built warehouse or a directory of raw tables. Seeds are written under ``target``,
which defaults to a new scratch directory.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from doorstep.demand import impact
from doorstep.plans import seeds
from doorstep.plans.warehouse import Warehouse, open_models


def holiday_seed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build a validated seed table with impact tiers from the holiday API responses."""
    return seeds.store_holiday_seed(Warehouse(spark, data_dir, target))


def commercial_event_seed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build a validated seed table with one row per campaign day and its impact tier."""
    warehouse = Warehouse(spark, data_dir, target)
    return impact.with_holiday_overlap(
        seeds.store_campaign_seed(warehouse), warehouse.holidays
    )


def daily_order_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count orders per day and classify each day as campaign, holiday or normal."""
    return open_models(spark, source).typed_days


def day_type_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compare daily order volume on campaign days, holidays and normal days."""
    return impact.compute_day_type_stats(open_models(spark, source).typed_days)


def event_impact_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank campaigns and holidays into five tiers by daily orders relative to normal days."""
    return open_models(spark, source).impact_ranking


def gift_day_leadup(
    spark: SparkSession, source: str, gift_days: Sequence[date] = impact.GIFT_DAYS
) -> DataFrame:
    """Smooth daily order counts in the lead-up to each gift day and flag the peak."""
    return impact.gift_day_leadup(open_models(spark, source).stage_orders, gift_days)
