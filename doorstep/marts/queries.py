"""Entry points that each build one table from the raw tables in ``data_dir``.

Each writes its table under ``target``, or to a new working directory, and returns the stored rows.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from doorstep.marts.orders import LIFECYCLE_COLUMNS
from doorstep.plans import updates
from doorstep.plans.models import Models
from doorstep.plans.warehouse import Warehouse, open_for_update
from doorstep.settings import DEFAULT_SETTINGS, Period

DEFAULT_CUTOFF = datetime(2018, 6, 1)


def order_item_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Aggregate order items into exact price, freight and item totals per order."""
    return Warehouse(spark, data_dir, target).store("order_item_totals")


def order_lifecycle(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the order lifecycle table: durations, outcome flags, zone, totals and weather."""
    lifecycle_df = Warehouse(spark, data_dir, target).store("order_lifecycle")
    return lifecycle_df.selectExpr(*LIFECYCLE_COLUMNS)


def driver_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the rosters into the stored SCD Type 2 driver history."""
    return updates.update_driver_history(Warehouse(spark, data_dir, target))


def dim_date(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the date dimension with holidays, campaigns and their impact tiers."""
    return Warehouse(spark, data_dir, target).store("dim_date")


def dim_zone(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the zone dimension with a key and a readable label. History is not tracked."""
    return Warehouse(spark, data_dir, target).store("dim_zone")


def dim_weather(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the weather dimension, classifying each day against its zone's percentiles."""
    return Warehouse(spark, data_dir, target).store("dim_weather")


def dim_weather_for_bi(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Filter the weather dimension to the zone-days referenced by a fact table."""
    return Warehouse(spark, data_dir, target).store("dim_weather_for_bi")


def dim_driver(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the driver dimension: numbered versions with non-overlapping date ranges."""
    return Warehouse(spark, data_dir, target).store("dim_driver")


def fact_order_lifecycle(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the accumulating snapshot fact for orders, with zone, weather and five date keys."""
    return Warehouse(spark, data_dir, target).store("fact_order_lifecycle")


def fact_delivery_attempts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the attempt fact, with the driver version and weather as of the attempt date."""
    return Warehouse(spark, data_dir, target).store("fact_delivery_attempts")


def fact_driver_daily(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the periodic snapshot fact: one row per driver and day, including idle days."""
    warehouse = Warehouse(spark, data_dir, target)
    warehouse.keep("driver_versions")
    return warehouse.store("fact_driver_daily")


def bridge_order_failed_reason(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the weighted bridge table between orders and their attempts' failure reasons."""
    return Warehouse(spark, data_dir, target).store("bridge_order_failed_reason")


def order_lifecycle_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Rebuild the order fact as of a cutoff, masking later handovers and deliveries."""
    models = Models(spark, data_dir)
    return models.order_fact_of(models.stage_orders, cutoff)


def order_fact_merge(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: Period = DEFAULT_SETTINGS.period,
) -> DataFrame:
    """Upsert the order fact: update open orders, insert new ones, leave closed ones unchanged."""
    return updates.update_order_fact(open_for_update(spark, data_dir, target, period))


def attempt_fact_incremental(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: Period = DEFAULT_SETTINGS.period,
) -> DataFrame:
    """Incrementally load new attempts into the fact and recompute the flags of affected orders.

    If the warehouse is already built, keys come from its stored dimensions until the next refresh.
    """
    warehouse = open_for_update(spark, data_dir, target, period)
    dimensions = ("dim_zone", "stage_weather", "dim_driver")
    is_built = all(warehouse.table(name).exists for name in dimensions)
    if is_built:
        warehouse.reuse(*dimensions)
    return updates.update_attempt_fact(warehouse, renew_keys=not is_built)
