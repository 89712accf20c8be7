"""Entry points for the staged view of each source table in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.domain import HEAVY_RAIN_MM
from doorstep.ingestion.export_records import ParsedExports, read_feed
from doorstep.plans.models import Models
from doorstep.sources.exports import read_exports
from doorstep.staging import shop, weather


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage orders, with standardized names for the milestone timestamps."""
    return Models(spark, data_dir).stage_orders


def stage_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage order items, with price and freight as decimals rounded to the cent."""
    return Models(spark, data_dir).stage_order_items


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage customers, restoring leading zeros in zip codes."""
    return Models(spark, data_dir).stage_customers


def stage_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the geolocation table to one representative point per zip code."""
    return Models(spark, data_dir).stage_geolocation


def stage_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest roster record for each driver."""
    return Models(spark, data_dir).stage_drivers


def stage_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage delivery attempts, removing duplicates caused by resends."""
    return Models(spark, data_dir).stage_attempts


def stage_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage landed weather data, keeping the latest load for each zone-day."""
    return Models(spark, data_dir).stage_weather


def heavy_rain_days(
    spark: SparkSession, data_dir: str, threshold_mm: float = HEAVY_RAIN_MM
) -> DataFrame:
    """Return the zone-days whose latest load shows heavy rain."""
    return weather.heavy_rain_days(Models(spark, data_dir).stage_weather, threshold_mm)


def stage_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customer reviews from valid CSV files, preserving multi-line comments."""
    return read_feed(read_exports(spark, data_dir), "reviews")


def stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read order payments from valid CSV files, with amounts as decimals."""
    return read_feed(
        read_exports(spark, data_dir), "payments", payment_value=shop.MONEY
    )


def stage_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sellers from valid CSV files, with normalized zip codes."""
    return shop.sellers(read_feed(read_exports(spark, data_dir), "sellers"))


def stage_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the English product category names for each file drop from valid CSV files."""
    return shop.categories(read_feed(read_exports(spark, data_dir), "categories"))


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read products from valid CSV files, adding English category names."""
    parsed = ParsedExports(read_exports(spark, data_dir), ["products", "categories"])
    outcomes = parsed.outcomes(parsed.failures())
    categories = shop.categories(parsed.loaded_rows("categories", outcomes))
    return shop.products(parsed.loaded_rows("products", outcomes), categories)
