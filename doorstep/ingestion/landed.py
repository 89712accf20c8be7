"""Readers that map landing tables to the raw table schemas used to build the warehouse.

Exports overlap, so an order or customer may appear in several drops. Deduplication keeps the record
from the latest drop.
"""

from pyspark.sql import DataFrame, SparkSession

from doorstep.functions.sql import aliased_columns
from doorstep.ingestion.feeds import get_feed_fields
from doorstep.ingestion.landing import get_landing_table
from doorstep.operators.frames import union_all
from doorstep.operators.joins import lookup_join
from doorstep.sources.files import Folder
from doorstep.sources.raw import SCHEMAS, read_table_or_empty


def _deduplicate_by_latest_drop(df: DataFrame, key: str) -> DataFrame:
    value_columns = ", ".join(df.drop("drop_id", key).columns)
    latest_df = df.groupBy(key).agg(
        *aliased_columns(latest=f"max(struct(drop_id, {value_columns}))")
    )
    return latest_df.selectExpr(key, "latest.*")


def _to_roster_schema(drivers: DataFrame) -> DataFrame:
    return drivers.withColumnsRenamed(
        {"driver_name": "full_name", "home_zone_id": "zone_id"}
    )


# Maps each raw table that ingestion can supply to (source, landing table, transform).
LANDED_TABLES = {
    "shop_orders": (
        "shop",
        "orders",
        lambda df: _deduplicate_by_latest_drop(df, "order_id"),
    ),
    "order_items": ("shop", "order_items", lambda df: df),
    "shop_customers": (
        "shop",
        "customers",
        lambda df: _deduplicate_by_latest_drop(df, "customer_id"),
    ),
    "geo_points": ("shop", "geolocation", lambda df: df),
    "driver_rosters": ("fleet", "drivers", _to_roster_schema),
    "delivery_attempts": ("fleet", "delivery_attempts", lambda df: df),
}


def read_landed(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Read the raw table ``name`` from the ingested data in ``landing_dir``."""
    source_name, table_name, transform = LANDED_TABLES[name]
    df = _read_landing_table(
        spark, landing_dir, source_name, table_name, f"drop_id bigint, {SCHEMAS[name]}"
    )
    return transform(df).drop("drop_id")


def read_landed_feed(spark: SparkSession, landing_dir: str, feed: str) -> DataFrame:
    """Read all ingested records of a shop feed, including ``drop_id``."""
    schema_ddl = ", ".join(
        f"{field.name} {field.data_type}" for field in get_feed_fields(feed)
    )
    return _read_landing_table(
        spark, landing_dir, "shop", feed, f"drop_id bigint, {schema_ddl}"
    )


def read_latest_order_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read each order's items from the latest drop that has any, to avoid double counting."""
    items_df = read_landed_feed(spark, landing_dir, "order_items")
    latest_drops_df = items_df.groupBy("order_id").agg(
        *aliased_columns(drop_id="max(drop_id)")
    )
    return lookup_join(
        items_df, latest_drops_df, "order_id", "drop_id", how="left_semi"
    )


def read_weather(
    spark: SparkSession, data_dir: str, landing_dir: str | None
) -> DataFrame:
    """Union the raw weather table with the fetch runs ingested into ``landing_dir``.

    Either source may be missing. The raw table is read in place rather than copied. Once fetch
    runs have been ingested, raw table rows are identified by a null ``fetch_run_id``.
    """
    raw_df = read_table_or_empty(spark, data_dir, "weather_daily")
    landing_table = landing_dir and get_landing_table(
        spark, landing_dir, "weather", "weather_daily"
    )
    return (
        union_all([raw_df, landing_table.read()])
        if landing_table and landing_table.exists
        else raw_df
    )


def _read_landing_table(
    spark: SparkSession,
    landing_dir: str,
    source_name: str,
    table_name: str,
    schema: str,
) -> DataFrame:
    """Read a landing table, which is empty if its loads had no rows. Raise if never loaded."""
    table = get_landing_table(spark, landing_dir, source_name, table_name)
    return (
        table.read_or_empty(schema)
        if Folder(spark, table.path).has("data")
        else table.read()
    )
