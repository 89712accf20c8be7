"""Raw table schemas and readers. Each table is a file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.errors import ColumnMismatchError
from doorstep.operators.frames import literal_dataframe
from doorstep.sources.files import Folder

SCHEMAS = {
    "shop_orders": """
        order_id string, customer_id string, order_status string,
        order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz,
        order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz,
        order_estimated_delivery_date timestamp_ntz""",
    "order_items": """
        order_id string, order_item_id int, product_id string, seller_id string,
        shipping_limit_date timestamp_ntz, price double, freight_value double""",
    "shop_customers": """
        customer_id string, customer_unique_id string, customer_zip_code_prefix string,
        customer_city string, customer_state string""",
    "geo_points": """
        geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double,
        geolocation_city string, geolocation_state string""",
    "driver_rosters": """
        driver_id string, full_name string, vehicle_type string, zone_id string, hire_date date,
        driver_status string, snapshot_at timestamp_ntz""",
    "delivery_attempts": """
        attempt_id string, order_id string, driver_id string, zone_id string, attempt_number int,
        attempt_timestamp timestamp_ntz, attempt_status string, failed_reason_id string,
        synced_at timestamp_ntz""",
    "weather_daily": """
        zone_id string, weather_date date, temp_avg_c double, temp_min_c double,
        temp_max_c double, precipitation_mm double, provider string, loaded_at timestamp_ntz""",
    "weather_responses": """
        response_id bigint, fetch_run_id bigint, grain string, zone_ids array<string>,
        status_code int, body string, fetched_at timestamp_ntz""",
    "source_files": """
        file_path string, drop_id bigint, feed string, file_bytes binary,
        modified_at timestamp_ntz""",
    "load_events": """
        run_id string, source_name string, table_name string, load_mode string, run_status string,
        row_count bigint, error_message string, logged_at timestamp_ntz""",
    "holiday_responses": """
        response_id bigint, holiday_year int, status_code int, body string,
        fetched_at timestamp_ntz""",
    "commercial_events": "event_name string, start_date date, end_date date",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table, or return an empty DataFrame with its schema if it doesn't exist yet."""
    if Folder(spark, data_dir).has(f"{name}.parquet"):
        return read_table(spark, data_dir, name)
    return literal_dataframe(spark, [], SCHEMAS[name])


def read_as_delivered(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its inferred schema, for validation by ``require_columns``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def require_columns(df: DataFrame, name: str) -> None:
    """Raise ``ColumnMismatchError`` if the column names differ from the table's declared schema."""
    expected = {column.split()[0] for column in SCHEMAS[name].split(",")}
    missing = sorted(expected - set(df.columns))
    extra = sorted(set(df.columns) - expected)
    if missing or extra:
        raise ColumnMismatchError(
            f"{name} has missing columns {missing} and extra ones {extra}"
        )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream a raw table's existing and new files, at most ``files_per_batch`` per micro-batch."""
    # The file source needs a directory or a glob. The braces make a glob that also matches a
    # single file.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
