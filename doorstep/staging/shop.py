"""Staging for shop tables: warehouse column names, decimal amounts and normalized zip codes."""

from pyspark.sql import DataFrame

from doorstep.domain import CANCELED_STATUSES
from doorstep.functions.geo import normalize_zip
from doorstep.functions.sql import aliased_columns, is_in
from doorstep.operators.joins import lookup_join
from doorstep.operators.picks import get_min_rows

MONEY = "DECIMAL(18, 2)"


def orders(raw_df: DataFrame) -> DataFrame:
    """Stage orders, with standardized names for the milestone timestamps."""
    return raw_df.selectExpr(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp AS purchased_at",
        "order_approved_at AS approved_at",
        "order_delivered_carrier_date AS handed_over_at",
        "order_delivered_customer_date AS delivered_at",
        "order_estimated_delivery_date AS estimated_at",
    )


def latest_orders(raw_df: DataFrame) -> DataFrame:
    """Stage and deduplicate orders, keeping the record furthest along the order lifecycle.

    Records have no update timestamp, so progress is inferred from the milestones and status.
    """
    progress_key = f"""
        struct(delivered_at, {is_in("order_status", CANCELED_STATUSES)}, handed_over_at,
               approved_at, order_status, estimated_at, purchased_at, customer_id)"""
    staged_df = orders(raw_df)
    latest_df = staged_df.groupBy("order_id").agg(
        *aliased_columns(record=f"max({progress_key})")
    )
    return latest_df.selectExpr("order_id", "record.*").selectExpr(*staged_df.columns)


def order_items(raw_df: DataFrame) -> DataFrame:
    """Stage order items, casting amounts to decimal so that sums don't depend on row order."""
    return raw_df.selectExpr(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date AS shipping_limit_at",
        f"CAST(price AS {MONEY}) AS price",
        f"CAST(freight_value AS {MONEY}) AS freight_value",
    )


def payments(landed_df: DataFrame) -> DataFrame:
    """Stage payments for each file drop, with amounts as decimals rounded to the cent."""
    return landed_df.withColumn("payment_value", landed_df["payment_value"].cast(MONEY))


def customers(raw_df: DataFrame) -> DataFrame:
    """Stage customers, restoring leading zeros in zip codes."""
    return raw_df.selectExpr(
        "customer_id", "customer_unique_id", *_address_columns("customer")
    )


def sellers(landed_df: DataFrame) -> DataFrame:
    """Stage sellers for each file drop, restoring leading zeros in zip codes."""
    return landed_df.selectExpr("drop_id", "seller_id", *_address_columns("seller"))


def points(raw_df: DataFrame) -> DataFrame:
    """Stage all address coordinates, including duplicates."""
    return raw_df.selectExpr(
        *_address_columns("geolocation"),
        "geolocation_lat AS latitude",
        "geolocation_lng AS longitude",
    )


def geolocation(staged_points: DataFrame) -> DataFrame:
    """Return one representative point per zip code: the southernmost, then the westernmost."""
    columns = ["latitude", "longitude", "city", "state"]
    return get_min_rows(staged_points, ["zip_code_prefix"], columns)


def categories(landed_df: DataFrame) -> DataFrame:
    """Return one English name per file drop and category, taking the minimum on conflict."""
    return landed_df.groupBy("drop_id", "product_category_name").agg(
        *aliased_columns(
            product_category_name_english="min(product_category_name_english)"
        )
    )


def products(landed_df: DataFrame, staged_categories: DataFrame) -> DataFrame:
    """Stage products per file drop, fixing two misspelt columns and adding the English category."""
    return lookup_join(
        landed_df, staged_categories, "product_category_name", "drop_id"
    ).selectExpr(
        "drop_id",
        "product_id",
        "product_category_name",
        "product_category_name_english",
        "product_name_lenght AS product_name_length",
        "product_description_lenght AS product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def _address_columns(prefix: str) -> list[str]:
    return [
        f"{normalize_zip(f'{prefix}_zip_code_prefix')} AS zip_code_prefix",
        f"{prefix}_city AS city",
        f"{prefix}_state AS state",
    ]
