"""Schema definitions for the nine CSV feeds that make up a shop export."""

from dataclasses import dataclass

from doorstep.domain import ORDER_STATUSES, PAYMENT_TYPES
from doorstep.errors import UndeclaredSchemaError

TEXT = "string"
INT = "int"
DOUBLE = "double"
TIMESTAMP = "timestamp_ntz"


@dataclass(frozen=True)
class Field:
    """A column that a feed must contain, with its value constraints. Bounds are inclusive."""

    name: str
    data_type: str = TEXT
    required: bool = True
    unique: bool = False
    minimum: float | None = None
    maximum: float | None = None
    allowed: tuple[str, ...] | None = None
    length: int | None = None


FEEDS = {
    "orders": (
        Field("order_id", unique=True),
        Field("customer_id"),
        Field("order_status", allowed=ORDER_STATUSES),
        Field("order_purchase_timestamp", TIMESTAMP),
        Field("order_approved_at", TIMESTAMP, required=False),
        Field("order_delivered_carrier_date", TIMESTAMP, required=False),
        Field("order_delivered_customer_date", TIMESTAMP, required=False),
        Field("order_estimated_delivery_date", TIMESTAMP),
    ),
    "order_items": (
        Field("order_id"),
        Field("order_item_id", INT, minimum=1),
        Field("product_id"),
        Field("seller_id"),
        Field("shipping_limit_date", TIMESTAMP),
        Field("price", DOUBLE, minimum=0),
        Field("freight_value", DOUBLE, minimum=0),
    ),
    "customers": (
        Field("customer_id", unique=True),
        Field("customer_unique_id"),
        Field("customer_zip_code_prefix", required=False),
        Field("customer_city"),
        Field("customer_state", length=2),
    ),
    "geolocation": (
        Field("geolocation_zip_code_prefix"),
        Field("geolocation_lat", DOUBLE, minimum=-90, maximum=90),
        Field("geolocation_lng", DOUBLE, minimum=-180, maximum=180),
        Field("geolocation_city"),
        Field("geolocation_state", length=2),
    ),
    "payments": (
        Field("order_id"),
        Field("payment_sequential", INT, minimum=1),
        Field("payment_type", allowed=PAYMENT_TYPES),
        Field("payment_installments", INT, minimum=0),
        Field("payment_value", DOUBLE, minimum=0),
    ),
    "reviews": (
        Field("review_id"),
        Field("order_id"),
        Field("review_score", INT, minimum=1, maximum=5),
        Field("review_comment_title", required=False),
        Field("review_comment_message", required=False),
        Field("review_creation_date", TIMESTAMP),
        Field("review_answer_timestamp", TIMESTAMP),
    ),
    "products": (
        Field("product_id", unique=True),
        Field("product_category_name", required=False),
        # The next two column names are misspelled in the source exports.
        Field("product_name_lenght", DOUBLE, required=False, minimum=0),
        Field("product_description_lenght", DOUBLE, required=False, minimum=0),
        Field("product_photos_qty", DOUBLE, required=False, minimum=0),
        Field("product_weight_g", DOUBLE, required=False, minimum=0),
        Field("product_length_cm", DOUBLE, required=False, minimum=0),
        Field("product_height_cm", DOUBLE, required=False, minimum=0),
        Field("product_width_cm", DOUBLE, required=False, minimum=0),
    ),
    "sellers": (
        Field("seller_id", unique=True),
        Field("seller_zip_code_prefix", required=False),
        Field("seller_city"),
        Field("seller_state", length=2),
    ),
    "categories": (
        Field("product_category_name", unique=True),
        Field("product_category_name_english"),
    ),
}


def get_feed_fields(feed: str) -> tuple[Field, ...]:
    """Return a feed's field definitions, or raise ``UndeclaredSchemaError`` if it has none."""
    if feed not in FEEDS:
        raise UndeclaredSchemaError(
            f"No schema is declared for {feed!r}; there are {list(FEEDS)}"
        )
    return FEEDS[feed]
