"""Data quality test declarations for the warehouse models."""

from doorstep.domain import (
    ATTEMPT_STATUSES,
    DRIVER_STATUSES,
    IMPACT_TIERS,
    ORDER_STATUSES,
    PAYMENT_TYPES,
    REASON_CATEGORIES,
    VEHICLE_TYPES,
)
from doorstep.errors import DoorstepError
from doorstep.marts.orders import DATE_ROLES
from doorstep.quality.model_tests import (
    AcceptedValues,
    Expression,
    InRange,
    ModelTest,
    NotNull,
    Relationship,
    Unique,
)

ORDERS = "fact_order_lifecycle"
ATTEMPTS = "fact_delivery_attempts"
DRIVER_DAYS = "fact_driver_daily"
BRIDGE = "bridge_order_failed_reason"

# Assumptions the models make about staged inputs. Failures here explain downstream failures.
STAGING_TESTS = (
    Unique("stage_orders", "order_id"),
    NotNull("stage_orders", "order_id"),
    AcceptedValues("stage_orders", "order_status", ORDER_STATUSES),
    Relationship("stage_orders", "customer_id", "stage_customers", "customer_id"),
    Unique("stage_order_items", "order_item_id", together_with=("order_id",)),
    NotNull("stage_order_items", "order_id"),
    Unique("stage_customers", "customer_id"),
    NotNull("stage_customers", "zip_code_prefix", severity="warn"),
    AcceptedValues("stage_drivers", "driver_status", DRIVER_STATUSES),
    AcceptedValues("stage_drivers", "vehicle_type", VEHICLE_TYPES),
    Unique("stage_attempts", "attempt_id"),
    AcceptedValues("stage_attempts", "failed_reason_id", tuple(REASON_CATEGORIES)),
    Relationship("stage_attempts", "driver_id", "stage_drivers", "driver_id"),
    NotNull("stage_customers", "customer_id"),
    NotNull("stage_geolocation", "zip_code_prefix"),
    Unique("stage_geolocation", "zip_code_prefix"),
    NotNull("stage_weather", "zone_id"),
    NotNull("stage_weather", "weather_date"),
    Unique("stage_weather", "weather_date", together_with=("zone_id",)),
)

# Staging tests for feeds found only in landed exports. Overlapping drops cause duplicate keys.
FEED_TESTS = (
    NotNull("stage_payments", "order_id"),
    AcceptedValues("stage_payments", "payment_type", PAYMENT_TYPES),
    Relationship(
        "stage_payments", "order_id", "stage_orders", "order_id", severity="warn"
    ),
    NotNull("stage_reviews", "review_id"),
    NotNull("stage_reviews", "order_id"),
    InRange("stage_reviews", "review_score", 1, 5),
    NotNull("stage_products", "product_id"),
    Unique("stage_products", "product_id"),
    NotNull("stage_sellers", "seller_id"),
    Unique("stage_sellers", "seller_id"),
    NotNull("stage_category_names", "product_category_name"),
    Unique("stage_category_names", "product_category_name"),
)

# These run with every build. Most of them measure data quality issues inherited from the sources.
MODEL_TESTS = (
    Unique(ORDERS, "order_id"),
    Unique("dim_weather", "weather_key"),
    Unique(ATTEMPTS, "attempt_number", together_with=("order_id",)),
    NotNull("stage_weather", "temp_avg_c"),
    NotNull(ATTEMPTS, "attempt_date_key"),
    NotNull(ATTEMPTS, "zone_key"),
    NotNull(ATTEMPTS, "driver_key", severity="warn"),
    NotNull(
        "order_lifecycle",
        "temp_avg_c",
        where="order_status = 'delivered'",
        severity="warn",
    ),
    AcceptedValues("order_lifecycle", "order_status", ORDER_STATUSES),
    AcceptedValues("dim_driver", "driver_status", DRIVER_STATUSES),
    AcceptedValues(ATTEMPTS, "attempt_status", ATTEMPT_STATUSES),
    Relationship("order_item_totals", "order_id", "stage_orders", "order_id"),
    Relationship(ATTEMPTS, "order_id", "stage_orders", "order_id"),
    Relationship(ATTEMPTS, "weather_key", "dim_weather", "weather_key"),
    Expression(
        "dim_driver", "row_effective_date", "row_effective_date <= row_end_date"
    ),
    Expression(
        ATTEMPTS,
        "failed_reason_key",
        "(failed_reason_key IS NOT NULL) = (attempt_status = 'failed')",
    ),
    InRange(DRIVER_DAYS, "success_rate", 0, 1),
)

# Integrity constraints that dashboards rely on when joining the marts. They hold for any input, so
# a failure indicates a bug in the build or a mart that is out of sync with the others.
STAR_SCHEMA_TESTS = (
    Unique("dim_date", "date_key"),
    Unique("dim_zone", "zone_key"),
    Unique("dim_zone", "zone_label"),
    Unique("dim_weather_for_bi", "weather_key"),
    Unique("dim_driver", "driver_key"),
    Unique("dim_driver", "driver_id", where="is_current"),
    Unique("dim_failed_reason", "failed_reason_key"),
    AcceptedValues("dim_date", "holiday_impact_tier", IMPACT_TIERS),
    AcceptedValues("dim_date", "event_tier", IMPACT_TIERS),
    NotNull("dim_weather", "severity"),
    Relationship("dim_weather", "zone_key", "dim_zone", "zone_key"),
    Relationship("dim_weather", "date_key", "dim_date", "date_key"),
    Relationship("dim_driver", "home_zone_key", "dim_zone", "zone_key"),
    Relationship(ORDERS, "customer_zone_key", "dim_zone", "zone_key"),
    Relationship(ORDERS, "delivery_weather_key", "dim_weather_for_bi", "weather_key"),
    *(Relationship(ORDERS, role, "dim_date", "date_key") for role in DATE_ROLES),
    Relationship(ATTEMPTS, "attempt_date_key", "dim_date", "date_key"),
    Relationship(ATTEMPTS, "zone_key", "dim_zone", "zone_key"),
    Relationship(ATTEMPTS, "weather_key", "dim_weather_for_bi", "weather_key"),
    Relationship(ATTEMPTS, "driver_key", "dim_driver", "driver_key"),
    Relationship(
        ATTEMPTS, "failed_reason_key", "dim_failed_reason", "failed_reason_key"
    ),
    NotNull(DRIVER_DAYS, "date_key"),
    NotNull(DRIVER_DAYS, "driver_key"),
    Relationship(DRIVER_DAYS, "date_key", "dim_date", "date_key"),
    Relationship(DRIVER_DAYS, "driver_key", "dim_driver", "driver_key"),
    Expression(
        DRIVER_DAYS,
        "total_attempts",
        "total_attempts >= successful_attempts + failed_attempts",
    ),
    Relationship(BRIDGE, "failed_reason_key", "dim_failed_reason", "failed_reason_key"),
    InRange(BRIDGE, "weight", 0, 1),
)


def get_declared_test(name: str) -> ModelTest:
    """Return the first declared test with the given ``name``."""
    for test in (*MODEL_TESTS, *STAGING_TESTS, *FEED_TESTS, *STAR_SCHEMA_TESTS):
        if test.name == name:
            return test
    raise DoorstepError(
        f"No test {name!r} is declared; names look like {MODEL_TESTS[0].name!r}"
    )
