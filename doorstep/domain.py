"""Business domain constants shared by all jobs."""

# Valid order statuses.
ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)
# Orders in these statuses will never be delivered.
CANCELED_STATUSES = ("canceled", "unavailable")
# Valid payment methods.
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")

# Allowed values in the fleet feeds.
VEHICLE_TYPES = ("motorcycle", "car", "van", "bicycle")
DRIVER_STATUSES = ("active", "inactive")
ATTEMPT_STATUSES = ("success", "failed")

# Maps each attempt failure reason code to its category.
REASON_CATEGORIES = {
    "FR01": "customer",
    "FR02": "customer",
    "FR03": "customer",
    "FR04": "customer",
    "FR05": "operations",
    "FR06": "operations",
    "FR07": "operations",
    "FR08": "external",
    "FR09": "external",
}
EXTREME_WEATHER_REASON = "FR09"
# Expected share of failed attempts per category.
CATEGORY_TARGETS = {"customer": 0.70, "operations": 0.25, "external": 0.05}

# Holiday and campaign impact tiers, from the largest rise in order volume to the largest drop.
MEGA_BOOST = "Tier_1_Mega_Boost"
HIGH_BOOST = "Tier_2_High_Boost"
NEUTRAL = "Tier_3_Neutral"
MILD_DROP = "Tier_4_Mild_Drop"
SEVERE_DROP = "Tier_5_Severe_Drop"
IMPACT_TIERS = (MEGA_BOOST, HIGH_BOOST, NEUTRAL, MILD_DROP, SEVERE_DROP)

WEATHER_READINGS = ("temp_avg_c", "temp_min_c", "temp_max_c", "precipitation_mm")
# The only weather provider accepted for ingestion.
WEATHER_PROVIDER = "archive"
# Daily precipitation above this threshold counts as heavy rain.
HEAVY_RAIN_MM = 20.0

ZONE_ID_LENGTH = 15
