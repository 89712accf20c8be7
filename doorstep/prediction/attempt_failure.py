"""Predict delivery attempt failure from features available before the attempt."""

from datetime import datetime

from pyspark.sql import DataFrame

from doorstep.demand.special_days import with_day_names
from doorstep.domain import ATTEMPT_STATUSES, HEAVY_RAIN_MM
from doorstep.functions.dates import is_weekend
from doorstep.functions.sql import literal, is_in
from doorstep.marts.attempts import ATTEMPT_DATE, FAILED
from doorstep.prediction.risk_model import RiskModel
from doorstep.sources.scratch import materialize
from doorstep.staging.weather import with_weather

MODEL = RiskModel(
    name="attempt_failure",
    key="attempt_id",
    label="is_failed",
    probability="failure_probability",
    features=(
        "ln(greatest(attempt_number, 1))",
        is_weekend("attempt_timestamp"),
        # Step features over the delivery hours let the regression fit any time-of-day profile.
        *(f"hour(attempt_timestamp) >= {hour}" for hour in range(9, 22, 2)),
        f"precipitation_mm > {literal(HEAVY_RAIN_MM)}",
        "log1p(least(greatest(precipitation_mm, 0), 500))",
        "precipitation_mm IS NULL",
        "temp_avg_c > 30",
        "temp_avg_c < 10",
        "event_name IS NOT NULL",
        "holiday_name IS NOT NULL",
    ),
    factors=("zone_id", "driver_id"),
    effect_on="int(is_failed)",
)


def build_train_test_sets(
    attempts: DataFrame,
    weather: DataFrame,
    holidays: DataFrame,
    campaign_days: DataFrame,
    split: datetime,
) -> tuple[DataFrame, DataFrame]:
    """Split staged attempts with a known outcome into train (before ``split``) and test sets."""
    df = attempts.where(is_in("attempt_status", ATTEMPT_STATUSES)).selectExpr(
        "attempt_id",
        "zone_id",
        "driver_id",
        "attempt_number",
        "attempt_timestamp",
        f"{FAILED} AS is_failed",
    )
    df = with_weather(
        df, weather, "attempt_timestamp", "temp_avg_c", "precipitation_mm"
    )
    df = with_day_names(df, ATTEMPT_DATE, holidays, campaign_days)
    df = materialize(df, "attempt_examples")
    is_before_split = f"attempt_timestamp < {literal(split)}"
    return df.where(is_before_split), df.where(f"NOT {is_before_split}")
