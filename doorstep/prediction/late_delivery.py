"""Predict, at purchase time, the risk that an order arrives after its estimated date."""

from datetime import datetime

from pyspark.sql import DataFrame

from doorstep.functions.dates import days_between, is_weekend
from doorstep.functions.sql import literal
from doorstep.prediction.risk_model import RiskModel
from doorstep.sources.scratch import materialize

# Zone and state are target-encoded on delivery duration rather than late rate: the estimated date
# already accounts for slow regions, and the model weighs typical against promised duration.
MODEL = RiskModel(
    name="late_delivery",
    key="order_id",
    label="is_breach",
    probability="late_probability",
    features=(
        "ln(promised_days)",
        "least(promised_days, 60) / 10",
        is_weekend("purchased_at"),
        "ln(item_count)",
        "log1p(greatest(total_price, 0))",
        "log1p(greatest(total_freight / item_count, 0))",
        "item_count IS NULL",
        "zone_id IS NULL",
    ),
    factors=("zone_id", "state"),
    effect_on="ln(greatest(fulfillment_days, 1))",
)


def examples(
    zoned_orders: DataFrame, item_totals: DataFrame, split: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split orders into train (delivered before ``split``) and test (purchased at or after it)."""
    df = zoned_orders.selectExpr(
        "order_id",
        "zone_id",
        "state",
        "purchased_at",
        "delivered_at",
        "is_breach",
        "fulfillment_days",
        f"greatest({days_between('purchased_at', 'estimated_at')}, 1) AS promised_days",
    )
    df = materialize(df.join(item_totals, "order_id", "left"), "order_examples")
    split_literal = literal(split)
    return (
        df.where(f"purchased_at < {split_literal} AND delivered_at < {split_literal}"),
        df.where(f"purchased_at >= {split_literal}").drop(
            "delivered_at", "fulfillment_days"
        ),
    )
