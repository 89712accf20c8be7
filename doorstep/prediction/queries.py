"""Entry points that train a model on the rows in ``data_dir`` before ``split`` and score later rows.

The model, its predictions and its test metrics are written under ``target``, or to a new scratch
directory. With ``reuse_model``, the model saved there scores the rows without retraining.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from doorstep.plans.models import Models
from doorstep.prediction import attempt_failure, late_delivery
from doorstep.prediction.risk_model import RiskModel
from doorstep.sources.scratch import new_scratch_path

DEFAULT_SPLIT = datetime(2018, 5, 1)


def late_delivery_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    split: datetime = DEFAULT_SPLIT,
    reuse_model: bool = False,
) -> DataFrame:
    """Predict, at purchase time, the risk that an order arrives after its estimated date."""
    models = Models(spark, data_dir)
    train_test_sets = late_delivery.examples(
        models.zoned_orders, models.order_item_totals, split
    )
    return _train_and_score(late_delivery.MODEL, *train_test_sets, target, reuse_model)


def attempt_failure_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    split: datetime = DEFAULT_SPLIT,
    reuse_model: bool = False,
) -> DataFrame:
    """Predict an attempt's failure risk from its zone, driver, time, weather and demand."""
    models = Models(spark, data_dir)
    train_test_sets = attempt_failure.build_train_test_sets(
        models.stage_attempts,
        models.stage_weather,
        models.holidays,
        models.campaign_days,
        split,
    )
    return _train_and_score(
        attempt_failure.MODEL, *train_test_sets, target, reuse_model
    )


def _train_and_score(
    model: RiskModel,
    train_df: DataFrame,
    test_df: DataFrame,
    target: str | None,
    reuse_model: bool,
) -> DataFrame:
    model_dir = (
        f"{target}/{model.name}"
        if target
        else new_scratch_path(train_df.sparkSession, model.name)
    )
    if not reuse_model:
        model.train(train_df, model_dir)
    return model.evaluate(test_df, model_dir)
