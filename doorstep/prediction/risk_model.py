"""Train, persist and score a logistic regression model for binary classification.

Zones and drivers are high-cardinality, so they are target encoded instead of one-hot encoded. Each
level's ``effect`` is its mean deviation from the global mean, shrunk towards zero for rare levels.
Effects are joined from a lookup table, and levels unseen in training get an effect of zero.
"""

import logging
from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame

from doorstep.errors import MissingTableError
from doorstep.functions.measures import round_for_comparison
from doorstep.functions.sql import literal, aliased_columns, unpivot
from doorstep.operators.frames import cached, literal_dataframe, observe_metrics
from doorstep.operators.joins import lookup_join
from doorstep.sources.tables import Table

log = logging.getLogger(__name__)

# Smoothing strength: a level with this many training rows gets half of its observed effect.
_PRIOR_ROWS = 20
_L2_PENALTY = 1e-3
_EFFECTS_SCHEMA = "factor string, level string, rows bigint, total double"


@dataclass(frozen=True)
class RiskModel:
    """A binary classifier defined by its label and features.

    Attributes:
        name: The name of the model directory.
        key: The column that identifies a row.
        label: The boolean column to predict.
        probability: The name of the output probability column.
        features: Numeric SQL expressions. Nulls are imputed as zero.
        factors: High-cardinality string columns to target encode.
        effect_on: The numeric SQL expression over training rows to use as the encoding target.
    """

    name: str
    key: str
    label: str
    probability: str
    features: tuple[str, ...]
    factors: tuple[str, ...]
    effect_on: str

    def train(self, train_df: DataFrame, model_dir: str) -> None:
        """Fit the model to labelled rows and save it as the current version in ``model_dir``."""
        spark = train_df.sparkSession
        version = f"versions/{uuid4().hex}"
        train_df = train_df.selectExpr("*", f"double({self.effect_on}) AS outcome")
        levels = train_df.selectExpr(
            "outcome",
            f"{unpivot({name: name for name in self.factors})} AS (factor, level)",
        )
        level_stats, observation = observe_metrics(
            levels.groupBy("factor", "level").agg(
                *aliased_columns(rows="count(*)", total="sum(outcome)")
            ),
            mean="coalesce(sum(total) / sum(rows), 0)",
        )
        level_stats.write.parquet(f"{model_dir}/{version}/effects")
        mean = observation.get["mean"]

        inputs = self._with_inputs(
            train_df, f"{model_dir}/{version}", mean, leave_out_own=True
        )
        labelled = inputs.selectExpr(
            f"double({self.label}) AS label", "inputs", "1D AS weight"
        )
        # Add a low-weight, all-zero row per class so the fit is defined even if a class is missing.
        zero_vector = [0.0] * (len(self.features) + len(self.factors))
        synthetic_rows = literal_dataframe(
            spark,
            [
                {"label": label, "inputs": zero_vector, "weight": 1e-3}
                for label in (0, 1)
            ],
            "label double, inputs array<double>, weight double",
        )
        # Newton's method (IRLS) converges in a few passes, whereas gradient methods need dozens.
        regression = GeneralizedLinearRegression(
            family="binomial",
            featuresCol="inputs",
            weightCol="weight",
            regParam=_L2_PENALTY,
        )
        with cached(_as_vector(labelled.union(synthetic_rows))) as cached_df:
            regression.fit(cached_df).save(f"{model_dir}/{version}/regression")
        Table(spark, f"{model_dir}/current").annotate(
            {"version": version, "mean": mean}
        )

    def score(self, df: DataFrame, model_dir: str) -> DataFrame:
        """Add the predicted probability column using the current model in ``model_dir``."""
        metadata = Table(df.sparkSession, f"{model_dir}/current").notes
        if not metadata:
            raise MissingTableError(f"No trained model is stored in {model_dir}")
        version_dir = f"{model_dir}/{metadata['version']}"
        inputs = self._with_inputs(
            df, version_dir, metadata["mean"], leave_out_own=False
        )
        regression = GeneralizedLinearRegressionModel.load(f"{version_dir}/regression")
        scored = regression.transform(_as_vector(inputs))
        # Summation order varies between fits; round to six decimals to hide floating-point noise.
        probability = f"{round_for_comparison('prediction')} AS {self.probability}"
        return scored.selectExpr(*df.columns, probability)

    def quality(self, scored: DataFrame) -> DataFrame:
        """Compute ROC AUC and the predicted and actual positive rates for labelled rows.

        The AUC is exact. Probabilities have six decimals, so at most a million bins are sorted.
        """
        bins = (
            scored.where(f"{self.label} IS NOT NULL")
            .groupBy(*aliased_columns(bin=self.probability))
            .agg(
                *aliased_columns(
                    hits=f"double(count_if({self.label}))",
                    misses=f"double(count_if(NOT {self.label}))",
                    expected=f"sum({self.probability})",
                )
            )
        )
        ranked = bins.selectExpr(
            "*", "sum(misses) OVER (ORDER BY bin) - misses / 2 AS outranked"
        )
        return ranked.selectExpr(
            "bigint(coalesce(sum(hits + misses), 0)) AS labelled_rows",
            "try_divide(sum(hits * outranked), sum(hits) * sum(misses)) AS area_under_roc",
            "sum(expected) / sum(hits + misses) AS predicted_rate",
            "sum(hits) / sum(hits + misses) AS true_rate",
        )

    def evaluate(self, holdout: DataFrame, model_dir: str) -> DataFrame:
        """Score the holdout set with the current model and persist the scores and metrics."""
        spark = holdout.sparkSession
        scores = Table(spark, f"{model_dir}/scores")
        metrics = Table(spark, f"{model_dir}/quality")
        scores.replace(
            self.score(holdout, model_dir).select(
                self.key, self.label, self.probability
            )
        )
        metrics.replace(self.quality(scores.read()))
        if log.isEnabledFor(logging.INFO):
            log.info(
                "Held-out quality of %s: %s", self.name, metrics.read().first().asDict()
            )
        return scores.read()

    def _with_inputs(
        self, df: DataFrame, version_dir: str, mean: float, *, leave_out_own: bool
    ) -> DataFrame:
        """Add the ``inputs`` array: numeric features followed by target-encoded factors.

        Training uses leave-one-out encoding to avoid overfitting caused by target leakage.
        """
        effects = df.sparkSession.read.schema(_EFFECTS_SCHEMA).parquet(
            f"{version_dir}/effects"
        )
        input_exprs = list(self.features)
        for factor in self.factors:
            count, total = f"{factor}_rows", f"{factor}_total"
            level_stats = effects.where(f"factor = {literal(factor)}").selectExpr(
                "level", f"rows AS {count}", f"total AS {total}"
            )
            df = lookup_join(df, level_stats, level=factor)
            if leave_out_own:
                count = f"({count} - 1)"
                total = f"({total} - outcome)"
            input_exprs.append(
                f"({total} - {literal(mean)} * {count}) / ({count} + {_PRIOR_ROWS})"
            )
        values = ", ".join(
            f"nanvl(coalesce(double({expr}), 0), 0)" for expr in input_exprs
        )
        return df.selectExpr("*", f"array({values}) AS inputs")


def _as_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("inputs", array_to_vector("inputs"))
