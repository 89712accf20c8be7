"""Exact percentiles over entire columns.

Spark's ``percentile`` collects all distinct values of a group in one task. This module uses a
histogram to find the few buckets containing the target ranks and sorts only their values.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from doorstep.functions.sql import literal, aliased_columns, unpivot


def exact_percentiles(
    df: DataFrame,
    measures: Mapping[str, str],
    fractions: Mapping[str, float],
    bucket_width: float,
) -> DataFrame:
    """Compute linearly interpolated percentiles, one row per ``measure`` with non-null values.

    Args:
        measures: Maps measure names to numeric SQL expressions. Nulls are ignored.
        fractions: Maps output column names to quantiles between 0 and 1.
        bucket_width: The histogram bucket width. Affects performance only, not the result.
    """
    values_df = (
        df.selectExpr(f"{unpivot(measures)} AS (measure, value)")
        .where("value IS NOT NULL")
        .selectExpr("*", f"floor(value / {literal(bucket_width)}) AS bucket")
    )
    ranks = {
        name: f"{literal(fraction)} * (total - 1)"
        for name, fraction in fractions.items()
    }
    target_ranks = [
        f"{round_fn}({rank})"
        for rank in ranks.values()
        for round_fn in ("floor", "ceil")
    ]

    histogram_df = values_df.groupBy("measure", "bucket").count()
    buckets_df = histogram_df.selectExpr(
        "*",
        "sum(count) OVER (PARTITION BY measure ORDER BY bucket) - count AS below",
        "sum(count) OVER (PARTITION BY measure) AS total",
    ).where(" OR ".join(map(_contains_rank, target_ranks)))

    # Safe to broadcast: at most two buckets remain per measure and fraction.
    candidates_df = values_df.join(
        broadcast(buckets_df.drop("count")), ["measure", "bucket"]
    )
    value_counts_df = candidates_df.groupBy(
        "measure", "bucket", "below", "total", "value"
    ).count()
    ranked_df = value_counts_df.selectExpr(
        "measure",
        "total",
        "value",
        "count",
        "below + sum(count) OVER (PARTITION BY measure, bucket ORDER BY value) - count AS below",
    )
    percentile_exprs = {
        name: _interpolate_at_rank(rank) for name, rank in ranks.items()
    }
    return (
        ranked_df.groupBy("measure", "total")
        .agg(*aliased_columns(**percentile_exprs))
        .drop("total")
    )


def _contains_rank(rank: str) -> str:
    """Return a SQL predicate testing whether a zero-based rank is in ``[below, below + count)``."""
    return f"({rank} >= below AND {rank} < below + count)"


def _interpolate_at_rank(rank: str) -> str:
    lower = f"max(value) FILTER (WHERE {_contains_rank(f'floor({rank})')})"
    upper = f"max(value) FILTER (WHERE {_contains_rank(f'ceil({rank})')})"
    return f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank}))"
