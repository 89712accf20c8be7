"""SQL expressions for ratios and approximate aggregates. A ratio over zero rows is null."""

from doorstep.functions.sql import array_of

# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
# Log2 of the HyperLogLog bucket count, giving a distinct count error of about 1 percent.
_SKETCH_LOG_BUCKETS = 13


def share(condition: str, among: str = "true") -> str:
    """Compute the fraction of rows matching ``among`` that also match ``condition``."""
    return f"try_divide(count_if(({condition}) AND ({among})), count_if({among}))"


def percentage(condition: str, among: str = "true") -> str:
    """Compute ``share`` as a percentage, rounded to two decimal places."""
    match_count = f"count_if(({condition}) AND ({among}))"
    return f"round(try_divide(100 * {match_count}, count_if({among})), 2)"


def round_for_comparison(expression: str) -> str:
    """Round a double to six decimal places so floating-point error doesn't affect comparisons.

    Uses ``rint`` because ``round`` converts each value to a decimal string, which is much slower.
    """
    return f"(rint({expression} * 1e6) / 1e6)"


def approx_percentiles(expression: str, **quantiles: float) -> dict[str, str]:
    """Estimate the named percentiles from one shared sketch, so the results are monotonic."""
    sketch = f"percentile_approx({expression}, {array_of(quantiles.values())}, {_PERCENTILE_ACCURACY})"
    return {name: f"{sketch}[{index}]" for index, name in enumerate(quantiles)}


def approx_distinct(expression: str) -> str:
    """Estimate the distinct count of non-null strings with an HLL sketch that grows as needed."""
    # The sketch ignores empty strings like nulls, so add a prefix to include them.
    return f"hll_sketch_estimate(hll_sketch_agg('#' || {expression}, {_SKETCH_LOG_BUCKETS}))"
