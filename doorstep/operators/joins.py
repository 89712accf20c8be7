"""Join helpers for skewed keys and for joining a small DataFrame to a very large table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# About 50 MB of IDs.
MAX_BROADCAST_KEYS = 1_000_000
# Prefiltering only pays off if the table is this many times larger, in bytes, than the other side.
PREFILTER_SIZE_RATIO = 4


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    how: str = "left",
    where: str | None = None,
    **derived_keys: str,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a ``lookup_df`` of any size.

    AQE broadcasts the lookup table if it is small, and otherwise splits skewed partitions of
    ``rows`` across tasks. Skew handling only applies when both sides come directly from a shuffle
    and nothing downstream relies on the join's partitioning. A lookup table just aggregated by
    the key, or a subsequent ``groupBy`` on the key, silently disables it. Adding a hash of the key
    to the join condition gives the join a partitioning that no aggregation shares.

    Args:
        keys: Join keys that have the same name on both sides.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        where: An additional SQL join condition on the columns of both sides.
        derived_keys: Maps key columns of ``lookup_df`` to the expressions on ``rows`` they equal.

    Returns:
        The columns of ``rows`` plus, except for semi and anti joins, the non-key lookup columns.
    """
    key_exprs = {key: key for key in keys} | derived_keys
    key_aliases = {key: f"_table_{key}" for key in key_exprs}
    dtypes = dict(lookup_df.dtypes)
    cast_exprs = [
        f"try_cast({expression} AS {dtypes[key]})"
        for key, expression in key_exprs.items()
    ]
    conditions = [
        f"xxhash64({', '.join(cast_exprs)}) = xxhash64({', '.join(key_aliases.values())})",
        *(
            f"{expression} = {key_aliases[key]}"
            for key, expression in key_exprs.items()
        ),
    ]
    if where:
        conditions.append(f"({where})")
    joined_df = rows.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions)), how
    )
    return joined_df.drop(*key_aliases.values())


def prefilter_for_join(
    large_df: DataFrame, key: str, rows: DataFrame, value: str | None = None
) -> DataFrame:
    """Prefilter a large table to the join keys in ``rows`` when ``rows`` is small.

    An outer or anti join can't broadcast its preserved side, so even one row would shuffle the
    whole table. If ``rows`` is small enough, its keys are broadcast to filter the table during the
    scan. Otherwise the table is returned unchanged. The join result is the same either way.

    Args:
        value: The expression on ``rows`` that ``key`` is joined to. Defaults to ``key``.
    """
    is_much_larger = _input_bytes(large_df) > PREFILTER_SIZE_RATIO * _input_bytes(rows)
    if not is_much_larger or rows.count() > MAX_BROADCAST_KEYS:
        return large_df
    keys_df = rows.selectExpr(f"{value or key} AS {key}").distinct()
    return large_df.join(broadcast(keys_df), key, "left_semi")


def _input_bytes(rows: DataFrame) -> int:
    """Return the total size of a plan's input files, from Spark's file listing statistics."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
