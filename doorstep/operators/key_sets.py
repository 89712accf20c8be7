"""Key bitmaps for counting and comparing large tables with minimal shuffling.

Keys that differ only in a trailing date or integer column are packed into 64-bit blocks, which are
aggregated map-side. For broadcasting, blocks are hashed into a fixed number of slots. More keys
mean more false positives for the subsequent exact step, but never false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from doorstep.functions.sql import aliased_columns

# Maximum number of rows to broadcast, each holding two numbers.
SLOTS = 1 << 20


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their ``count``. Nulls compare as equal.

    Exact per-key counts are computed only for blocks with more rows than set bits.
    """
    block, bit = _hashed_block_and_bit(rows, keys)
    blocks_df = rows.groupBy(*aliased_columns(block=block)).agg(
        *aliased_columns(size="count(*)", bits=f"bit_or({bit})")
    )
    collisions_df = blocks_df.where("bits IS NULL OR size > bit_count(bits)")
    slots_df = collisions_df.selectExpr(f"pmod(block, {SLOTS}) AS _slot").distinct()
    candidates_df = rows.join(
        broadcast(slots_df), expr(f"pmod({block}, {SLOTS}) = _slot"), "left_semi"
    )
    return candidates_df.groupBy(*keys).count().where("count > 1")


def count_rows_and_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``row_count``, and the ``key_count`` of distinct keys with no null component."""
    *leading_keys, last_key = keys
    int_expr = _as_integer(rows, last_key)
    block, bit = block_and_bit(int_expr) if int_expr else (last_key, "1L")
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    blocks_df = rows.groupBy(*leading_keys, *aliased_columns(_block=block)).agg(
        *aliased_columns(
            _size="count(*)", _bits=f"bit_or(IF({keys_not_null}, {bit}, 0L))"
        )
    )
    return blocks_df.selectExpr(
        "coalesce(sum(_size), 0) AS row_count",
        "coalesce(sum(bit_count(_bits)), 0) AS key_count",
    )


def filter_by_key_bitmap(
    large_df: DataFrame, rows: DataFrame, keys: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Filter ``large_df``, without shuffling it, to the keys that may occur in ``rows``.

    Args:
        how: ``anti`` returns the complement, whose keys are guaranteed to have no match.
    """
    dtypes, (block, bit) = dict(large_df.dtypes), _hashed_block_and_bit(large_df, keys)
    slot = f"pmod({block}, {SLOTS})"
    keys_df = rows.selectExpr(
        *(f"try_cast({key} AS {dtypes[key]}) AS {key}" for key in keys)
    )
    slots_df = keys_df.groupBy(*aliased_columns(_slot=slot)).agg(
        *aliased_columns(_bits=f"bit_or({bit})")
    )
    return large_df.join(
        broadcast(slots_df), expr(f"{slot} = _slot AND (_bits & {bit}) <> 0"), how
    )


def block_and_bit(number: str) -> tuple[str, str]:
    """Return SQL expressions for an integer's block index and its bitmask within that block."""
    return f"shiftright({number}, 6)", f"shiftleft(1L, int({number} & 63))"


def _as_integer(rows: DataFrame, column: str) -> str | None:
    dtype = dict(rows.dtypes).get(column)
    return {"date": f"unix_date({column})", "int": column, "bigint": column}.get(dtype)


def _hashed_block_and_bit(rows: DataFrame, keys: Sequence[str]) -> tuple[str, str]:
    """Return SQL for a key's block hash and bitmask. Distinct keys may collide on both."""
    *leading_keys, last_key = keys
    block, bit = block_and_bit(_as_integer(rows, last_key) or f"xxhash64({last_key})")
    return f"xxhash64({', '.join([*leading_keys, block])})", bit
