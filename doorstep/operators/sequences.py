"""Ordered row numbering within groups, without sending a skewed group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from doorstep.functions.sql import aliased_columns
from doorstep.operators.joins import lookup_join
from doorstep.sources.scratch import materialize

MAX_WINDOW_ROWS = 100_000


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    *,
    previous: Sequence[str] = (),
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, the ``group_size``, and lagged values.

    Group sizes are counted first. If none exceeds ``max_window_rows``, a plain window is used.
    Otherwise the rows are range-partitioned into even slices and passed to ``number_in_slices``.

    Args:
        group_by: Grouping columns, which must not contain nulls.
        order_by: Columns that uniquely order the rows within a group.
        previous: Columns to lag by one row, returned as ``previous_<column>``.
    """
    if df.groupBy(*group_by).count().where(f"count > {max_window_rows}").isEmpty():
        return _number_in_windows(df, group_by, order_by, previous)
    # Range boundaries are sampled, so the slices must be materialized before they are read twice.
    partitioned_df = df.repartitionByRange(*group_by, *order_by)
    sliced_df = materialize(
        partitioned_df.selectExpr("*", "spark_partition_id() AS _slice"), "slices"
    )
    return number_in_slices(
        sliced_df, group_by, "_slice", order_by, previous=previous
    ).drop("_slice")


def number_in_slices(
    df: DataFrame,
    group_by: Sequence[str],
    slice_by: str,
    order_by: Sequence[str],
    *,
    previous: Sequence[str] = (),
) -> DataFrame:
    """Number rows like ``number_rows``, given a ``slice_by`` column non-decreasing in ``order_by``.

    Each slice is numbered independently. Only one summary row per slice is sorted across the
    group, to get the slice's row offset and the last values of the preceding slice.
    """
    keys = [*group_by, slice_by]
    last_value_exprs = {
        f"_last_{name}": f"max_by({name}, struct({', '.join(order_by)}))"
        for name in previous
    }
    summaries_df = df.groupBy(*keys).agg(
        *aliased_columns(_rows="count(*)", **last_value_exprs)
    )
    group_window = _over_clause(group_by, [slice_by])
    offsets_df = summaries_df.selectExpr(
        *keys,
        "_rows",
        f"sum(_rows) {group_window} - _rows AS _before",
        f"sum(_rows) {_over_clause(group_by)} AS _total",
        *(f"lag({name}) {group_window} AS {name}" for name in last_value_exprs),
    ).where("_total > _rows")
    numbered_df = _number_in_windows(df, keys, order_by, previous)
    return lookup_join(numbered_df, offsets_df, *keys).selectExpr(
        *df.columns,
        "position + coalesce(_before, 0) AS position",
        "coalesce(_total, group_size) AS group_size",
        *(
            f"IF(position = 1, _last_{name}, previous_{name}) AS previous_{name}"
            for name in previous
        ),
    )


def _number_in_windows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    previous: Sequence[str],
) -> DataFrame:
    ordered_window = _over_clause(group_by, order_by)
    return df.selectExpr(
        "*",
        f"bigint(row_number() {ordered_window}) AS position",
        f"count(*) {_over_clause(group_by)} AS group_size",
        *(f"lag({name}) {ordered_window} AS previous_{name}" for name in previous),
    )


def _over_clause(group_by: Sequence[str], order_by: Sequence[str] = ()) -> str:
    partition_clause = f"PARTITION BY {', '.join(group_by)}" if group_by else ""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause})"
