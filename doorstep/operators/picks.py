"""Choosing one row or value per group.

These are aggregations, not windows: each task reduces its own rows first, so a group of any size
reaches the shuffle as a few rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from doorstep.functions.sql import aliased_columns


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], moment: str, *then_by: str
) -> DataFrame:
    """Each key's row with the greatest ``moment`` and ``then_by``. Rows that tie must be copies.

    Columns are picked one by one, so those that the caller doesn't use are never read.
    """
    others = [name for name in rows.columns if name not in (*keys, moment)]
    order = f"struct({moment}, {', '.join(then_by)})" if then_by else moment
    picks = {name: f"max_by({name}, {order})" for name in others} | {
        moment: f"max({moment})"
    }
    return rows.groupBy(*keys).agg(*aliased_columns(**picks))


def get_min_rows(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Each key with the ``columns`` of its row that sorts first by them."""
    smallest = rows.groupBy(*keys).agg(
        *aliased_columns(smallest=f"min(struct({', '.join(columns)}))")
    )
    return smallest.selectExpr(*keys, "smallest.*")


def get_most_frequent(
    rows: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Each key's ``value`` with the greatest total ``weight``, the smallest value on ties.

    Also gives the key's total under the name of ``weight``, and its number of different values as
    ``value_count``.
    """
    totals = rows.groupBy(*keys, value).agg(*aliased_columns(total=f"sum({weight})"))
    measures = {
        value: f"min_by({value}, struct(-total, {value}))",
        weight: "sum(total)",
        "value_count": "count(*)",
    }
    return totals.groupBy(*keys).agg(*aliased_columns(**measures))
