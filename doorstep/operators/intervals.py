"""Overlap detection for date ranges without an all-pairs comparison."""

from pyspark.sql import DataFrame

from doorstep.functions.sql import aliased_columns
from doorstep.operators.joins import lookup_join


def find_overlapping_pairs(
    ranges_df: DataFrame, key: str, label: str, start: str, end: str
) -> DataFrame:
    """Return each pair of overlapping date ranges within a key once. Both bounds are inclusive.

    Two ranges overlap if and only if one contains the other's start date. Each range is exploded
    to the start dates it contains for its key, then joined to the ranges starting on those dates.
    This generates only actual overlaps, and a key's array has at most one element per date. Ranges
    that end before they start are treated as empty.

    Args:
        key: The grouping column within which ranges are compared.
        label: A column that uniquely identifies a range within a key.

    Returns:
        ``key``, ``earlier_<label>``, ``later_<label>``, ``overlap_start`` and ``overlap_end``.
    """
    valid_df = ranges_df.where(f"{start} <= {end}").selectExpr(key, label, start, end)
    start_days_df = valid_df.groupBy(key).agg(
        *aliased_columns(start_days=f"collect_set({start})")
    )
    exploded_df = lookup_join(valid_df, start_days_df, key, how="inner").selectExpr(
        key,
        f"struct({start}, {label}, {end}) AS holder",
        f"explode(filter(start_days, day -> day >= {start} AND day <= {end})) AS shared_day",
    )
    # Ranges with the same start date match in both directions; break the tie by label.
    dedup_condition = f"holder.{start} < shared_day OR holder.{label} < {label}"
    pairs_df = lookup_join(
        exploded_df,
        valid_df,
        key,
        where=dedup_condition,
        how="inner",
        **{start: "shared_day"},
    )
    return pairs_df.selectExpr(
        key,
        f"least(holder.{label}, {label}) AS earlier_{label}",
        f"greatest(holder.{label}, {label}) AS later_{label}",
        "shared_day AS overlap_start",
        f"least(holder.{end}, {end}) AS overlap_end",
    )
