"""Round-trip checks that verify the CSV cache is lossless."""

from pyspark.sql import DataFrame

from doorstep.functions.sql import literal, aliased_columns
from doorstep.operators.frames import spread
from doorstep.sources.tables import Table

CACHED_TABLES = ("weather_daily", "driver_rosters", "delivery_attempts")


def cache_and_compare(table_name: str, df: DataFrame, cache: Table) -> DataFrame:
    """Overwrite the cache with ``df``, read it back, and profile each column of the result."""
    cache.replace(spread(df))
    return compare_tables(table_name, df, cache.read())


def compare_tables(table_name: str, original: DataFrame, copy: DataFrame) -> DataFrame:
    """Return row, null and distinct counts for each column of ``copy``, plus ``changed_rows``.

    ``changed_rows`` is the size of the symmetric difference, counting duplicates. A single
    aggregation over the union finds the differences in both directions.
    """
    combined = original.selectExpr("*", "0L AS _copied", "1L AS _surplus").unionByName(
        copy.selectExpr("*", "1L AS _copied", "-1L AS _surplus")
    )
    row_counts = combined.groupBy(*original.columns).agg(
        *aliased_columns(_copied="sum(_copied)", _surplus="sum(_surplus)")
    )
    profile_exprs = ", ".join(
        f"""struct({literal(column)} AS column_name,
                   coalesce(sum(_copied), 0) AS row_count,
                   coalesce(sum(IF({column} IS NULL, _copied, 0)), 0) AS null_count,
                   count(DISTINCT IF(_copied > 0, {column}, NULL)) AS distinct_count)"""
        for column in original.columns
    )
    return row_counts.selectExpr(
        f"{literal(table_name)} AS table_name",
        f"inline(array({profile_exprs}))",
        "coalesce(sum(abs(_surplus)), 0) AS changed_rows",
    )
