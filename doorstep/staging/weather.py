"""Staging for daily weather per zone, removing duplicates caused by resumed loads."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from doorstep.domain import HEAVY_RAIN_MM, WEATHER_READINGS
from doorstep.functions.sql import literal, aliased_columns
from doorstep.operators.joins import lookup_join, prefilter_for_join
from doorstep.operators.key_sets import block_and_bit
from doorstep.operators.picks import get_latest_rows

ZONE_DAY = ("zone_id", "weather_date")

# Loads weather only for the zones in a DataFrame, for reports that cover just a few zones.
ZoneWeatherLoader = Callable[[DataFrame], DataFrame]


def zone_days(loads: DataFrame) -> DataFrame:
    """Return the latest load for each zone-day, without filling its nulls from older loads.

    If there is a ``fetch_run_id`` column, it breaks ties on load time: highest first, nulls last.
    """
    tiebreakers = ["fetch_run_id"] if "fetch_run_id" in loads.columns else []
    readings = loads.selectExpr(*ZONE_DAY, *WEATHER_READINGS, "loaded_at", *tiebreakers)
    return get_latest_rows(readings, ZONE_DAY, "loaded_at", *tiebreakers).drop(
        *tiebreakers
    )


def heavy_rain_days(
    weather: DataFrame, threshold_mm: float = HEAVY_RAIN_MM
) -> DataFrame:
    """Return the staged zone-days with precipitation strictly above the threshold."""
    heavy_rain_df = weather.where(f"precipitation_mm > {literal(threshold_mm)}")
    return heavy_rain_df.selectExpr(*ZONE_DAY, "precipitation_mm")


def with_weather(
    df: DataFrame,
    weather: DataFrame,
    time_expr: str,
    *columns: str,
    how: str = "left",
    is_excerpt: bool = False,
) -> DataFrame:
    """Add weather ``columns`` by joining on ``zone_id`` and the date of ``time_expr``.

    Args:
        is_excerpt: Whether ``weather`` is a small subset that Spark may broadcast, size permitting.
    """
    lookup_df = weather.selectExpr(*ZONE_DAY, *columns)
    if not is_excerpt:
        # Force a sort-merge join: weather compresses so well that Spark's file-size estimate
        # would cause millions of rows to be broadcast.
        lookup_df = lookup_df.hint("merge")
    return lookup_join(
        df, lookup_df, "zone_id", weather_date=f"date({time_expr})", how=how
    )


def with_weather_flag(df: DataFrame, weather: DataFrame, time_expr: str) -> DataFrame:
    """Add a ``has_weather`` flag for each row's ``zone_id`` on the date of ``time_expr``.

    Each zone's dates are packed into bitmaps of 64 days per row for the join. If ``df`` is small,
    the weather is prefiltered to its zones.
    """
    weather = prefilter_for_join(weather, "zone_id", df)
    block, bit = block_and_bit("unix_date(weather_date)")
    bitmaps_df = weather.groupBy("zone_id", *aliased_columns(block=block)).agg(
        *aliased_columns(_days=f"bit_or({bit})")
    )
    block, bit = block_and_bit(f"unix_date(date({time_expr}))")
    return lookup_join(df, bitmaps_df, "zone_id", block=block).selectExpr(
        "* EXCEPT (_days)", f"coalesce(_days & {bit}, 0) <> 0 AS has_weather"
    )
