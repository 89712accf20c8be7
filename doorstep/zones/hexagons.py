"""Hexagonal delivery zones, which are more compact and uniform in area than square grid cells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from doorstep.functions import hexagons
from doorstep.functions.sql import aliased_columns
from doorstep.zones.grid import IN_SERVICE_AREA, CellExpressions, with_zone

# Hexagons of about 250 square kilometres.
RESOLUTION = 5


def cells(resolution: int = RESOLUTION) -> CellExpressions:
    """Return the zone ID and centre expressions for the cells produced by ``assign_cells``."""
    return CellExpressions(
        hexagons.cell_zone_id("cell", resolution), *hexagons.cell_centre("cell")
    )


def count_points(
    points: DataFrame, keys: Sequence[str], resolution: int = RESOLUTION
) -> DataFrame:
    """Count points anywhere on the globe by ``keys`` and hexagonal ``cell``.

    Cell IDs are computed after aggregation, once per cell rather than once per point. A cell that
    straddles two faces of the icosahedron may therefore have two rows.
    """
    lattice_points = _apply_steps(
        points, hexagons.lattice_steps("latitude", "longitude", resolution)
    )
    lattice_counts = lattice_points.groupBy(*keys, *hexagons.LATTICE_COLUMNS).count()
    cell_counts = _apply_steps(lattice_counts, hexagons.cell_steps(resolution))
    return cell_counts.selectExpr(*keys, "cell", "count AS point_count")


def assign_cells(points: DataFrame, resolution: int = RESOLUTION) -> DataFrame:
    """Count staged points in the service area by zip, state and cell, for the zones and zip map."""
    return count_points(
        points.where(IN_SERVICE_AREA), ["zip_code_prefix", "state"], resolution
    )


def weather_spread(
    square_zones: DataFrame, weather: DataFrame, resolution: int
) -> DataFrame:
    """Summarise the daily weather range across square zones with centroids in the same hexagon.

    Each zone uses a single reading, so this is the error that larger zones would introduce. Only
    days on which at least two of the square zones have weather data are included.
    """
    centroids = square_zones.selectExpr(
        "zone_id", "centroid_lat AS latitude", "centroid_lng AS longitude"
    )
    cell_weather = with_zone(
        weather, count_points(centroids, ["zone_id"], resolution), "cell", how="inner"
    )
    gap_exprs = {
        gap_col: f"IF(count({reading_col}) > 1, max({reading_col}) - min({reading_col}), NULL)"
        for gap_col, reading_col in (
            ("temp_gap_c", "temp_max_c"),
            ("rain_gap_mm", "precipitation_mm"),
        )
    }
    daily_gaps = cell_weather.groupBy("cell", "weather_date").agg(
        *aliased_columns(squares="count(*)", **gap_exprs)
    )
    summary_exprs = {
        f"{agg_func}_{gap_col}": f"{agg_func}({gap_col})"
        for gap_col in gap_exprs
        for agg_func in ("mean", "max")
    }
    per_cell = daily_gaps.where("squares > 1").groupBy("cell")
    return per_cell.agg(
        *aliased_columns(day_count="count(*)", **summary_exprs)
    ).selectExpr(f"{cells(resolution).zone_id} AS zone_id", "day_count", *summary_exprs)


def _apply_steps(df: DataFrame, steps: hexagons.ProjectionSteps) -> DataFrame:
    for step in steps:
        df = df.selectExpr("*", *(f"{sql} AS {name}" for name, sql in step.items()))
    return df
