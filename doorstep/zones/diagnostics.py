"""Grid fit diagnostics: zone sizes, zone radii and zip codes that span multiple zones."""

from pyspark.sql import DataFrame

from doorstep.functions.geo import (
    cell_centre,
    cell_zone_id,
    great_circle_km,
    grid_cell,
    zone_id_at,
)
from doorstep.functions.measures import round_for_comparison
from doorstep.functions.sql import array_of, aliased_columns, unpivot
from doorstep.zones.grid import IN_SERVICE_AREA

# Histogram bins for the number of points per zone.
SIZE_BINS = {
    "1-5": "point_count <= 5",
    "6-10": "point_count BETWEEN 6 AND 10",
    "11-50": "point_count BETWEEN 11 AND 50",
    "51-100": "point_count BETWEEN 51 AND 100",
    "101-500": "point_count BETWEEN 101 AND 500",
    "501-1000": "point_count BETWEEN 501 AND 1000",
    ">1000": "point_count > 1000",
}


def size_histogram(zones: DataFrame) -> DataFrame:
    """Return the count and percentage of zones in each size bin, including empty bins."""
    count_exprs = {
        label: f"count_if({condition})" for label, condition in SIZE_BINS.items()
    }
    bins_df = zones.selectExpr(
        "count(*) AS zones", f"{unpivot(count_exprs)} AS (size_bin, zone_count)"
    )
    return bins_df.selectExpr(
        "size_bin",
        f"int(array_position({array_of(SIZE_BINS)}, size_bin)) AS bin_number",
        "zone_count",
        "try_divide(100 * zone_count, zones) AS zone_pct",
    )


def find_farthest_points(points: DataFrame, top_n: int = 2) -> DataFrame:
    """Return the distinct coordinates farthest from each zone's centre, with its mean radius."""
    cell = grid_cell("latitude", "longitude")
    coordinates = (
        points.where(IN_SERVICE_AREA).selectExpr("latitude", "longitude").distinct()
    )
    distances_df = coordinates.selectExpr(
        "*",
        f"{cell} AS cell",
        f"{great_circle_km('latitude', 'longitude', *cell_centre(cell))} AS distance_km",
    )
    # Filtering on the rank lets each task keep only its local top N per zone before the shuffle.
    farthest_df = distances_df.selectExpr(
        "*",
        f"""row_number() OVER (
                PARTITION BY cell ORDER BY {round_for_comparison("distance_km")} DESC, latitude, longitude
            ) AS far_rank""",
    ).where(f"far_rank <= {top_n}")
    cell_stats_df = distances_df.groupBy("cell").agg(
        *aliased_columns(coordinate_count="count(*)", mean_radius_km="avg(distance_km)")
    )
    return farthest_df.join(cell_stats_df, "cell").selectExpr(
        f"{cell_zone_id('cell')} AS zone_id",
        "far_rank",
        "latitude",
        "longitude",
        "distance_km",
        "coordinate_count",
        "mean_radius_km",
    )


def find_zip_conflicts(points: DataFrame) -> DataFrame:
    """Find zip codes that span zones or whose mean coordinate is outside their majority zone.

    The mean includes points outside the service area, so a few bad coordinates can skew it
    significantly.
    """
    cell = f"IF({IN_SERVICE_AREA}, {grid_cell('latitude', 'longitude')}, NULL)"
    cell_stats_df = points.groupBy("zip_code_prefix", *aliased_columns(cell=cell)).agg(
        *aliased_columns(
            points="count(*)", latitudes="sum(latitude)", longitudes="sum(longitude)"
        )
    )
    zip_stats_df = cell_stats_df.groupBy("zip_code_prefix").agg(
        *aliased_columns(
            zone_count="count(cell)",
            majority="min_by(cell, struct(-points, cell)) FILTER (WHERE cell IS NOT NULL)",
            mean_lat="round(sum(latitudes) / sum(points), 8)",
            mean_lng="round(sum(longitudes) / sum(points), 8)",
        )
    )
    comparison_df = zip_stats_df.where("zone_count > 0").selectExpr(
        "zip_code_prefix",
        "zone_count",
        f"{cell_zone_id('majority')} AS majority_zone_id",
        f"{zone_id_at('mean_lat', 'mean_lng')} AS mean_zone_id",
    )
    flagged_df = comparison_df.selectExpr(
        "*", "majority_zone_id <> mean_zone_id AS rules_disagree"
    )
    return flagged_df.where("zone_count > 1 OR rules_disagree")
