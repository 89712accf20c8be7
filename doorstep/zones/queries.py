"""Entry points for building and evaluating zones from the address coordinates in ``data_dir``.

Seeds are written under ``target``, or to a new working directory if it is omitted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from doorstep.plans import seeds
from doorstep.plans.models import Models
from doorstep.plans.warehouse import Warehouse
from doorstep.zones import clusters, diagnostics, grid, hexagons


def zone_centroids(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the zone seed: one row per grid cell, with centroid, point count and dominant state."""
    return seeds.store_zone_seed(Warehouse(spark, data_dir, target))


def zip_zone_map(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the seed that maps each zip to the zone containing most of its points."""
    warehouse = Warehouse(spark, data_dir, target)
    seeds.store_zone_and_zip_seeds(warehouse)
    return warehouse.zip_zone_map


def order_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order to a zone by customer zip, with a reason for each unmatched order."""
    models = Models(spark, data_dir).with_one_point_scan()
    return grid.order_zones(
        models.stage_orders,
        models.stage_customers,
        models.zip_zone_map,
        models.zone_centroids,
    )


def zone_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of address points per zone to show skew."""
    return diagnostics.size_histogram(Models(spark, data_dir).zone_centroids)


def zone_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure address distances from each zone's centroid and report the two farthest points."""
    return diagnostics.find_farthest_points(Models(spark, data_dir).stage_points)


def zip_zone_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the zips that span several zones, or whose mean point lies outside their main zone."""
    return diagnostics.find_zip_conflicts(Models(spark, data_dir).stage_points)


def hexagon_zones(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    resolution: int = hexagons.RESOLUTION,
) -> DataFrame:
    """Build zones and the zip lookup on the global hexagonal grid; return the zones."""
    return seeds.store_hexagon_seeds(Warehouse(spark, data_dir, target), resolution)


def hexagon_zip_map(
    spark: SparkSession, data_dir: str, resolution: int = hexagons.RESOLUTION
) -> DataFrame:
    """Map each zip to the hexagonal zone containing most of its points."""
    cell_counts = hexagons.assign_cells(
        Models(spark, data_dir).stage_points, resolution
    )
    return grid.zip_zone_map(cell_counts, hexagons.cells(resolution))


def hexagon_weather_spread(
    spark: SparkSession, data_dir: str, resolution: int = hexagons.RESOLUTION
) -> DataFrame:
    """Measure weather variation within each hexagon to assess whether one reading is enough."""
    models = Models(spark, data_dir)
    return hexagons.weather_spread(
        models.zone_centroids, models.stage_weather, resolution
    )


def kmeans_zones(
    spark: SparkSession, data_dir: str, k: int = 20, restarts: int = clusters.RESTARTS
) -> DataFrame:
    """Cluster the coordinates into candidate zones and measure their extent."""
    return clusters.cluster_zones(Models(spark, data_dir).stage_points, k, restarts)


def kmeans_k_sweep(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = clusters.DEFAULT_K_VALUES,
    restarts: int = clusters.RESTARTS,
) -> DataFrame:
    """Compare cluster counts by inertia and silhouette, to choose a number of zones."""
    return clusters.sweep_k(Models(spark, data_dir).stage_points, ks, restarts)
