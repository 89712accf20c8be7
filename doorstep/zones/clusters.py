"""Candidate zones from k-means, to compare with the grid. Distances are Euclidean in degrees."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from doorstep.functions.geo import great_circle_km
from doorstep.functions.sql import array_of, aliased_columns
from doorstep.operators import kmeans
from doorstep.operators.frames import literal_dataframe, observe_metrics
from doorstep.sources.scratch import materialize
from doorstep.zones.grid import IN_SERVICE_AREA

DEFAULT_K_VALUES = tuple(range(5, 51, 5))
RESTARTS = 3

# About a kilometre.
_TOLERANCE_DEGREES = 0.009

_ZONE_SCHEMA = """
    cluster_id int, center_lat double, center_lng double, coordinate_count bigint, inertia double,
    mean_radius_km double, max_radius_km double"""
_FIT_SCHEMA = """
    k int, coordinate_count bigint, center_lats array<double>, center_lngs array<double>,
    inertia double, silhouette double"""


def cluster_zones(points: DataFrame, k: int, restarts: int = RESTARTS) -> DataFrame:
    """Cluster distinct service-area coordinates into at most k zones, with size and radius stats."""
    coordinates, count = _materialize_distinct_coordinates(
        points.where(IN_SERVICE_AREA)
    )
    if count == 0:
        return literal_dataframe(points.sparkSession, [], _ZONE_SCHEMA)
    k = min(k, count)
    if k == 1:
        centroids = [list(coordinates.selectExpr("avg(x)", "avg(y)").first())]
    else:
        [model] = kmeans.fit(
            coordinates, [k], tolerance=_TOLERANCE_DEGREES, restarts=restarts
        )
        centroids = sorted(model.centres)
    latitudes, longitudes = map(array_of, zip(*centroids, strict=True))
    assigned_df = coordinates.selectExpr(
        "*", f"{kmeans.nearest_centre(centroids)} AS cluster_id"
    )
    with_centroids_df = assigned_df.selectExpr(
        "*",
        f"{latitudes}[cluster_id] AS center_lat",
        f"{longitudes}[cluster_id] AS center_lng",
    )
    radius = great_circle_km("x", "y", "center_lat", "center_lng")
    return with_centroids_df.groupBy("cluster_id", "center_lat", "center_lng").agg(
        *aliased_columns(
            coordinate_count="count(*)",
            inertia="sum(pow(x - center_lat, 2) + pow(y - center_lng, 2))",
            mean_radius_km=f"avg({radius})",
            max_radius_km=f"max({radius})",
        )
    )


def sweep_k(
    points: DataFrame,
    k_values: Sequence[int] = DEFAULT_K_VALUES,
    restarts: int = RESTARTS,
) -> DataFrame:
    """Compute inertia and silhouette score per k on all distinct coordinates, outliers included."""
    if min(k_values) < 2:
        raise ValueError("A silhouette needs at least two clusters")
    coordinates, count = _materialize_distinct_coordinates(points)
    k_values = [k for k in sorted(set(k_values)) if k < count]
    models = kmeans.fit(
        coordinates, k_values, tolerance=_TOLERANCE_DEGREES, restarts=restarts
    )
    results = [
        {
            "k": len(model.centres),
            "coordinate_count": count,
            "center_lats": [latitude for latitude, _ in model.centres],
            "center_lngs": [longitude for _, longitude in model.centres],
            "inertia": model.inertia,
            "silhouette": silhouette,
        }
        for model, silhouette in zip(
            models, kmeans.compute_silhouette_scores(coordinates, models), strict=True
        )
    ]
    scores_df = literal_dataframe(points.sparkSession, results, _FIT_SCHEMA)
    return scores_df.selectExpr(
        "*", "row_number() OVER (ORDER BY silhouette DESC, k) = 1 AS is_best"
    )


def _materialize_distinct_coordinates(points: DataFrame) -> tuple[DataFrame, int]:
    distinct_df = points.selectExpr("latitude AS x", "longitude AS y").distinct()
    distinct_df, observation = observe_metrics(distinct_df, count="count(*)")
    return materialize(distinct_df, "coordinates"), observation.get["count"]
