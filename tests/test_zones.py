"""Tests for zone seed validation, the hexagonal grid, and k-means against brute-force results."""

import logging
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pytest

from doorstep.errors import DataQualityError
from doorstep.operators import kmeans
from doorstep.plans.warehouse import Warehouse
from doorstep.zones import clusters, grid, hexagons, queries
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    make_dataframe,
    collect_rows,
)

POINTS_SCHEMA = "latitude double, longitude double"


def great_circle_distances_km(
    points: np.ndarray, other_points: np.ndarray
) -> np.ndarray:
    def to_unit_vectors(degrees: np.ndarray) -> np.ndarray:
        lat, lng = np.radians(degrees).T
        return np.array(
            [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]
        ).T

    chords = np.linalg.norm(
        to_unit_vectors(points) - to_unit_vectors(other_points), axis=-1
    )
    return 2 * 6371 * np.arcsin(chords / 2)


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return ((points[:, None] - other_points[None]) ** 2).sum(axis=2)


def test_logs_count_of_points_outside_service_area(spark, awkward_dir, caplog):
    caplog.set_level(logging.INFO, "doorstep")
    served_flags = run_sql_definition("stage_points", awkward_dir)[
        "is_served"
    ].to_pylist()
    queries.zone_centroids(spark, awkward_dir)
    assert (
        f"{served_flags.count(False)} of {len(served_flags)} points lie outside"
        in caplog.text
    )


def test_zip_map_allows_unknown_zones_but_rejects_duplicate_zips(spark):
    zones_df = make_dataframe(spark, [("a",)], "zone_id string")
    schema = "zip_code_prefix string, zone_id string"
    assert (
        grid.check_zip_map(
            make_dataframe(spark, [("1", "a"), ("2", "b")], schema), zones_df
        )
        == 1
    )
    with pytest.raises(DataQualityError, match="several entries for 1 zip"):
        grid.check_zip_map(
            make_dataframe(spark, [("1", "a"), ("1", "b")], schema), zones_df
        )


def test_order_zones_raises_on_join_fanout(spark):
    orders_df = make_dataframe(
        spark, [("o", "c")], "order_id string, customer_id string"
    )
    duplicate_rows = [("c", "1", "AV")] * 2
    customers_df = make_dataframe(
        spark,
        duplicate_rows,
        "customer_id string, zip_code_prefix string, state string",
    )
    zip_map_df = make_dataframe(spark, [], "zip_code_prefix string, zone_id string")
    zones_df = make_dataframe(spark, [], "zone_id string, dominant_state string")
    with pytest.raises(DataQualityError, match="1 orders into 2"):
        grid.order_zones(orders_df, customers_df, zip_map_df, zones_df)


def assign_hexagons(
    spark, points: np.ndarray, resolution: int
) -> tuple[list[str], np.ndarray]:
    points_df = make_dataframe(
        spark,
        [(n, *point) for n, point in enumerate(points)],
        f"n int, {POINTS_SCHEMA}",
    )
    cells = hexagons.cells(resolution)
    assigned_df = hexagons.count_points(points_df, ["n"], resolution)
    rows = sorted(
        collect_rows(
            assigned_df.selectExpr("n", cells.zone_id, cells.latitude, cells.longitude)
        )
    )
    return [row[1] for row in rows], np.array([row[2:] for row in rows])


def generate_global_points(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    latitudes = np.degrees(np.arcsin(rng.uniform(-1, 1, count)))
    return np.column_stack([latitudes, rng.uniform(-180, 180, count)])


def test_hexagon_id_is_stable_and_centre_matches_h3(spark):
    zone_ids, centres = assign_hexagons(
        spark, np.array([[37.3615593, -122.0553238]]), 5
    )
    assert zone_ids == ["h5_a1a2818744e1"]
    assert centres[0] == pytest.approx(
        [37.34579337536848, -121.97637597255124], abs=1e-9
    )


@pytest.mark.parametrize("resolution", [0, 1])
def test_hexagons_tile_globe_with_unique_ids(spark, resolution):
    zone_ids, _ = assign_hexagons(spark, generate_global_points(30_000), resolution)
    assert len(set(zone_ids)) == 2 + 120 * 7**resolution


def test_points_are_near_hexagon_centre_and_centres_map_to_same_hexagon(spark):
    points = np.vstack(
        [generate_global_points(20_000), [[90, 0], [-90, 0], [0, 180], [0, -180]]]
    )
    zone_ids, centres = assign_hexagons(spark, points, 5)
    assert great_circle_distances_km(points, centres).max() < 11
    assert assign_hexagons(spark, centres, 5)[0] == zone_ids
    assert {len(zone_id) for zone_id in zone_ids} == {15}


def test_hexagon_zones_and_zip_map_match_point_assignments(
    spark, awkward_dir, tmp_path
):
    served_points = [
        row
        for row in run_sql_definition("stage_points", awkward_dir).to_pylist()
        if row["is_served"]
    ]
    coordinates = np.array(
        [[point["latitude"], point["longitude"]] for point in served_points]
    )
    zone_ids, centres = assign_hexagons(spark, coordinates, 5)
    points = [
        point | {"zone_id": zone_id}
        for point, zone_id in zip(served_points, zone_ids, strict=True)
    ]

    def get_mode(column: str, filter_column: str, filter_value: str) -> str:
        counts = Counter(
            point[column] for point in points if point[filter_column] == filter_value
        )
        return min(counts, key=lambda value: (-counts[value], value))

    zip_codes = {point["zip_code_prefix"] for point in points}
    zip_map = {code: get_mode("zone_id", "zip_code_prefix", code) for code in zip_codes}
    zip_counts = Counter(zip_map.values())
    expected_zones = [
        (
            zone,
            *centre,
            zone_ids.count(zone),
            get_mode("state", "zone_id", zone),
            zip_counts[zone],
        )
        for zone, centre in dict(zip(zone_ids, centres.tolist(), strict=True)).items()
    ]
    assert_same_rows(
        queries.hexagon_zones(spark, awkward_dir, tmp_path), expected_zones
    )
    seed_table = Warehouse(spark, awkward_dir, tmp_path).seed_table("hexagon_zip_map")
    assert_same_rows(seed_table.read(), zip_map.items())
    assert_same_rows(queries.hexagon_zip_map(spark, awkward_dir), zip_map.items())


def test_weather_spread_aggregates_daily_ranges_per_hexagon(spark, awkward_dir):
    grid_zones = collect_rows(run_sql_definition("zone_centroids", awkward_dir))
    hexagon_ids, _ = assign_hexagons(
        spark, np.array([[lat, lng] for _, lat, lng, *_ in grid_zones]), 2
    )
    hexagon_by_zone = dict(
        zip([zone_id for zone_id, *_ in grid_zones], hexagon_ids, strict=True)
    )
    weather_by_hexagon = defaultdict(lambda: defaultdict(list))
    for row in run_sql_definition("stage_weather", awkward_dir).to_pylist():
        if row["zone_id"] in hexagon_by_zone:
            weather_by_hexagon[hexagon_by_zone[row["zone_id"]]][
                row["weather_date"]
            ].append(row)

    def compute_mean_and_max_spread(
        daily_groups: list[list[dict]], column: str
    ) -> tuple[float, float]:
        daily_values = [
            [row[column] for row in group if row[column] is not None]
            for group in daily_groups
        ]
        spreads = [
            max(values) - min(values) for values in daily_values if len(values) > 1
        ]
        return sum(spreads) / len(spreads), max(spreads)

    expected = [
        (hexagon_id, len(multi_zone_days))
        + compute_mean_and_max_spread(multi_zone_days, "temp_max_c")
        + compute_mean_and_max_spread(multi_zone_days, "precipitation_mm")
        for hexagon_id, rows_by_date in weather_by_hexagon.items()
        if (
            multi_zone_days := [rows for rows in rows_by_date.values() if len(rows) > 1]
        )
    ]
    assert expected
    assert_same_rows(
        queries.hexagon_weather_spread(spark, awkward_dir, resolution=2), expected
    )


def best_reference_kmeans_inertia(points: np.ndarray, k: int, runs: int) -> float:
    rng, inertias = np.random.default_rng(1), []
    for _ in range(runs):
        centres = rng.choice(points, 1)
        while len(centres) < k:
            costs = squared_distances(points, centres).min(axis=1)
            centres = np.vstack([centres, rng.choice(points, p=costs / costs.sum())])
        for _ in range(10):
            labels = squared_distances(points, centres).argmin(axis=1)
            centres = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
        inertias.append(squared_distances(points, centres).min(axis=1).sum())
    return min(inertias)


def test_kmeans_zones_have_correct_metrics_and_low_inertia(spark, sample_dir):
    served_points = [
        row
        for row in run_sql_definition("stage_points", sample_dir).to_pylist()
        if row["is_served"]
    ]
    points = np.unique(
        [[row["latitude"], row["longitude"]] for row in served_points], axis=0
    )
    zone_rows = sorted(collect_rows(queries.kmeans_zones(spark, sample_dir)))
    centres = np.array([row[1:3] for row in zone_rows])
    assert [row[0] for row in zone_rows] == list(range(20))
    assert centres.tolist() == sorted(centres.tolist())
    labels = squared_distances(points, centres).argmin(axis=1)
    for cluster, _, _, *metrics in zone_rows:
        members = points[labels == cluster]
        centre = centres[cluster]
        radii = great_circle_distances_km(members, centre)
        expected = [
            len(members),
            ((members - centre) ** 2).sum(),
            radii.mean(),
            radii.max(),
        ]
        assert metrics == pytest.approx(expected, abs=1e-6)
        assert np.linalg.norm(members.mean(axis=0) - centre) < 0.01
    assert sum(row[4] for row in zone_rows) < 1.2 * best_reference_kmeans_inertia(
        points, 20, runs=10
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_near_duplicate_points_get_separate_clusters_when_fewer_than_k(spark, count):
    points = [(-10.0 + n * 1e-9, -50.0) for n in range(count)] * 2 + [(48.0, 11.0)]
    zones_df = clusters.cluster_zones(
        make_dataframe(spark, points, POINTS_SCHEMA), k=20
    )
    assert_same_rows(
        zones_df.select("cluster_id", "coordinate_count"),
        [(n, 1) for n in range(count)],
    )


def test_sweep_k_matches_brute_force_silhouette_scores(spark):
    rng = np.random.default_rng(2)
    true_centres = rng.uniform(-30, 30, (5, 2))
    points = np.vstack(
        [true_centres.repeat(60, axis=0) + rng.normal(0, 1, (300, 2)), [[80.0, 170.0]]]
    )
    sweep_rows = clusters.sweep_k(
        make_dataframe(spark, points.tolist() * 2, POINTS_SCHEMA)
    ).collect()
    assert sorted(row.k for row in sweep_rows) == list(range(5, 51, 5))
    pairwise_distances = squared_distances(points, points)
    for row in sweep_rows:
        centre_distances = squared_distances(
            points, np.column_stack([row.center_lats, row.center_lngs])
        )
        labels, scores = centre_distances.argmin(axis=1), []
        for distances, label in zip(pairwise_distances, labels, strict=True):
            peer_count = (labels == label).sum() - 1
            intra_dist = distances[labels == label].sum() / max(peer_count, 1)
            inter_dist = min(
                distances[labels == other].mean()
                for other in range(row.k)
                if other != label
            )
            scores.append(
                (inter_dist - intra_dist) / max(inter_dist, intra_dist)
                if peer_count
                else 0
            )
        means = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in range(row.k)]
        )
        assert np.hypot(*(means.T - [row.center_lats, row.center_lngs])).max() < 0.01
        assert row.coordinate_count == len(points)
        assert row.inertia == pytest.approx(centre_distances.min(axis=1).sum())
        assert row.silhouette == pytest.approx(np.mean(scores))
        assert row.is_best == (
            row.silhouette == max(other.silhouette for other in sweep_rows)
        )


def test_sweep_k_returns_empty_for_too_few_points(spark):
    assert clusters.sweep_k(
        make_dataframe(spark, [(1.0, 1.0), (2.0, 2.0)], POINTS_SCHEMA)
    ).isEmpty()


def test_silhouette_scores_are_exact_when_distant_clusters_are_pruned():
    means = np.column_stack([np.arange(50) * 10.0, np.zeros(50)])
    clustering = kmeans.Clustering(
        means.tolist(), 0.0, np.full(50, 100), means, np.ones(50)
    )
    points = np.random.default_rng(3).uniform(-1, 1, (100, 2)) + means[7]
    with patch.object(
        kmeans, "_squared_distances", wraps=kmeans._squared_distances
    ) as distance_spy:
        scores = kmeans._compute_point_silhouettes(points.T, clustering)
    distances = squared_distances(points, means) + 1
    assert scores == pytest.approx(
        1 - distances[:, 7] * 100 / 99 / np.delete(distances, 7, 1).min(axis=1)
    )
    assert sum(len(call.args[1]) for call in distance_spy.call_args_list) == 3


def test_large_input_fits_on_bounded_grid_and_assigns_all_points(spark):
    points_df = spark.range(100_000).selectExpr(
        "id % 2 * 10 - 20 + rand(1) AS latitude", "rand(2) - 50 AS longitude"
    )
    with patch.object(
        kmeans.KMeans, "fit", autospec=True, side_effect=kmeans.KMeans.fit
    ) as fit_spy:
        zones_df = clusters.cluster_zones(points_df, k=2, restarts=1)
    assert fit_spy.call_args.args[1].count() <= 2 * kmeans.MAX_CELLS
    assert_same_rows(
        zones_df.select("cluster_id", "coordinate_count"), [(0, 50_000), (1, 50_000)]
    )
