"""K-means for 2D points, initialised with MLlib and then refined and scored on the full dataset.

A run can take hundreds of iterations. MLlib performs them on the weighted cells of a fine grid
that summarises all points. The final iterations are exact, and all runs share each pass. The grid
therefore affects initialisation, but not the convergence tolerance or how metrics are computed.

For the exact iterations, neighbouring points are stored as tiles. A tile entirely within one
cluster contributes its precomputed aggregates, so only boundary points are assigned individually.
"""

import sys
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from doorstep.errors import DoorstepError
from doorstep.functions.sql import literal, aliased_columns
from doorstep.operators.frames import ROWS_PER_TASK, tasks_for
from doorstep.session import run_concurrently
from doorstep.sources.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Centres = list[list[float]]

MAX_CELLS = 30_000

_MAX_ITERATIONS = 1000
_MAX_TRIES = 5
# Candidate cell counts per axis. The coarsest grid has fewer than ``MAX_CELLS`` cells in total.
_GRID_RESOLUTIONS = [2**power for power in range(7, 21)]
_CELLS_PER_STRIP = 8
_MOMENTS = ("size", "dx", "dy", "squares")
_TILE_POINTS = 128
# Number of neighbouring points that share a set of candidate clusters in silhouette scoring.
_PATCH_POINTS = 8192
# Each tile stores its points' mean, sum of squared distances to it, and maximum distance to it.
_TILE_SCHEMA = (
    "x double, y double, size bigint, squares double, radius double, points binary"
)


@dataclass(frozen=True)
class Clustering:
    """The centres of non-empty clusters and their inertia (within-cluster sum of squares).

    The arrays hold each cluster's point count, mean, and variance around that mean.
    """

    centres: Centres
    inertia: float
    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray


def fit(
    points: DataFrame, k_values: Sequence[int], *, tolerance: float, restarts: int
) -> list[Clustering]:
    """Cluster materialized, distinct ``(x, y)`` points for each k, which can't exceed their count.

    Each restart uses a different seed, and the one with the lowest inertia on all points is kept.

    Args:
        tolerance: Maximum distance between a centre and the mean of its points. Runs that exceed
            it or have an empty cluster are discarded. If none remain, MLlib retries with ``tol=0``.
    """
    if not k_values:
        return []
    points, cells_df = _aggregate_to_grid(points, max(k_values))
    tiles_df = _materialize_tiles(points)
    features_df = cells_df.withColumn("features", array_to_vector(array("x", "y")))
    best_by_k: dict[int, Clustering] = {}
    for attempt in range(_MAX_TRIES):
        params = {"tol": 0.0, "initSteps": 10} if attempt else {"tol": tolerance / 2}
        runs = [
            KMeans(
                k=k, seed=seed, maxIter=_MAX_ITERATIONS, weightCol="weight", **params
            )
            for k in k_values
            if k not in best_by_k
            for seed in range(attempt * restarts, (attempt + 1) * restarts)
        ]
        models = run_concurrently(
            points.sparkSession, *(partial(run.fit, features_df) for run in runs)
        )
        initial_centres = [np.array(model.clusterCenters()) for model in models]
        valid_centres = [
            centres
            for centres, run in zip(initial_centres, runs, strict=True)
            if len(centres) == run.getK()
        ]
        for result in sorted(
            _run_lloyd_iterations(tiles_df, valid_centres, tolerance),
            key=lambda result: result.inertia,
        ):
            best_by_k.setdefault(len(result.centres), result)
        if best_by_k.keys() == set(k_values):
            return [best_by_k[k] for k in k_values]
    k = min(set(k_values) - best_by_k.keys())
    raise DoorstepError(
        f"k-means found no {k} settled clusters in {_MAX_TRIES * restarts} runs"
    )


def compute_silhouette_scores(
    points: DataFrame, clusterings: Sequence[Clustering]
) -> list[float]:
    """Return each clustering's mean silhouette over all points (squared Euclidean distance)."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(clusterings))
        for block in _iter_point_blocks(batches):
            for patch in _bisect_points(block, _PATCH_POINTS):
                totals += [
                    _compute_point_silhouettes(patch, clustering).sum()
                    for clustering in clusterings
                ]
        yield pa.record_batch({"run": np.arange(len(totals)), "total": totals})

    totals = dict(
        points.mapInArrow(sum_partition, "run bigint, total double")
        .groupBy("run")
        .sum("total")
        .collect()
    )
    return [
        totals[run] / int(clustering.sizes.sum())
        for run, clustering in enumerate(clusterings)
    ]


def nearest_centre(centres: Centres) -> str:
    """Return SQL for the index of the centre nearest to ``(x, y)``. Ties use the lowest index."""
    deltas = [(f"(x - {literal(x)})", f"(y - {literal(y)})") for x, y in centres]
    sq_distances = (
        f"array({', '.join(f'{dx} * {dx} + {dy} * {dy}' for dx, dy in deltas)})"
    )
    return f"int(array_position({sq_distances}, array_min({sq_distances})) - 1)"


def _aggregate_to_grid(points: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Return the spatially partitioned points, and the mean and ``weight`` of each grid cell.

    Falls back to one cell per point if the input is small or the grid yields fewer than k cells.
    """
    count, extent = points.selectExpr(
        "count(*)", "greatest(max(x) - min(x), max(y) - min(y))"
    ).first()
    fallback = points, points.selectExpr("*", "1D AS weight")
    if count <= MAX_CELLS:
        return fallback

    def build_cell_exprs(cell_size: float) -> list[str]:
        return [f"rint({axis} / {literal(cell_size)}) + 0D" for axis in "xy"]

    def estimate_cell_count(resolution: int) -> int:
        count_expr = f"approx_count_distinct(xxhash64({', '.join(build_cell_exprs(extent / resolution))}))"
        return points.selectExpr(count_expr).first()[0]

    cell_size = (
        extent
        / _GRID_RESOLUTIONS[
            bisect_right(_GRID_RESOLUTIONS, MAX_CELLS, lo=1, key=estimate_cell_count)
            - 1
        ]
    )
    cells_df = points.groupBy(*map(expr, build_cell_exprs(cell_size))).agg(
        *aliased_columns(x="avg(x)", y="avg(y)", size="count(*)")
    )
    # MLlib ignores weights when choosing initial centres, so split dense cells into several rows.
    num_splits = f"int(ceil(size / {count} * {MAX_CELLS}))"
    weighted_df = cells_df.selectExpr(
        "x", "y", f"explode(array_repeat(size / {num_splits}, {num_splits})) AS weight"
    )
    weighted_df = materialize(weighted_df.orderBy("x", "y"), "cells")
    if weighted_df.distinct().count() < k:
        return fallback
    partition_cols = expr(build_cell_exprs(cell_size * _CELLS_PER_STRIP)[0]), "y", "x"
    return (
        points.repartitionByRange(
            tasks_for(points.sparkSession, count), *partition_cols
        ),
        weighted_df,
    )


def _materialize_tiles(points: DataFrame) -> DataFrame:
    """Group each partition's points into tiles of close neighbours and materialize them."""
    tiles_df = points.mapInArrow(
        lambda batches: map(_build_tile_batch, _iter_point_blocks(batches)),
        _TILE_SCHEMA,
    )
    return materialize(tiles_df, "tiles")


def _build_tile_batch(block: np.ndarray) -> pa.RecordBatch:
    """Build a ``_TILE_SCHEMA`` batch. Padding in the last tile is excluded from its statistics."""
    ordered = np.hstack(list(_bisect_points(block, _TILE_POINTS)))
    padded = np.pad(ordered, [(0, 0), (0, -block.shape[1] % _TILE_POINTS)], "edge")
    points = padded.reshape(2, -1, _TILE_POINTS)
    valid_mask = np.arange(padded.shape[1]).reshape(-1, _TILE_POINTS) < block.shape[1]
    means = points.mean(axis=2, where=valid_mask)
    sq_distances = ((points - means[:, :, None]) ** 2).sum(axis=0) * valid_mask
    return pa.record_batch(
        {
            "x": means[0],
            "y": means[1],
            "size": valid_mask.sum(axis=1),
            "squares": sq_distances.sum(axis=1),
            "radius": np.sqrt(sq_distances.max(axis=1)),
            "points": [tile.tobytes() for tile in points.swapaxes(0, 1)],
        }
    )


def _bisect_points(block: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Recursively split points on their widest axis into chunks of ``size`` plus a remainder."""
    num_chunks = -(-block.shape[1] // size)
    if num_chunks == 1:
        yield block
        return
    split_index = num_chunks // 2 * size
    order = block[np.ptp(block, axis=1).argmax()].argpartition(split_index)
    yield from _bisect_points(block.take(order[:split_index], axis=1), size)
    yield from _bisect_points(block.take(order[split_index:], axis=1), size)


def _run_lloyd_iterations(
    tiles_df: DataFrame, runs: list[np.ndarray], tolerance: float
) -> Iterator[Clustering]:
    """Update each run's centres to their cluster means until no shift exceeds ``tolerance``."""
    for _ in range(_MAX_ITERATIONS):
        if not runs:
            return
        unconverged = []
        for centres, moments in zip(
            runs, _compute_moments(tiles_df, runs), strict=True
        ):
            sizes, squares = moments[:, 0], moments[:, 3]
            if not sizes.all():
                continue
            shifts = moments[:, 1:3] / sizes[:, None]
            means = centres + shifts
            sq_shifts = (shifts**2).sum(axis=1)
            if sq_shifts.max() > tolerance**2:
                unconverged.append(means)
            else:
                variances = np.maximum(squares / sizes - sq_shifts, 0)
                yield Clustering(
                    centres.tolist(), float(squares.sum()), sizes, means, variances
                )
        runs = unconverged


def _compute_moments(tiles_df: DataFrame, runs: list[np.ndarray]) -> list[np.ndarray]:
    """Compute the point count, offset sums and sum of squared distances per run and centre."""
    end_offsets = np.cumsum([len(centres) for centres in runs])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(_MOMENTS), end_offsets[-1]))
        for batch in batches:
            totals += np.hstack(list(_compute_tile_moments(batch, runs)))
        yield pa.record_batch(
            [np.arange(end_offsets[-1]), *totals], ["centre", *_MOMENTS]
        )

    schema = ", ".join(["centre bigint", *(f"{name} double" for name in _MOMENTS)])
    sums = (
        tiles_df.mapInArrow(sum_partition, schema)
        .groupBy("centre")
        .sum(*_MOMENTS)
        .collect()
    )
    return np.split(np.array(sorted(sums))[:, 1:], end_offsets[:-1])


def _compute_tile_moments(
    tiles: pa.RecordBatch, runs: list[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield each run's ``_MOMENTS`` by centre. Only boundary tiles are processed point by point."""
    means = np.stack([tiles[axis].to_numpy() for axis in "xy"])
    sizes, squares, radii = (
        tiles[name].to_numpy() for name in ("size", "squares", "radius")
    )
    packed = b"".join(tiles["points"].to_numpy(zero_copy_only=False))
    points = np.frombuffer(packed).reshape(-1, 2, _TILE_POINTS)
    for centres in runs:
        distances = np.sqrt(_squared_distances(means, centres))
        # The margin prevents floating-point error from hiding a tie.
        candidate_mask = distances <= (distances.min(axis=0) + 2 * radii) * (1 + 1e-9)
        is_interior = candidate_mask.sum(axis=0) == 1
        labels = candidate_mask.argmax(axis=0)[is_interior]
        totals = _aggregate_moments(
            centres,
            labels,
            means[:, is_interior],
            sizes[is_interior],
            squares[is_interior],
        )
        boundary_tiles, valid_mask = (
            points[~is_interior],
            np.arange(_TILE_POINTS) < sizes[~is_interior, None],
        )
        labels = _assign_nearest_centres(
            boundary_tiles, centres, candidate_mask[:, ~is_interior]
        )[valid_mask]
        boundary_points = np.stack(
            [boundary_tiles[:, axis][valid_mask] for axis in range(2)]
        )
        yield totals + _aggregate_moments(
            centres,
            labels,
            boundary_points,
            np.ones(len(labels)),
            np.zeros(len(labels)),
        )


def _assign_nearest_centres(
    tiles: np.ndarray, centres: np.ndarray, candidate_mask: np.ndarray
) -> np.ndarray:
    """Assign each point to the nearest of its tile's candidates. Ties use the lowest index."""
    min_sq_distances = np.full((len(tiles), _TILE_POINTS), np.inf)
    labels = np.zeros(min_sq_distances.shape, np.intp)
    for index in np.flatnonzero(candidate_mask.any(axis=1)):
        tile_ids, (x, y) = np.flatnonzero(candidate_mask[index]), centres[index]
        sq_distances = (tiles[tile_ids, 0] - x) ** 2 + (tiles[tile_ids, 1] - y) ** 2
        labels[tile_ids] = np.where(
            sq_distances < min_sq_distances[tile_ids], index, labels[tile_ids]
        )
        min_sq_distances[tile_ids] = np.minimum(
            sq_distances, min_sq_distances[tile_ids]
        )
    return labels


def _aggregate_moments(
    centres: np.ndarray,
    labels: np.ndarray,
    means: np.ndarray,
    sizes: np.ndarray,
    squares: np.ndarray,
) -> np.ndarray:
    """Aggregate ``_MOMENTS`` by centre from each point group's mean, size and sum of squares."""
    dx, dy = means - centres.T.take(labels, axis=1)
    moments = sizes, sizes * dx, sizes * dy, squares + sizes * (dx**2 + dy**2)
    return np.stack([np.bincount(labels, moment, len(centres)) for moment in moments])


def _iter_point_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield a partition's points as ``(2, n)`` coordinate arrays of bounded size."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(np.stack([batch[axis].to_numpy() for axis in "xy"]))
        size += len(batch)
        if size >= 2 * ROWS_PER_TASK:
            yield np.hstack(buffer)
            buffer, size = [], 0
    if size:
        yield np.hstack(buffer)


def _squared_distances(block: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (block[0] - centres[:, :1]) ** 2 + (block[1] - centres[:, 1:]) ** 2


def _find_candidate_centres(
    block: np.ndarray, centres: np.ndarray, penalty: np.ndarray | float
) -> np.ndarray:
    """Return indices of centres that may minimise squared distance plus ``penalty`` for a point.

    A centre is pruned if another has a lower cost throughout the block's bounding box.
    """
    below = block.min(axis=1) - centres
    above = centres - block.max(axis=1)
    lower_bounds = (np.maximum(below, above).clip(0) ** 2).sum(axis=1) + penalty
    upper_bounds = (np.minimum(below, above) ** 2).sum(axis=1) + penalty
    return np.flatnonzero(lower_bounds <= upper_bounds.min())


def _group_by_centre(
    block: np.ndarray, centres: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(centre index, assigned points)`` for each centre that has points in the block."""
    candidates = _find_candidate_centres(block, centres, 0.0)
    if len(candidates) == 1:
        yield candidates[0], block
        return
    labels = _squared_distances(block, centres[candidates]).argmin(axis=0)
    for label in np.flatnonzero(np.bincount(labels)):
        yield candidates[label], block.compress(labels == label, axis=1)


def _compute_point_silhouettes(block: np.ndarray, clustering: Clustering) -> np.ndarray:
    """Compute per-point silhouette scores, skipping singleton clusters.

    A point's mean squared distance to a cluster equals its squared distance to the cluster mean
    plus the cluster variance.
    """
    scores, means = [np.zeros(0)], clustering.means
    for index, members in _group_by_centre(block, np.array(clustering.centres)):
        if (size := clustering.sizes[index]) > 1:
            penalty = np.where(
                np.arange(len(means)) == index, np.inf, clustering.variances
            )
            candidates = [index, *_find_candidate_centres(members, means, penalty)]
            mean_sq_distances = (
                _squared_distances(members, means[candidates])
                + clustering.variances[candidates, None]
            )
            intra_dist = mean_sq_distances[0] * size / (size - 1)
            inter_dist = mean_sq_distances[1:].min(axis=0)
            scores.append(
                (inter_dist - intra_dist) / np.maximum(inter_dist, intra_dist)
            )
    return np.concatenate(scores)
