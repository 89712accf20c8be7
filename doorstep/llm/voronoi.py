"""Voronoi partitioning for a task-local Jaccard join: distances, pivots, regions and windows.

Jaccard distance (1 - similarity) is a metric. See Jacox and Samet (2008) for the
recursive join, and Sarma, He and Chaudhuri (2014) for regions with one-sided windows.
"""

from collections.abc import Iterator

import numpy as np

from doorstep.llm.lists import RaggedArray

PIVOT_CANDIDATES = 16
# Groups of at most this many sets are compared by brute force.
LEAF_SIZE = 24

_MAX_MATRIX_CELLS = 1 << 22
# Tolerance added to window bounds to allow for floating-point error.
_EPSILON = 1e-9


def intersection_and_union_sizes(
    sets: RaggedArray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return intersection and union sizes of every set with each set indexed by ``targets``."""
    _, element_ids, frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    set_ids, sizes = sets.owners(), sets.sizes
    is_relevant = np.zeros(len(frequencies), bool)
    is_relevant[element_ids[np.isin(set_ids, targets)]] = True
    is_relevant &= frequencies > 1
    value_mask = is_relevant[element_ids]
    rows = set_ids[value_mask]
    columns = np.cumsum(is_relevant)[element_ids[value_mask]] - 1

    intersections = np.zeros((len(sets), len(targets)), np.int64)
    num_columns = is_relevant.sum()
    block_width = max(_MAX_MATRIX_CELLS // len(sets), 1)
    for start in range(0, num_columns, block_width):
        in_block = (columns >= start) & (columns < start + block_width)
        incidence = np.zeros(
            (len(sets), min(block_width, num_columns - start)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - start] = 1
        intersections += (incidence @ incidence[targets].T).astype(np.int64)
    intersections[targets, np.arange(len(targets))] = sizes[targets]
    return intersections, sizes[:, None] + sizes[targets] - intersections


def select_pivots(distances: np.ndarray, radius: float) -> list[int]:
    """Greedily select central pivots more than ``2 * radius`` apart, given pairwise distances.

    The regions of closer pivots would lie entirely within each other's windows.
    """
    pivots = []
    for candidate in np.argsort(distances.sum(axis=1), kind="stable").tolist():
        if (distances[candidate, pivots] > 2 * radius).all():
            pivots.append(candidate)
    return pivots


def assign_voronoi_regions(
    distances: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's home region and a boolean matrix of all regions it is assigned to.

    A set's home region is that of its nearest pivot, or a final outlier region if every pivot is
    beyond ``cutoff``. A matching pair is found in the lower-indexed of its two home regions, so a
    set is also replicated to each earlier region that could contain a match. That match would be
    no farther from its own pivot than ``cutoff``, nor than it is from this set's pivot. The window
    bound follows from the triangle inequality.

    Args:
        distances: The distance from each set to each pivot.
        radius: The maximum distance between the sets of a matching pair.
    """
    cutoff = (1 - radius) / 2
    distances = np.column_stack([distances, np.full(len(distances), cutoff)])
    home_regions = distances.argmin(axis=1)
    regions = np.arange(distances.shape[1])
    window = np.minimum(distances.min(axis=1) + radius, cutoff) + radius + _EPSILON
    is_replica = (distances <= window[:, None]) & (regions < home_regions[:, None])
    return home_regions, is_replica | (regions == home_regions[:, None])


def find_similar_pairs(
    sets: RaggedArray, pair_mask: np.ndarray, threshold_percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the indexes and similarities of candidate pairs that meet the threshold, once each.

    The sets are recursively partitioned into Voronoi regions as long as that saves comparisons.

    Args:
        sets: The sets in random order; the first ones are used as pivot candidates.
        pair_mask: A square boolean matrix marking the candidate pairs.
    """
    if not pair_mask.any():
        return
    if len(sets) > LEAF_SIZE:
        radius = 1 - threshold_percent / 100
        distances = 1 - np.divide(
            *intersection_and_union_sizes(sets, np.arange(PIVOT_CANDIDATES))
        )
        pivots = select_pivots(distances[:PIVOT_CANDIDATES], radius)
        home_regions, membership = assign_voronoi_regions(distances[:, pivots], radius)
        if np.square(membership.sum(axis=0)).sum() < 0.8 * len(sets) ** 2:
            for region, rows in enumerate(map(np.flatnonzero, membership.T)):
                is_home = home_regions[rows] == region
                region_mask = pair_mask[np.ix_(rows, rows)] & (
                    is_home[:, None] | is_home
                )
                for left, right, similarity in find_similar_pairs(
                    sets.take(rows), region_mask, threshold_percent
                ):
                    yield rows[left], rows[right], similarity
            return
    intersections, unions = intersection_and_union_sizes(sets, np.arange(len(sets)))
    left, right = np.nonzero(
        pair_mask & (100 * intersections >= threshold_percent * unions)
    )
    yield left, right, intersections[left, right] / unions[left, right]
