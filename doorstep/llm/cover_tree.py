"""Cover trees over a block of unit vectors, and a dual-tree traversal to find similar pairs.

See Beygelzimer, Kakade and Langford (2006). Distances are Euclidean, which on the unit sphere is
``sqrt(2 - 2 cos)``.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from doorstep.llm.lists import concat_ranges

# Margin on distance bounds, well above rounding error. Borderline pairs are compared directly.
MARGIN = 1e-6
_NODE_BATCH_SIZE = 128


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True)
class CoverTree:
    """Nested levels of balls with halving radii (2, 1, 1/2, ...) and single points as leaves.

    Points are ordered so that each node is a contiguous range starting with its centre. That point
    is also the centre of the node's first child, and siblings are more than their radius apart.

    Attributes:
        bounds: Per level, the start offset of each node, followed by the number of points.
        radii: Per level, the actual distance from each node's centre to its farthest point.
    """

    points: np.ndarray
    bounds: list[np.ndarray]
    radii: list[np.ndarray]

    @classmethod
    def build(cls, points: np.ndarray, finest: float) -> tuple[Self, np.ndarray]:
        """Build a tree down to radius ``finest``; return it with the permutation of its points."""
        order = np.arange(len(points))
        bounds = [np.array([0, len(points)])]
        radius = 2.0
        while radius > max(finest, MARGIN):
            radius /= 2
            centres = np.arange(len(points))
            for start, end in pairwise(bounds[-1].tolist()):
                if end - start > 1:
                    centres[start:end] = start + _assign_centres(
                        points[order[start:end]], radius
                    )
            by_centre = np.argsort(centres, kind="stable")
            order = order[by_centre]
            bounds.append(
                np.flatnonzero(np.diff(centres[by_centre], prepend=-1, append=-1))
            )
        bounds.append(np.arange(len(points) + 1))
        points = points[order]
        return (
            cls(points, bounds, [_covering_radii(points, level) for level in bounds]),
            order,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        points, *levels = np.load(io.BytesIO(data)).values()
        return cls(points, levels[: len(levels) // 2], levels[len(levels) // 2 :])

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), self.points, *self.bounds, *self.radii)
        return buffer.getvalue()

    def below(self, level: int, nodes: np.ndarray, target_level: int) -> np.ndarray:
        """Return the descendants of ``nodes`` at ``target_level``. Level -1 gives point indices."""
        offsets = self.bounds[level]
        target_offsets = self.bounds[target_level]
        return concat_ranges(
            target_offsets.searchsorted(offsets[nodes]),
            target_offsets.searchsorted(offsets[nodes + 1]),
        )

    def balls(
        self, level: int, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's centre and covering radius, and whether it is a single point."""
        starts = self.bounds[level][nodes]
        ends = self.bounds[level][nodes + 1]
        return self.points[starts], self.radii[level][nodes], ends - starts == 1


def find_linked_groups(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse two trees of equal depth and yield fully linked sets of left and right points.

    Every left-right pair with cosine similarity of at least ``min_cosine`` appears in exactly one
    result. A node pair is pruned if its lower distance bound is above the threshold, and accepted
    in full if its upper bound is below it. Only the remaining pairs are expanded.
    """
    max_distance = cosine_to_distance(min_cosine)
    root = np.zeros(1, np.int64)
    stack = [(0, root, root)]
    while stack:
        level, left_nodes, right_nodes = stack.pop()
        if len(left_nodes) > _NODE_BATCH_SIZE:
            stack += [
                (level, half, right_nodes) for half in np.array_split(left_nodes, 2)
            ]
            continue
        left_centres, left_radii, left_is_point = left.balls(level, left_nodes)
        right_centres, right_radii, right_is_point = right.balls(level, right_nodes)
        cosines = left_centres @ right_centres.T
        excess = cosine_to_distance(cosines) - max_distance
        uncertainty = left_radii[:, None] + right_radii + MARGIN
        resolved = (left_is_point[:, None] & right_is_point) | (
            np.abs(excess) > uncertainty
        )
        linked = resolved & (cosines >= min_cosine)
        for row in np.flatnonzero(linked.any(axis=1)):
            yield left.below(level, left_nodes[[row]], -1), right.below(
                level, right_nodes[linked[row]], -1
            )
        for row in np.flatnonzero(~resolved.all(axis=1)):
            left_children = left.below(level, left_nodes[[row]], level + 1)
            right_children = right.below(level, right_nodes[~resolved[row]], level + 1)
            stack.append((level + 1, left_children, right_children))


def _assign_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Greedily assign each point to a centre within ``radius``. Uncovered points become centres."""
    centres = np.full(len(points), -1)
    for index in range(len(points)):
        if centres[index] < 0:
            remaining = centres[index:]
            remaining[
                (remaining < 0) & (points[index:] @ points[index] >= 1 - radius**2 / 2)
            ] = index
            centres[index] = index
    return centres


def _covering_radii(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    centres = points[np.repeat(bounds[:-1], np.diff(bounds))]
    return np.maximum.reduceat(np.linalg.norm(points - centres, axis=1), bounds[:-1])
