"""Exact near-duplicate detection for embeddings, using a dual-tree traversal of cover trees.

Each label's vectors are sorted so that similar ones tend to be adjacent, then split into blocks.
Each block's cover tree is built in one task. The levels of covering balls above the blocks are
DataFrames: the traversal descends them with joins and sends tasks the block pairs that the distance
bounds can't resolve. A task therefore holds two blocks, regardless of the label's size.

If vectors are uniformly distributed in many dimensions, no block pair can be pruned and the cost is
quadratic in the label's size. A cluster of duplicates, in contrast, is linked in bulk per ball.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from doorstep.functions.sql import literal, aliased_columns
from doorstep.llm.components import connected_components, label_local_components
from doorstep.llm.cover_tree import (
    MARGIN,
    CoverTree,
    cosine_to_distance,
    find_linked_groups,
)
from doorstep.llm.lists import RaggedArray
from doorstep.operators.frames import union_all
from doorstep.operators.joins import lookup_join
from doorstep.operators.sequences import number_rows
from doorstep.sources.scratch import materialize

_IS_VALID_VECTOR = """nvl(
    vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> abs(x) < double('infinity')), false)"""
_ORTHANT = (
    "aggregate(slice(embedding, 1, 62), 0L, (bits, x) -> 2 * bits + IF(x > 0, 1, 0))"
)
_BALL_COLUMNS = ("space", "blocks", "node", "centre", "radius", "size", "first_id")
_TREE_SCHEMA = (
    "space string, blocks bigint, node bigint, centre array<double>, radius double, size bigint, "
    "first_id bigint, ids array<bigint>, tree binary"
)
_LINKS_SCHEMA = "space string, node bigint, slot bigint, vec_id bigint, n_links bigint, linked_to bigint"


class EmbeddingJoin:
    """Similarity self-join linking same-label vectors with a cosine of at least ``min_cosine``.

    Cosine similarity is computed in double precision. A row has no links if its id, label or vector
    is null, or if the vector is empty, all zeros or has a null or non-finite element. Vectors of
    different dimensions aren't compared. Rows that share an id count as separate vectors but belong
    to the same connected component. Other columns are ignored, and empty input gives empty results.

    Args:
        embeddings: DataFrame with ``vec_id``, ``embedding`` and ``label`` columns.
        block_size: Number of vectors per cover tree. Does not affect results.
        fan_out: Number of children per ball above the block level. Does not affect results.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        min_cosine: float = 0.93,
        block_size: int = 2048,
        fan_out: int = 16,
    ):
        self._vectors = embeddings.selectExpr(
            "bigint(vec_id) AS vec_id", "embedding", "label"
        )
        self._min_cosine = min_cosine
        self._fan_out = fan_out
        self._reach = float(cosine_to_distance(min_cosine))
        trees = _build_cover_trees(
            self._vectors.where(_IS_VALID_VECTOR), block_size, finest=self._reach / 4
        )
        self._trees = materialize(trees, "cover-trees")

    def pairs(self) -> DataFrame:
        """Return each linked pair once, as ``vec_a``, ``vec_b`` (>= ``vec_a``) and ``cosine``."""
        min_cosine = self._min_cosine
        block_pairs = self._descend(open_where="true")[0]
        return self._with_trees(block_pairs).mapInArrow(
            lambda batches: chain.from_iterable(
                _find_similar_pairs(row, min_cosine) for row in _rows(batches)
            ),
            "vec_a bigint, vec_b bigint, cosine double",
        )

    def groups(self) -> DataFrame:
        """Return one row per input row. Links are counted in bulk, without enumerating pairs.

        Returns:
            ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the row's connected
            component) and ``kept``, which is true if the two ids are equal.
        """
        min_cosine = self._min_cosine
        levels = self._descend(open_where="NOT whole")
        vector_links = self._with_trees(levels[0].where("NOT whole")).mapInArrow(
            lambda batches: (_count_links(row, min_cosine) for row in _rows(batches)),
            _LINKS_SCHEMA,
        )
        vector_links = materialize(vector_links, "vector-links")
        fully_linked_pairs = union_all(levels).where("whole")
        members = self._trees.selectExpr(
            "space", "node", "posexplode(ids) AS (slot, vec_id)"
        )
        links = vector_links.unionByName(
            lookup_join(members, _get_block_links(fully_linked_pairs), "space", "node")
        )
        edges = links.where("vec_id != linked_to").select("vec_id", "linked_to")
        components = connected_components(
            edges.union(fully_linked_pairs.select("first_id_a", "first_id_b"))
        )

        counts = links.groupBy("space", "node", "slot", "vec_id").agg(
            *aliased_columns(n="sum(n_links)")
        )
        invalid_vectors = self._vectors.where(f"NOT {_IS_VALID_VECTOR}").select(
            "vec_id"
        )
        all_vectors = union_all([counts.select("vec_id", "n"), invalid_vectors])
        return lookup_join(all_vectors, components, node="vec_id").selectExpr(
            "vec_id",
            "nvl(n, 0) AS n_links",
            "nvl(component, vec_id) AS component_id",
            "component IS NULL AS kept",
        )

    def _descend(self, open_where: str) -> list[DataFrame]:
        """Return the visited ball pairs that were not pruned, for each level from the blocks up.

        A pair is ``whole`` if all its vectors are linked. ``width`` is the block count per ball.
        """
        levels = [self._trees.select(*_BALL_COLUMNS)]
        max_blocks = levels[0].selectExpr("nvl(max(blocks), 0)").first()[0]
        while self._fan_out ** len(levels) < max_blocks:
            levels.append(
                materialize(_build_covering_balls(levels[-1], self._fan_out), "balls")
            )

        pairs = (
            levels[0]
            .where("node = 0")
            .selectExpr("space", "blocks", "0L AS a", "0L AS b")
        )
        pairs_by_level = []
        for height, balls in reversed(list(enumerate(levels))):
            width = self._fan_out**height
            children = _expand_child_pairs(pairs, self._fan_out, width)
            pair_bounds = _join_node_columns(
                children, balls, "centre", "radius", "size", "first_id"
            ).selectExpr(
                "* EXCEPT (centre_a, centre_b)",
                f"{width}L AS width",
                f"{_euclidean_distance('centre_a', 'centre_b')} - {literal(self._reach)} AS excess",
                f"radius_a + radius_b + {literal(MARGIN)} AS doubt",
            )
            candidates = pair_bounds.where("excess <= doubt").selectExpr(
                "*", "excess < -doubt AS whole"
            )
            pairs_by_level.insert(0, materialize(candidates, "ball-pairs"))
            pairs = pairs_by_level[0].where(open_where)
        return pairs_by_level

    def _with_trees(self, block_pairs: DataFrame) -> DataFrame:
        # Force a sort-merge join: broadcasting the pairs would put all of a tree's pairs in one task.
        trees = self._trees.hint("merge")
        return _join_node_columns(
            block_pairs.select("space", "a", "b"), trees, "ids", "tree"
        )


def _build_cover_trees(vectors: DataFrame, block_size: int, finest: float) -> DataFrame:
    """Build one cover tree row per block. A ``space`` groups vectors by label and dimension."""

    def build_block_tree(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        points = (
            RaggedArray.from_arrow(block["embedding"])
            .values.astype(float)
            .reshape(len(block), -1)
        )
        # Scaling by a power of two is exact, and keeps the squares from overflowing.
        points = np.ldexp(
            points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1]
        )
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        tree, order = CoverTree.build(points, finest)
        ids = block["vec_id"].to_numpy()[order]
        centre = points.mean(axis=0)
        row = {name: block[name][0].as_py() for name in ("space", "blocks", "node")} | {
            "centre": centre,
            "radius": np.linalg.norm(points - centre, axis=1).max(),
            "size": len(ids),
            "first_id": ids.min(),
            "ids": ids,
            "tree": tree.to_bytes(),
        }
        return pa.Table.from_pylist([row])

    keyed_vectors = vectors.selectExpr(
        "concat(size(embedding), ':', label) AS space",
        f"{_ORTHANT} AS orthant",
        "xxhash64(embedding) AS copy",
        "vec_id",
        "embedding",
    )
    blocks = number_rows(
        keyed_vectors, ["space"], ["orthant", "copy", "vec_id"]
    ).selectExpr(
        "space",
        f"(group_size - 1) DIV {block_size} + 1 AS blocks",
        f"(position - 1) DIV {block_size} AS node",
        "position",
        "vec_id",
        "embedding",
    )
    return blocks.groupBy("space", "node").applyInArrow(build_block_tree, _TREE_SCHEMA)


def _build_covering_balls(balls: DataFrame, fan_out: int) -> DataFrame:
    """Build a parent ball for every ``fan_out`` consecutive balls, centred on its first child."""
    sibling_window = f"OVER (PARTITION BY space, node DIV {fan_out} ORDER BY node)"
    children = balls.selectExpr(
        "* EXCEPT (node)",
        f"node DIV {fan_out} AS parent",
        f"first(centre) {sibling_window} AS middle",
    )
    aggregations = aliased_columns(
        centre="any_value(middle)",
        radius=f"max(radius + {_euclidean_distance('centre', 'middle')})",
        size="sum(size)",
        first_id="min(first_id)",
    )
    return (
        children.groupBy("space", "blocks", "parent")
        .agg(*aggregations)
        .toDF(*_BALL_COLUMNS)
    )


def _expand_child_pairs(pairs: DataFrame, fan_out: int, child_width: int) -> DataFrame:
    for side in "ab":
        last_child = (
            f"least(({side} + 1) * {fan_out} - 1, (blocks - 1) DIV {child_width})"
        )
        children = f"explode(sequence({side} * {fan_out}, {last_child})) AS {side}"
        pairs = pairs.selectExpr(
            "space", "blocks", "b" if side == "a" else "a", children
        )
    return pairs.where("a <= b")


def _join_node_columns(pairs: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
    """Join the given columns of nodes ``a`` and ``b``, suffixed with ``_a`` and ``_b``."""
    for side in "ab":
        renamed = nodes.selectExpr(
            "space", "node", *(f"{c} AS {c}_{side}" for c in columns)
        )
        pairs = lookup_join(pairs, renamed, "space", how="inner", node=side)
    return pairs


def _euclidean_distance(left: str, right: str) -> str:
    squared_diffs = f"zip_with({left}, {right}, (x, y) -> (x - y) * (x - y))"
    return f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"


def _get_block_links(fully_linked_pairs: DataFrame) -> DataFrame:
    """Return the links that every vector in a block inherits from fully linked ball pairs."""
    sides = fully_linked_pairs.selectExpr(
        "space",
        "width",
        "blocks",
        "stack(2, a, first_id_a, size_b - IF(a = b, 1, 0), b, first_id_b, IF(a = b, 0, size_a)) "
        "AS (ball, linked_to, partners)",
    )
    balls = sides.groupBy("space", "width", "blocks", "ball", "linked_to").agg(
        *aliased_columns(n_links="sum(partners)")
    )
    blocks = (
        "explode(sequence(ball * width, least((ball + 1) * width, blocks) - 1)) AS node"
    )
    return balls.selectExpr("space", blocks, "n_links", "linked_to")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _find_similar_pairs(row: dict, min_cosine: float) -> Iterator[pa.RecordBatch]:
    left = CoverTree.from_bytes(row["tree_a"])
    right = CoverTree.from_bytes(row["tree_b"])
    left_ids = np.array(row["ids_a"])
    right_ids = np.array(row["ids_b"])
    for left_idx, right_idx in find_linked_groups(left, right, min_cosine):
        i, j = np.nonzero((left_idx[:, None] < right_idx) | (row["a"] != row["b"]))
        ids = np.sort([left_ids[left_idx[i]], right_ids[right_idx[j]]], axis=0)
        cosines = left.points[left_idx] @ right.points[right_idx].T
        yield pa.record_batch(
            {"vec_a": ids[0], "vec_b": ids[1], "cosine": cosines[i, j]}
        )


def _count_links(row: dict, min_cosine: float) -> pa.RecordBatch:
    """Return the link count and local component root for each linked vector in a block pair."""
    left = CoverTree.from_bytes(row["tree_a"])
    right = CoverTree.from_bytes(row["tree_b"])
    ids = np.array(row["ids_a"] + row["ids_b"])
    right_offset = 0 if row["a"] == row["b"] else len(left.points)
    counts = np.zeros(len(ids), np.int64)
    edges = [np.zeros((2, 0), np.int64)]
    for left_idx, right_idx in find_linked_groups(left, right, min_cosine):
        right_idx = right_idx + right_offset
        counts[left_idx] += len(right_idx)
        if right_offset:
            counts[right_idx] += len(left_idx)
        else:
            counts[np.intersect1d(left_idx, right_idx, assume_unique=True)] -= 1
        members = np.concatenate([left_idx, right_idx])
        edges.append(np.stack([members, np.full_like(members, left_idx[0])]))
    roots = label_local_components(len(ids), *np.concatenate(edges, axis=1))
    linked = np.flatnonzero(counts)
    is_right = linked >= len(left.points)
    return pa.record_batch(
        {
            "space": pa.repeat(row["space"], len(linked)),
            "node": np.where(is_right, row["b"], row["a"]),
            "slot": linked - is_right * right_offset,
            "vec_id": ids[linked],
            "n_links": counts[linked],
            "linked_to": ids[roots[linked]],
        }
    )
