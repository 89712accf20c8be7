"""Test cover trees and the embedding similarity join against brute-force pairwise comparison."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from doorstep.llm import queries
from doorstep.llm.cover_tree import CoverTree, find_linked_groups
from doorstep.llm.definitions import EMBEDDING_NEAR_DUPLICATES
from doorstep.llm.embedding_dedup import EmbeddingJoin
from tests.llm.texts import run_duckdb_query, find_connected_components
from tests.support import assert_same_rows

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def make_embedding_table(rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=True)) for row in rows], SCHEMA
    )


def generate_unit_vectors(seed: int, dimensions: int) -> np.ndarray:
    """Generate scattered, loosely clustered, chained and (one third) near-duplicate vectors."""
    rng = np.random.default_rng(seed)
    noise = rng.normal(size=(4, 60, dimensions))
    random_walk = np.cumsum(noise[2] * 0.25, axis=0) + noise[0, 0]
    near_duplicates = np.repeat(noise[0, 1] + noise[3, :45] * 0.01, 2, axis=0)
    points = rng.permutation(
        np.vstack(
            [noise[0], noise[0, 2] + noise[1] * 0.27, random_walk, near_duplicates]
        )
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize("dimensions", [2, 5, 64])
def test_cover_tree_satisfies_nesting_covering_and_separation_invariants(dimensions):
    tree, _ = CoverTree.build(generate_unit_vectors(1, dimensions), finest=0.05)
    for level, (parent_bounds, bounds) in enumerate(pairwise(tree.bounds[:-1]), 1):
        radius = 2.0 ** (1 - level)
        assert (
            set(parent_bounds) <= set(bounds)
            and tree.radii[level].max() <= radius + 1e-9
        )
        centres = tree.points[bounds[:-1]]
        parents = np.searchsorted(parent_bounds, bounds[:-1], "right")
        distances = np.linalg.norm(centres[:, None] - centres, axis=2)
        assert (
            distances[np.triu(parents[:, None] == parents, 1)] > radius - 1e-9
        ).all()


@pytest.mark.parametrize("dimensions", [2, 5, 64])
@pytest.mark.parametrize("min_cosine", [-0.5, 0.5, 0.93, 0.9999])
def test_traversal_yields_each_similar_pair_exactly_once(dimensions, min_cosine):
    halves = np.split(generate_unit_vectors(2, dimensions), 2)
    left, right = (CoverTree.build(half, finest=0.1)[0] for half in halves)
    pair_counts = np.zeros((len(left.points), len(right.points)), int)
    for left_indices, right_indices in find_linked_groups(left, right, min_cosine):
        pair_counts[np.ix_(left_indices, right_indices)] += 1
    assert (pair_counts == (left.points @ right.points.T >= min_cosine)).all()


def test_join_across_blocks_and_levels_matches_brute_force(spark):
    points = generate_unit_vectors(3, 6)
    labels = (np.arange(len(points)) % 7 == 0).astype(int)
    rows = [(n, point * (n + 1), labels[n]) for n, point in enumerate(points)]
    join = EmbeddingJoin(
        spark.createDataFrame(make_embedding_table(rows)), block_size=9, fan_out=3
    )
    similarities = points @ points.T
    edges = np.argwhere(
        np.triu((similarities >= 0.93) & (labels[:, None] == labels), 1)
    ).tolist()
    assert_same_rows(
        join.pairs(), [(a, b, float(similarities[a, b])) for a, b in edges]
    )
    degrees = Counter(vertex for edge in edges for vertex in edge)
    components = find_connected_components(range(len(points)), edges)
    assert_same_rows(
        join.groups(),
        [
            (n, degrees[n], component_id, n == component_id)
            for n, component_id in components.items()
        ],
    )


def test_join_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)] + [
        (7, [1.0, 1.0], None)
    ] * 2
    rows += [
        (None, [1.0, 1.0], 1),
        (10, [1e200, 1e200], 1),
        *[(11, [1e-200, 1e-200], 1)] * 2,
    ]
    expected = [(n, 0, n, True) for n in [*range(8), 7, None]]
    expected += [(10, 2, 10, True), (11, 2, 10, False), (11, 2, 10, False)]
    vectors = spark.createDataFrame(make_embedding_table(rows)).selectExpr(
        "*", "1 AS node", "2 AS position"
    )
    assert_same_rows(EmbeddingJoin(vectors).groups(), expected)
    assert EmbeddingJoin(vectors.limit(0)).groups().isEmpty()


def test_embedding_near_duplicates_matches_sql_definition(spark, tmp_path):
    rows = [
        (3 * n, point, n % 2) for n, point in enumerate(generate_unit_vectors(4, 64))
    ]
    rows += [(1, None, 0), (2, [0.0] * 64, 0)]
    pq.write_table(make_embedding_table(rows), tmp_path / "embeddings.parquet")
    actual = queries.embedding_near_duplicates(spark, str(tmp_path))
    assert_same_rows(actual, run_duckdb_query(EMBEDDING_NEAR_DUPLICATES, tmp_path))
