"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from doorstep.llm import queries
from doorstep.llm.definitions import TEXT_NEAR_DUPLICATES
from doorstep.llm.jaccard_join import JaccardJoin
from doorstep.llm.lists import RaggedArray
from doorstep.llm.set_regions import TaskSize
from doorstep.llm.voronoi import find_similar_pairs
from tests.llm.texts import (
    run_duckdb_query,
    documents,
    replace_random_words,
    make_edge_case_rows,
    plain_words,
    generate_words,
    find_connected_components,
)
from tests.support import assert_same_rows, collect_rows


def generate_edge_case_texts() -> list[list[str]]:
    """Generate tight and loose clusters, chains, a shared quote and pairs near the 0.8 threshold."""
    rng = Random(5)
    tight, loose, chain, quote, boundary = (
        generate_words(rng, n) for n in (150, 120, 500, 70, 104)
    )
    texts = [[*tight, f"serial{n}"] for n in range(50)] + [tight] * 4
    texts += [replace_random_words(rng, tight, n % 4 + 1) for n in range(25)]
    texts += [replace_random_words(rng, loose, n % 5) for n in range(60)]
    texts += [chain[start : start + 200] for start in range(0, 300, 3)]
    texts += [quote + generate_words(rng, n) for n in range(40)]
    texts += [
        boundary,
        boundary[:84],
        boundary[21:],
        ["Two", "words"],
        ["two", "WORDS"],
        ["words", "two"],
    ]
    texts += [["ha"] * n for n in (4, 5, 50)] + [
        generate_words(rng, 40) for _ in range(30)
    ]
    return rng.sample(texts, len(texts))


ROWS = [
    (n, " ".join(text), "en", "a") for n, text in enumerate(generate_edge_case_texts())
] + make_edge_case_rows()


@pytest.fixture(scope="module")
def all_pairs():
    """Return the shingle sets, matching pair similarities and lowest row index in each row's group."""
    texts = [plain_words(text) for _, text, *_ in ROWS]
    shingle_sets = [
        {tuple(t[i : i + 5]) for i in range(max(len(t) - 4, 1)) if t} for t in texts
    ]
    valid_indices = [
        n for n, row in enumerate(ROWS) if shingle_sets[n] and row[0] is not None
    ]
    edges = {}
    for left, right in combinations(valid_indices, 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        union_size = (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        )
        if 100 * intersection_size >= 80 * union_size:
            edges[left, right] = intersection_size / union_size
    return shingle_sets, edges, find_connected_components(range(len(ROWS)), edges)


@pytest.fixture(scope="module")
def join(spark):
    """Build a join with tasks small enough to force recursive region splitting, then tiling."""
    return JaccardJoin(documents(spark, ROWS), task=TaskSize(sets=12, shingles=12_000))


def test_groups_and_link_counts_match_brute_force(join, all_pairs):
    shingle_sets, edges, components = all_pairs
    degrees = Counter(node for edge in edges for node in edge)
    expected = [
        (row[0], len(shingle_sets[n]), ROWS[components[n]][0], degrees[n])
        for n, row in enumerate(ROWS)
    ]
    assert 0.8 in edges.values()
    assert_same_rows(join.groups(), expected)


def test_each_similar_pair_of_distinct_sets_is_returned_once(join, all_pairs):
    shingle_sets, edges, _ = all_pairs
    first_indices = {shingle_sets.index(shingles) for shingles in shingle_sets}
    expected = [
        (*edge, similarity)
        for edge, similarity in edges.items()
        if set(edge) <= first_indices
    ]
    pairs = join.pairs().selectExpr(
        "least(doc_a, doc_b)", "greatest(doc_a, doc_b)", "similarity"
    )
    assert_same_rows(pairs, expected)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark, join, all_pairs):
    expected = documents(
        spark, [ROWS[first_index] for first_index in set(all_pairs[2].values())]
    )
    assert_same_rows(join.survivors(), expected)


@pytest.mark.parametrize("percent", [30, 60, 80, 100])
def test_in_task_recursion_finds_each_matching_candidate_pair_once(percent):
    rng = np.random.default_rng(percent)
    starts = rng.integers(0, 900, 400)
    sets = [
        np.flatnonzero(rng.random(60) < 0.97) + start
        for start in [*starts, *starts[:50]]
    ]
    membership = np.array(
        [np.bincount(members, minlength=1000) for members in sets], float
    )
    overlap = membership @ membership.T
    sizes = membership.sum(axis=1)
    candidates = np.triu(rng.random(overlap.shape) < 0.9, 1)
    match_counts = np.zeros(overlap.shape)
    ragged_sets = RaggedArray.of_sizes(np.concatenate(sets), sizes.astype(int))
    for left, right, _ in find_similar_pairs(ragged_sets, candidates, percent):
        match_counts[left, right] += 1
    assert (
        match_counts
        == candidates & (100 * overlap >= percent * (sizes[:, None] + sizes - overlap))
    ).all()


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(JaccardJoin(documents(spark, [])).survivors()) == []


def test_text_near_duplicates_matches_sql_definition(spark, sample_dir):
    actual = queries.text_near_duplicates(spark, sample_dir)
    assert_same_rows(actual, run_duckdb_query(TEXT_NEAR_DUPLICATES, sample_dir))
