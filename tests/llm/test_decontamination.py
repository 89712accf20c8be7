"""Test seed matching and alignment against brute-force alignment of every document-item pair."""

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm.alignment import find_best_alignment
from doorstep.llm.decontamination import (
    MatchSettings,
    decontaminate,
    find_contamination,
    flag_contamination,
)
from tests.llm.texts import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_words,
)
from tests.support import assert_same_rows, make_dataframe

BENCHMARK_SCHEMA = "item_id bigint, text string"
SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def reference_score(item, passage) -> int:
    prev_row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        row = [0]
        for index, passage_word in enumerate(passage):
            diagonal_score = prev_row[index] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal_score, prev_row[index + 1] - 1, row[-1] - 1))
        prev_row, best_score = row, max(best_score, *row)
    return best_score


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_best_alignment_and_its_span_match_reference_score(item, passage):
    score, start, end = find_best_alignment(np.array(item), np.array(passage))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:end])
    )


@pytest.mark.parametrize("filter_bytes", [8, MatchSettings.max_filter_bytes])
def test_near_duplicate_detection_matches_brute_force_alignment(spark, filter_bytes):
    rng = Random(10)
    items = [
        ["which", "of", "the", "following", *generate_words(rng, n)]
        for n in range(12, 42, 5)
    ]
    texts = []
    for n in range(90):
        edited_item = replace_random_words(rng, items[n % len(items)], n % 13)
        del edited_item[rng.randrange(len(edited_item))]
        edited_item.insert(rng.randrange(len(edited_item)), "indeed")
        texts.append(
            " ".join(
                [
                    *generate_words(rng, n),
                    *edited_item,
                    *items[0][:4],
                    *generate_words(rng, 9),
                ]
            )
        )
    scores = {
        (doc_id, item_id): reference_score(item, re.findall(r"\w+", text))
        / (2 * len(item))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    expected = [(*pair, score) for pair, score in scores.items() if score >= 0.5]
    benchmark = make_dataframe(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    match_settings = MatchSettings(max_filter_bytes=filter_bytes)
    actual = find_contamination(
        documents(spark, enumerate(texts)), benchmark, match_settings
    )
    assert 30 < len(expected) < 80
    expected += [
        (doc_id, item_id, score)
        for (doc_id, item_id), score in scores.items()
        if 13 / len(items[item_id]) <= score < 0.5
    ]
    assert_same_rows(actual.select("doc.doc_id", "item_id", "score"), expected)


def test_flags_13_gram_overlap_regardless_of_item_length(spark):
    rng = Random(14)
    item = [f"w{n}" for n in range(400)]
    rows = [
        (n, " ".join([*generate_words(rng, 7), *item[100 : 100 + n]]))
        for n in (12, 13, 25, 150)
    ]
    docs = documents(spark, rows)
    benchmark = make_dataframe(spark, [(1, " ".join(item))], BENCHMARK_SCHEMA)
    expected = [(n, True, 1, 1, n / 400, 7, n + 6) for n in (13, 25, 150)]
    clean_row = (12, False, 0, None, 0.0, None, None)
    assert_same_rows(flag_contamination(docs, benchmark), [clean_row, *expected])


def test_finds_near_duplicates_without_shared_trigrams(spark):
    item = [f"w{n}" for n in range(20)]
    # Synthetic edits: substitute or delete every third word, or insert filler words.
    edited_items = [
        ["x" if n % 3 == 2 else word for n, word in enumerate(item)],
        [word for n, word in enumerate(item) if n % 3 != 2],
        " x ".join(item).split(),
        " ".join(word + " x x" * (n % 2) for n, word in enumerate(item)).split(),
    ]
    expected = [
        (doc_id, reference_score(item, edited_item) / 40)
        for doc_id, edited_item in enumerate(edited_items)
    ]
    assert all(score >= 0.5 for _, score in expected)
    docs = documents(spark, enumerate(map(" ".join, edited_items)))
    actual = find_contamination(
        docs, make_dataframe(spark, [(1, " ".join(item))], BENCHMARK_SCHEMA)
    )
    assert_same_rows(actual.select("doc.doc_id", "score"), expected)


def test_flags_widespread_contamination_with_edge_case_docs_and_items(spark):
    rng = Random(11)
    leaked_text = "Ünder which bridge did the old ferry stop at noon"
    long_doc_excerpt = make_edge_case_rows()[4][1][-100_400:-100_200]
    items = [
        (7, leaked_text),
        (7, leaked_text),
        (3, leaked_text),
        (None, long_doc_excerpt),
        (1, None),
        (2, ""),
        (4, "row stands"),
    ]
    benchmark = make_dataframe(spark, items, BENCHMARK_SCHEMA).selectExpr(
        "*", "1 AS item", "2 AS words"
    )
    reformatted = leaked_text.lower().replace(" the ", ",\nTHE ")
    rows = [
        (n, " ".join([*generate_words(rng, n), reformatted, *generate_words(rng, 5)]))
        for n in range(200)
    ]
    flagged = flag_contamination(
        documents(spark, rows + make_edge_case_rows()), benchmark
    ).collect()
    leaked_rows = [row for row in flagged if row.doc_id in range(200)]
    assert_same_rows(leaked_rows, [(n, True, 2, 3, 1.0, n, n + 9) for n in range(200)])
    edge_case_flags = [
        (row.doc_id, row.contaminated) for row in flagged if row not in leaked_rows
    ]
    assert_same_rows(
        edge_case_flags,
        [(doc_id, doc_id == 9004) for doc_id, *_ in make_edge_case_rows()],
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a b c d")]), ([(1, "a b c d")], [])]
)
def test_decontaminate_is_noop_when_either_input_is_empty(spark, rows, items):
    docs = documents(spark, rows)
    assert_same_rows(
        decontaminate(docs, make_dataframe(spark, items, BENCHMARK_SCHEMA)), docs
    )
