"""Tests for token attribution against Hugging Face tokenizer offsets for the same vocabulary."""

import os
from collections import Counter
from pathlib import Path
from random import Random

import pytest
from tokenizers import Tokenizer

from doorstep.llm.token_counts import (
    BoundaryRule,
    Vocabulary,
    count_tokens_by_field,
    count_tokens_by_section,
    count_tokens_by_span,
)
from tests.llm.texts import documents, make_edge_case_rows
from tests.support import assert_same_rows, make_dataframe, collect_rows

DOCUMENTS_WITH_SPANS_SCHEMA = (
    "doc_id bigint, text string, spans array<struct<label: string, a: int, b: int>>"
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def offsets():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def share(rule: BoundaryRule, token: tuple[int, int], start: int, end: int) -> float:
    in_span = [start <= position < end for position in range(*token)]
    return {
        BoundaryRule.FIRST_CHARACTER: in_span[0],
        BoundaryRule.LAST_CHARACTER: in_span[-1],
        BoundaryRule.MAJORITY: in_span[(len(in_span) - 1) // 2],
        BoundaryRule.PROPORTIONAL: sum(in_span) / len(in_span),
    }[rule]


@pytest.mark.parametrize("rule", BoundaryRule)
def test_overlapping_span_counts_match_per_token_reference(
    spark, vocabulary, offsets, rule
):
    rng, rows, expected = Random(3), [], []
    parts = [
        " international",
        "ly",
        "é",
        "😀",
        "語",
        "\n\n",
        "  ",
        "\t",
        "it's",
        "2024",
        ".",
    ]
    for doc_id in range(60):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        spans = [
            (str(n), *sorted(rng.choices(range(len(text) + 1), k=2))) for n in range(5)
        ]
        rows.append((doc_id, text, spans))
        tokens = offsets(text)
        for label, *bounds in spans:
            count = sum(share(rule, token, *bounds) for token in tokens)
            n_boundary_tokens = sum(
                0 < share(BoundaryRule.PROPORTIONAL, token, *bounds) < 1
                for token in tokens
            )
            expected.append(
                (doc_id, label, *bounds, float(count), n_boundary_tokens, len(tokens))
            )
    docs = spark.createDataFrame(rows, DOCUMENTS_WITH_SPANS_SCHEMA).coalesce(1)
    assert_same_rows(count_tokens_by_span(docs, vocabulary, rule), expected)


def test_section_counts_sum_to_document_totals_for_edge_cases(
    spark, vocabulary, offsets
):
    rows = [(1, "Title\n\nOne. \n Two.\n"), *make_edge_case_rows()]
    actual = collect_rows(count_tokens_by_section(documents(spark, rows), vocabulary))
    totals, expected = Counter(), Counter()
    for doc_id, _, _, _, count, *_ in actual:
        totals[doc_id] += count
    for doc_id, text, *_ in rows:
        expected[doc_id] += len(offsets(text))
    assert dict(totals) == dict(expected)
    assert [row[1:4] for row in actual if row[0] == 1] == [
        ("0", 0, 7),
        ("1", 7, 13),
        ("2", 13, 19),
    ]
    assert (9000, None, 0, 0, 0.0, 0, 0) in actual
    assert count_tokens_by_section(documents(spark, []), vocabulary).isEmpty()


def test_token_spanning_two_fields_is_attributed_by_majority_overlap(spark, vocabulary):
    rows = [(1, "inter", "national"), (2, "internation", "al"), (3, None, "a")]
    docs = make_dataframe(spark, rows, "doc_id bigint, head string, text string")
    actual = count_tokens_by_field(
        docs, vocabulary, ["head", "text"], separator=""
    ).where("n_tokens > 0")
    assert_same_rows(
        actual.select("doc_id", "section"), [(1, "text"), (2, "head"), (3, "text")]
    )


def test_invalid_spans_are_clipped(spark, vocabulary):
    spans = [("open", None, None), ("beyond", -4, 99), ("backward", 2, 1), None]
    docs = spark.createDataFrame(
        [(1, "a b", spans), (2, "a b", None)], DOCUMENTS_WITH_SPANS_SCHEMA
    )
    expected = [
        ("open", 0, 3, 2),
        ("beyond", 0, 3, 2),
        ("backward", 2, 2, 0),
        (None, 0, 3, 2),
    ]
    assert [
        row[1:5]
        for row in collect_rows(count_tokens_by_span(docs.coalesce(1), vocabulary))
    ] == expected


def test_encodes_very_long_whitespace_run(vocabulary):
    assert vocabulary.token_sizer()(" " * 1_200_000 + "x").sum() == 1_200_001
