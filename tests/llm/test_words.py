"""Tests for word hashing and connected components against pure-Python reference implementations."""

import re
import subprocess
import sys
from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from doorstep.llm import corpus, words
from doorstep.llm.components import connected_components
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    plain_words,
    find_connected_components,
)
from tests.support import (
    assert_same_rows,
    configured,
    make_dataframe,
    get_physical_plan,
)

TEXTS = st.lists(st.none() | st.text("aAbZ1é É\0.!\n\t 😀", max_size=60), min_size=1)


@settings(deadline=None, database=None)
@given(TEXTS, st.sampled_from(["", "sameprefix_sameprefix"]))
def test_hashes_are_equal_iff_tokens_are_equal(texts, prefix):
    texts = [text and text.replace("b", prefix + "b") for text in texts]
    patterns = {
        words.NON_WHITESPACE_CLASSES: rb"\S+",
        words.ALPHANUMERIC_CLASSES: rb"[a-z0-9\x80-\xff]+",
        words.WORD_PUNCT_CLASSES: rb"[a-z0-9\x80-\xff]+|[^\sa-z0-9\x80-\xff]+",
    }
    for classes, pattern in patterns.items():
        hashes = words.tokenize_and_hash(pa.array(["skipped", *texts])[1:], classes)
        tokens = [re.findall(pattern, (text or "").encode().lower()) for text in texts]
        pairs = {
            pair
            for n, doc_tokens in enumerate(tokens)
            for pair in zip(doc_tokens, hashes[n], strict=True)
        }
        assert (
            len(pairs)
            == len({token for token, _ in pairs})
            == len({token_hash for _, token_hash in pairs})
        )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_shingle_set_sizes_match_reference(texts):
    sets = words.shingle_sets(pa.array(texts, pa.string()), 3)
    for size, tokens in zip(sets.sizes, map(plain_words, texts), strict=True):
        starts = range(max(len(tokens) - 2, 1) if tokens else 0)
        assert size == len({tuple(tokens[start : start + 3]) for start in starts})


def test_chunks_contain_every_row_exactly_once():
    texts = [
        "a" * size for size in (0, words.CHUNK_BYTES * 3, 5, words.CHUNK_BYTES, 0)
    ] + [None]
    batch = pa.record_batch({"text": texts})
    chunks = list(words.iter_chunks([batch[:0], batch]))
    assert (
        len(chunks) > 2
        and [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    )


def test_components_converge_across_tasks_for_chain_star_and_random_graphs(spark):
    rng = Random(1)
    chain = rng.sample(range(-40, 40), 80)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(100, 200)),
    ]
    edges += [rng.choices(range(300, 400), k=2) for _ in range(60)] + [(7, 7)]
    actual = connected_components(
        make_dataframe(spark, edges, "a bigint, b bigint"), links_per_task=80
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(actual, [pair for pair in expected.items() if pair[0] != pair[1]])


def test_filters_correctly_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    docs = documents(spark, make_edge_case_rows())
    predicate = "doc_id IS NULL OR text <=> 'another text under the same id'"
    doc_keys = docs.where(predicate).select(corpus.document_key(docs))
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 100)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in get_physical_plan(
            corpus.semi_join_docs(docs, doc_keys)
        )
        assert_same_rows(
            corpus.anti_join_docs(docs, doc_keys), docs.where(f"NOT ({predicate})")
        )


def test_pickled_task_code_runs_without_package_installed():
    script = (
        "import pickle, sys, pyarrow; sys.modules['doorstep'] = None;"
        "pickle.load(sys.stdin.buffer)(pyarrow.array(['a b']), 5)"
    )
    pickled_function = cloudpickle.dumps(words.shingle_sets)
    subprocess.run([sys.executable, "-c", script], input=pickled_function, check=True)
