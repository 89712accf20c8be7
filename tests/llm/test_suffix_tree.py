"""Tests for the suffix tree against a dictionary-based reference model and on held-out text."""

import math
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from doorstep.llm import queries, suffix_tree, varints
from doorstep.llm.definitions import UNIGRAM_SCORES
from doorstep.llm.lists import RaggedArray
from doorstep.llm.suffix_tree import TreeSettings, fit_suffix_tree
from tests.llm.texts import (
    run_duckdb_query,
    documents,
    make_edge_case_rows,
    plain_words,
    generate_words,
)
from tests.support import assert_same_rows, configured, collect_rows, sum_shuffle_metric

END = "the end"


class ReferenceSuffixTree:
    """Pure-Python reference implementation that processes one word at a time."""

    def __init__(self, texts, settings: TreeSettings):
        self.settings = settings
        self.after = defaultdict(Counter)
        self.probability = cache(self._probability)
        for text in texts:
            for history, word in self.steps(text):
                for start in range(len(history) + 1):
                    self.after[history[start:]][word] += 1
        self.root_total = self.after[()].total() + 0.5 * (len(self.after[()]) + 1)
        significant = [
            context for context in self.after if context and self._differs(context)
        ]
        self.states = {()} | {
            context[n:] for context in significant for n in range(len(context))
        }

    def steps(self, text):
        tokens = (END, *plain_words(text), END)
        depth = self.settings.max_depth
        return [
            (tokens[max(i - depth, 0) : i], tokens[i]) for i in range(1, len(tokens))
        ]

    def state(self, history):
        return next(
            history[n:] for n in range(len(history) + 1) if history[n:] in self.states
        )

    def _split(self, context):
        """Return frequent next-word counts, plus the total count and parent probability of the rest."""
        counts = self.after[context]
        frequent = {
            word: n for word, n in counts.items() if n >= self.settings.min_count
        }
        rare_prior = 1 - sum(self.probability(context[1:], word) for word in frequent)
        return frequent, counts.total() - sum(frequent.values()), rare_prior

    def _probability(self, context, word):
        if not context:
            return (self.after[()][word] + 0.5) / self.root_total
        frequent, rare_count, rare_prior = self._split(context)
        prior = self.probability(context[1:], word)
        weight = self.settings.smoothing
        count = frequent.get(word, rare_count * prior / rare_prior)
        return (count + weight * prior) / (self.after[context].total() + weight)

    def _differs(self, context):
        frequent, rare_count, rare_prior = self._split(context)
        cells = [
            (n, self.probability(context[1:], word)) for word, n in frequent.items()
        ]
        total = self.after[context].total()
        neg_log_alpha = -math.log(self.settings.significance)
        g_statistic = 2 * sum(
            n * math.log(n / total / p)
            for n, p in [*cells, (rare_count, rare_prior)]
            if n
        )
        return (
            g_statistic
            > len(frequent)
            + 2 * math.sqrt(len(frequent) * neg_log_alpha)
            + 2 * neg_log_alpha
        )


@pytest.mark.parametrize("filter_bytes", [8, 1 << 20])
def test_scores_match_reference_when_most_words_require_join_lookup(
    spark, filter_bytes
):
    rng = Random(8)
    phrases = ["a x y b", "c x y d", "New York", "ba ko"]
    texts = [
        " ".join(
            rng.choice([*phrases, *generate_words(rng, 4)])
            for _ in range(rng.randint(0, 20))
        )
        for _ in range(400)
    ]
    settings = TreeSettings(
        min_count=4, carried_words=10, max_filter_bytes=filter_bytes
    )
    tree = fit_suffix_tree(documents(spark, enumerate([None, *texts[:300]])), settings)
    reference = ReferenceSuffixTree([None, *texts[:300]], settings)
    depths = Counter(map(len, reference.states))
    assert tree.states_by_depth() == [depths[1], depths[2], depths[3]]
    assert {("a", "x", "y"), ("x", "y")} <= reference.states and (
        "new",
        "york",
    ) not in reference.states
    for state in reference.states:
        total = sum(
            reference.probability(state, word)
            for word in [*reference.after[()], "not seen"]
        )
        assert total == pytest.approx(1)

    rows = [*enumerate(texts), *make_edge_case_rows()]
    expected = []
    for doc_id, text, *_ in rows:
        steps = [
            (reference.state(history), word) for history, word in reference.steps(text)
        ]
        n_known = sum(word in reference.after[()] for _, word in steps)
        mean_depth = sum(len(state) for state, _ in steps) / len(steps)
        base_score = sum(
            math.log10(reference.probability((), word)) for _, word in steps
        )
        score = sum(math.log10(reference.probability(*step)) for step in steps)
        expected.append((doc_id, len(steps), n_known, mean_depth, base_score, score))
    assert_same_rows(tree.score(documents(spark, rows)), expected)


def test_rare_context_becomes_state_in_large_corpus(spark):
    filler = spark.range(500).selectExpr("repeat('ba ko ', 5000) AS text")
    rare = documents(spark, [(n, "mi tu re sa") for n in range(8)])
    tree = fit_suffix_tree(
        filler.union(rare.select("text")), TreeSettings(carried_words=2)
    )
    scored = tree.score(documents(spark, [(1, "mi tu")])).first()
    assert tree.tokens > 5_000_000
    assert scored.mean_depth >= 1 and scored.score - scored.base_score > 5


def test_ngram_counts_are_shuffled_as_arrays_and_summed_across_tasks(spark):
    words_expr = "transform(sequence(1, 20000), n -> 'w' || n)"
    texts = spark.range(0, 2, 1, 2).selectExpr(f"array_join({words_expr}, ' ') AS text")
    counts = suffix_tree._count_ngrams(texts, [])
    assert sum_shuffle_metric(counts) < 10_000
    assert Counter(row.n for row in counts.collect()) == {2: 20_001}


def test_bigram_of_common_words_shuffles_fewer_bytes_than_one_hash(spark):
    words = Random(8).choices([f"w{n}" for n in range(2000)], k=50_000)
    with patch.object(
        suffix_tree, "materialize", side_effect=suffix_tree.materialize
    ) as materialize_spy:
        fit_suffix_tree(
            documents(spark, [(1, " ".join(words))]), TreeSettings(max_depth=1)
        )
    [pairs] = [
        call.args[0]
        for call in materialize_spy.call_args_list
        if call.args[1] == "pairs"
    ]
    assert 0 < sum_shuffle_metric(pairs, metric="shuffleBytesWritten") < 8 * len(words)


def test_ngram_join_lookup_does_not_shuffle_one_row_per_occurrence(spark):
    text = "ba ko mi tu " * 250
    settings = TreeSettings(max_depth=1, carried_words=0)
    tree = fit_suffix_tree(documents(spark, [(1, text)]), settings)
    reference = ReferenceSuffixTree([text], settings)
    scored = tree.score(documents(spark, [(n, text) for n in range(100)]))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert sum_shuffle_metric(scored) < 2000
    steps = [
        (reference.state(history), word) for history, word in reference.steps(text)
    ]
    score = sum(math.log10(reference.probability(*step)) for step in steps)
    expected = [(n, 1001, score) for n in range(100)]
    assert_same_rows(scored.select("doc_id", "n_known", "score"), expected)


def test_shuffle_size_is_stable_as_task_count_grows(spark):
    words_expr = "transform(sequence(1, 100), n -> 'w' || pmod(hash(id, n), 1000))"
    docs = spark.range(0, 4000, 1, 2).selectExpr(
        "id AS doc_id", f"concat_ws(' ', {words_expr}) AS text"
    )
    tree = fit_suffix_tree(docs, TreeSettings(max_depth=1, carried_words=0))
    shuffle_sizes, scores = [], []
    for n_tasks in (2, 16):
        with patch.object(suffix_tree, "tasks_for", return_value=n_tasks):
            scored = tree.score(docs)
        assert sum_shuffle_metric(scored) < 2 * 4000
        shuffle_sizes.append(sum_shuffle_metric(scored, metric="dataSize"))
        scores.append(sorted(collect_rows(scored)))
    assert shuffle_sizes[1] < 1.2 * shuffle_sizes[0]
    assert scores[0] == scores[1]


def test_multi_block_join_lookup_matches_in_memory_scoring(spark):
    words_expr = "transform(sequence(1, 1000), n -> 'w' || (n + id % 700))"
    docs = spark.range(0, 1200, 1, 1).selectExpr(
        "id AS doc_id", f"concat_ws(' ', {words_expr}) AS text"
    )
    tree = fit_suffix_tree(docs, TreeSettings(max_depth=1))
    with patch.object(
        suffix_tree, "_look_up", side_effect=suffix_tree._look_up
    ) as lookup_spy:
        scored = replace(tree, settings=replace(tree.settings, carried_words=0)).score(
            docs
        )
    assert lookup_spy.call_args.args[0].select("block").distinct().count() > 1
    assert_same_rows(scored, tree.score(docs))


def test_delta_encoding_round_trips_and_uses_one_byte_per_small_delta():
    lists = [
        [],
        [1 << 20, (1 << 20) + 1, (1 << 20) + 1],
        [],
        [-(1 << 63), 0, (1 << 63) - 1],
        [],
    ]
    packed = varints.pack_deltas(RaggedArray.from_arrow(pa.array(lists)))
    assert len(packed[1].as_py()) == 3 + 1 + 1
    for row_slice in (slice(None), slice(2, 4), slice(0, 1), slice(0, 0)):
        assert (
            varints.unpack_deltas(packed[row_slice]).to_arrow().to_pylist()
            == lists[row_slice]
        )


def test_varint_encoding_round_trips_and_uses_one_byte_per_seven_bits():
    boundary_values = [(1 << bits) + offset for bits in range(63) for offset in (-1, 0)]
    numbers = np.array([127, 128, *boundary_values, -1, -(1 << 63), (1 << 63) - 1])
    packed = varints.pack(
        RaggedArray.of_sizes(numbers, np.array([1, 0, 1, len(numbers) - 2]))
    )
    assert [len(value) for value in packed[:3].to_pylist()] == [1, 0, 2]
    assert varints.unpack(packed).tolist() == numbers.tolist()
    assert varints.unpack(packed[1:3]).tolist() == [128]


def test_fit_and_score_handle_empty_input(spark):
    tree = fit_suffix_tree(documents(spark, []))
    assert collect_rows(tree.score(documents(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0, 0.0)
    ]
    assert tree.score(documents(spark, [])).isEmpty()


def test_unigram_baseline_matches_sql_and_tree_outperforms_it_on_held_out_text(
    spark, sample_dir
):
    actual = collect_rows(queries.suffix_tree_scores(spark, sample_dir))
    ids = [row[0] for row in actual]
    folds = pa.table(
        {"doc_id": ids, "held_out": [zlib.crc32(b"%d" % n) % 5 == 1 for n in ids]}
    )
    assert_same_rows(
        [row[:6] for row in actual],
        run_duckdb_query(UNIGRAM_SCORES, sample_dir, folds=folds),
    )
    assert (
        sum(
            score - base_score
            for _, held_out, *_, base_score, score, _ in actual
            if held_out
        )
        > 0
    )
