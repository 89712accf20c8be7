"""Test that importance weights separate document classes and that resampling follows them."""

import math
from pathlib import Path
from random import Random

import numpy as np
import pytest

from doorstep.llm.corpus import read_table
from doorstep.llm.importance import (
    fit_importance_model,
    fit_toxic_component,
    resample,
    resample_from_labels,
)
from tests.llm.texts import documents, make_edge_case_rows, generate_words
from tests.support import assert_same_rows, make_dataframe, collect_rows

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def compute_holdout_retention_rates(spark, data_dir: str) -> dict[str, float]:
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    decisions = resample_from_labels(docs, labels.where("doc_id % 2 = 0")).decisions
    holdout = decisions.join(labels.where("doc_id % 2 = 1"), "doc_id")
    kind_expr = "CASE WHEN quality = 0 THEN 'junk' WHEN toxic = 1 THEN 'toxic' ELSE 'clean' END AS kind"
    return dict(
        collect_rows(
            holdout.selectExpr(kind_expr, "int(kept)").groupBy("kind").avg("kept")
        )
    )


def test_keeps_clean_and_drops_low_quality_holdout_docs(spark, sample_dir):
    retention_rates = compute_holdout_retention_rates(spark, sample_dir)
    assert retention_rates["clean"] > 0.97 and retention_rates["junk"] < 0.2


def test_drops_most_toxic_holdout_docs_given_a_few_hundred_examples(spark, sample_dir):
    retention_rates = compute_holdout_retention_rates(
        spark, str(Path(sample_dir).with_name("sf0.1"))
    )
    assert (
        retention_rates["clean"] > 0.99
        and retention_rates["junk"] < 0.05
        and retention_rates["toxic"] < 0.2
    )


def test_drops_docs_with_sparse_toxic_words_regardless_of_length(spark):
    rng, rows, labels = Random(3), [], []
    for doc_id in range(300):
        words = generate_words(rng, rng.choice([40, 400, 4000]))
        is_toxic = doc_id % 5 == 0
        # Nonsense words are placeholders for toxic language.
        words += rng.choices(
            ["grrk", "pfft", "blargh"], k=is_toxic * (2 + len(words) // 100)
        )
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
        labels.append((doc_id, 1, int(is_toxic)))
    result = resample_from_labels(
        documents(spark, rows), make_dataframe(spark, labels[:150], LABELS_SCHEMA)
    )
    decisions = result.decisions.selectExpr("doc_id", "toxicity > 0.5", "kept")
    assert_same_rows(
        decisions, [(doc_id, bool(toxic), not toxic) for doc_id, _, toxic in labels]
    )
    assert_same_rows(
        result.sample.select("doc_id"),
        [(doc_id,) for doc_id, _, toxic in labels if not toxic],
    )


@pytest.mark.parametrize("labels", [[], [None], [True], [False], [True, False]])
def test_toxic_component_is_none_without_discriminative_words(spark, labels):
    rows = [
        (text, label) for label in labels for text in ("the same words", "", None)
    ] * 5
    assert (
        fit_toxic_component(
            make_dataframe(spark, rows, "text string, is_toxic boolean")
        )
        is None
    )


def test_mixture_weights_match_manual_calculation_and_default_to_one_without_words(
    spark,
):
    examples = [("grrk", True), ("a few plain words", False)] * 20
    toxic_component = fit_toxic_component(
        make_dataframe(spark, examples, "text string, is_toxic boolean")
    )
    docs = documents(spark, [(1, "grrk"), *make_edge_case_rows()])
    decisions = resample(
        docs, fit_importance_model(docs, docs, toxic=toxic_component)
    ).decisions
    scores_by_id = {
        doc_id: (log_weight, toxicity)
        for doc_id, log_weight, toxicity, *_ in collect_rows(decisions)
    }
    assert (
        toxic_component.share == 0.5 and np.isfinite(list(scores_by_id.values())).all()
    )
    assert scores_by_id[9000] == scores_by_id[9001] == scores_by_id[9002] == (0, 0)
    likelihood_ratio = (20 / 21) / (0.5 / 81)
    odds = (likelihood_ratio + 0.25 * likelihood_ratio + 0.75) / 2
    assert scores_by_id[1] == pytest.approx(
        (-math.log(0.5 + 0.5 * odds), odds / (1 + odds))
    )


def test_resampling_follows_likelihood_ratio_weights(spark):
    raw_docs = documents(
        spark, [(n, "good" if n % 2 else "poor") for n in range(20_000)]
    )
    target_docs = documents(
        spark, [(n, "Good" if n % 4 else "poor") for n in range(400)]
    )
    result = resample(
        raw_docs, fit_importance_model(target_docs, raw_docs, smoothing=1e-9), size=800
    )
    decisions = np.array(collect_rows(result.decisions.drop("toxicity")))
    is_good = decisions[:, 0] % 2 == 1
    assert decisions[:, 1] == pytest.approx(
        np.where(is_good, math.log(1.5), math.log(0.5))
    )
    top_k = decisions[np.argsort(-decisions[:, 2])[:800]]
    assert top_k[:, 3].all() and decisions[:, 3].sum() == 800
    assert np.mean(top_k[:, 0] % 2) == pytest.approx(0.75, abs=0.05)
    assert_same_rows(
        result.sample.select("doc_id"), [(int(doc_id),) for doc_id in top_k[:, 0]]
    )


def test_scores_edge_case_rows_individually_and_preserves_columns(spark):
    rng = Random(2)
    docs = documents(
        spark,
        [(n, " ".join(generate_words(rng, 50))) for n in range(9)]
        + make_edge_case_rows(),
    )
    labels = [(0, 1, 0), (0, 1, 0), (1, 0, None), (1, 1, 0), (None, 1, 0), (2, None, 1)]
    result = resample_from_labels(docs, make_dataframe(spark, labels, LABELS_SCHEMA))
    decisions = collect_rows(result.decisions)
    assert len(decisions) == 19 and result.sample.columns == docs.columns
    assert [
        log_weight
        for doc_id, log_weight, *_ in decisions
        if doc_id in (9000, 9001, 9002)
    ] == [0] * 3
    assert len({row for row in decisions if row[0] == 9005}) == 2
    assert_same_rows(
        result.sample.select("doc_id"), [row[:1] for row in decisions if row[-1]]
    )


@pytest.mark.parametrize("rows", [[], [(1, "a"), (2, "b b b")]])
def test_keeps_all_docs_when_labels_are_empty(spark, rows):
    docs = documents(spark, rows)
    assert_same_rows(
        resample_from_labels(docs, make_dataframe(spark, [], LABELS_SCHEMA)).sample,
        docs,
    )
