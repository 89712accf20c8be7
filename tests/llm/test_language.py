"""Tests for the byte network's forward pass, gradients and accuracy on held-out text."""

from random import Random

import numpy as np
import pytest

from doorstep.llm import queries
from doorstep.llm.byte_network import PADDING, ByteNetwork
from doorstep.llm.corpus import read_table
from doorstep.llm.language import NetworkSettings, fit_language_model
from tests.llm.texts import documents, make_edge_case_rows, generate_words
from tests.support import assert_same_rows, collect_rows

FAST_SETTINGS = NetworkSettings(max_examples=40, filters=4, steps=80, batch_size=16)
WIDTHS = (1, 2, 4, 4)


@pytest.fixture
def network():
    single_precision = ByteNetwork.random(3, WIDTHS, 2, np.random.default_rng(1))
    return ByteNetwork(
        *(weights.astype(float) for weights in vars(single_precision).values())
    )


def test_forward_pass_applies_convolution_max_pooling_and_softmax(network):
    window = np.arange(40, 50, dtype=np.uint8)
    embedded = network.embedding[[*window, *[PADDING] * 3]]
    pooled = [
        max(
            embedded[i : i + width].ravel() @ network.filters[: 2 * width, n]
            for i in range(10)
        )
        for n, width in enumerate(WIDTHS)
    ]
    exp_logits = np.exp(np.maximum(pooled, 0) @ network.output)
    assert network.probabilities(window[None])[0] == pytest.approx(
        exp_logits / exp_logits.sum()
    )


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(2)
    windows = rng.integers(0, 255, (6, 12), np.uint8)
    labels = np.arange(6) % 3

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        trainable_mask = network.in_width if name == "filters" else 1
        step = rng.normal(0, 1e-8, gradient.shape) * trainable_mask
        loss_before = compute_loss()
        getattr(network, name)[...] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=0
        )


def test_held_out_accuracy_exceeds_threshold(spark, sample_dir):
    predictions = queries.language_predictions(spark, sample_dir).where("held_out")
    labeled = predictions.join(read_table(spark, sample_dir, "documents"), "doc_id")
    count, accuracy = labeled.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert count > 200 and accuracy > 0.97


def test_prediction_uses_full_text_and_handles_edge_cases(spark):
    rng = Random(9)
    to_greek = str.maketrans("aeiou", "αειου")
    latin = [" ".join(generate_words(rng, 60)) for _ in range(90)]
    greek = [text.translate(to_greek) for text in latin[:10]]
    examples = [(1, text, "en") for text in latin] + [(1, text, "el") for text in greek]
    examples += [(2, None, "xx"), (3, "123", "xx"), (4, "abc", None)]
    model = fit_language_model(documents(spark, examples), FAST_SETTINGS)
    reordered_model = fit_language_model(
        documents(spark, examples[::-1]).repartition(3), FAST_SETTINGS
    )
    assert model.languages == ["el", "en"]
    assert (model.network.filters == reordered_model.network.filters).all()

    mixed = [
        (1, " ".join(latin[:3] + greek)),
        (2, " ".join(greek[:3] + latin[:10])),
        (3, "1 😀"),
    ]
    actual = collect_rows(
        model.predict(documents(spark, mixed + make_edge_case_rows()))
    )
    assert [row[1] for row in actual[:3]] == ["el", "en", "und"] and len(actual) == 13
    assert [doc_id for doc_id, lang, _ in actual if lang == "und"] == [
        3,
        9000,
        9001,
        9002,
        None,
    ]
    assert all(
        score == 0 if lang == "und" else 0.5 <= score <= 1 for _, lang, score in actual
    )
    assert model.predict(documents(spark, [])).isEmpty()


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, []), FAST_SETTINGS)
    assert_same_rows(model.predict(documents(spark, [(1, "word")])), [(1, "und", 0.0)])
