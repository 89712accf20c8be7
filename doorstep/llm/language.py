"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled text and serialized with the tasks. Tasks
split each text into fixed-length windows, so inference covers the full text and needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc

from doorstep.functions.sql import aliased_columns
from doorstep.llm.byte_network import PADDING, ByteNetwork
from doorstep.llm.corpus import broadcast_if_small, select_id_and_text
from doorstep.llm.lists import RaggedArray, concat_ranges
from doorstep.llm.words import iter_chunks, encode_utf8
from doorstep.operators.joins import lookup_join
from doorstep.sources.scratch import materialize

UNDETERMINED = "und"

_HAS_LETTER = r"nvl(text RLIKE r'\p{L}', false)"


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters.

    Attributes:
        max_examples: Maximum number of training documents, split evenly across languages.
        excerpt_bytes: Maximum number of bytes sampled from each document, at a random offset.
        window_bytes: Length of the network's input windows.
        widths: Filter widths in bytes, with ``filters`` filters per width.
        dimensions: Size of the byte embeddings.
    """

    max_examples: int = 8_000
    excerpt_bytes: int = 1_024
    window_bytes: int = 128
    widths: tuple[int, ...] = (2, 3, 5)
    filters: int = 16
    dimensions: int = 8
    steps: int = 600
    batch_size: int = 64
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each of its outputs."""

    languages: list[str]
    network: ByteNetwork
    window_bytes: int

    def predict(self, docs: DataFrame) -> DataFrame:
        """Predict the language of each ``text`` from the length-weighted mean over its windows.

        Text that is null or has no letters gets ``und`` with score 0, as does all text if the model
        has no languages. Ties go to the language that sorts first. Other columns are ignored.
        Duplicate rows and null ids are preserved, and empty input gives an empty result.

        Returns:
            One row per input row, with ``doc_id``, ``lang_pred`` and its probability, ``score``.
        """
        labels = pa.array([*self.languages, UNDETERMINED])

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                label_ids = np.full(len(chunk), len(self.languages))
                scores = np.zeros(len(chunk))
                rows = np.flatnonzero(
                    chunk["has_letter"].to_numpy(zero_copy_only=False)
                )
                if self.languages and len(rows):
                    probs = self._mean_probabilities(
                        encode_utf8(chunk["text"].take(rows))
                    )
                    label_ids[rows], scores[rows] = probs.argmax(axis=1), probs.max(
                        axis=1
                    ).round(6)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "lang_pred": labels.take(label_ids),
                        "score": scores,
                    }
                )

        texts = select_id_and_text(docs).selectExpr("*", f"{_HAS_LETTER} AS has_letter")
        return texts.mapInArrow(
            predict, "doc_id bigint, lang_pred string, score double"
        )

    def _mean_probabilities(self, texts: RaggedArray) -> np.ndarray:
        # Overlap the windows so the widest filter misses no byte sequence at a window boundary.
        stride = self.window_bytes - self.network.width + 1
        window_counts = -(-texts.sizes // stride)
        window_indexes = RaggedArray.of_sizes(
            concat_ranges(np.zeros_like(window_counts), window_counts), window_counts
        )
        text_indexes = window_indexes.owners()
        starts = texts.offsets[text_indexes] + stride * window_indexes.values
        sizes = np.minimum(texts.offsets[text_indexes + 1] - starts, self.window_bytes)
        windows = _extract_windows(texts.values, starts, sizes, self.window_bytes)
        weighted_probs = (
            self.network.probabilities(windows) * np.minimum(sizes, stride)[:, None]
        )
        return (
            np.add.reduceat(weighted_probs, window_indexes.offsets[:-1])
            / texts.sizes[:, None]
        )


def fit_language_model(
    labelled_df: DataFrame, settings: NetworkSettings = NetworkSettings()
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with a null label or no letters.

    Sampling and training depend on the seed, but not on row order.
    """
    sample = _sample_training_data(labelled_df, settings)
    languages, class_counts = np.unique(sample["lang"].to_numpy(), return_counts=True)
    excerpts = encode_utf8(sample["excerpt"].combine_chunks())
    rng = np.random.default_rng(settings.seed)
    widths = np.repeat(settings.widths, settings.filters)
    network = ByteNetwork.random(len(languages), widths, settings.dimensions, rng)

    def next_batch() -> tuple[np.ndarray, np.ndarray]:
        """Sample languages uniformly, and include short windows to represent short texts."""
        labels = rng.integers(len(languages), size=settings.batch_size)
        rows = (np.cumsum(class_counts) - class_counts)[labels] + rng.integers(
            class_counts[labels]
        )
        excerpt_sizes = excerpts.offsets[rows + 1] - excerpts.offsets[rows]
        target_sizes = rng.integers(
            settings.window_bytes // 8, 1.25 * settings.window_bytes, len(rows)
        )
        sizes = np.minimum(
            np.minimum(target_sizes, settings.window_bytes), excerpt_sizes
        )
        starts = excerpts.offsets[rows] + rng.integers(excerpt_sizes - sizes + 1)
        return (
            _extract_windows(excerpts.values, starts, sizes, settings.window_bytes),
            labels,
        )

    if len(languages):
        network.train(next_batch, settings.steps, settings.learning_rate)
    return LanguageModel(languages.tolist(), network, settings.window_bytes)


def _sample_training_data(
    labelled_df: DataFrame, settings: NetworkSettings
) -> pa.Table:
    """Collect a sorted, stratified sample of up to ``max_examples`` (``lang``, ``excerpt``) rows."""
    texts = labelled_df.selectExpr("string(lang) AS lang", "text").where(
        "lang IS NOT NULL"
    )
    lang_counts = materialize(
        texts.groupBy("lang").agg(*aliased_columns(texts="count(*)")), "languages"
    )
    quota = settings.max_examples / max(lang_counts.count(), 1)
    hashed = texts.selectExpr(
        "*", f"shiftrightunsigned(xxhash64({settings.seed}, text), 12) AS lot"
    )
    # `turn` approximates a text's rank within its language, so the limit caps all languages evenly.
    ranked = lookup_join(
        hashed, broadcast_if_small(lang_counts, "64 + octet_length(lang)"), "lang"
    ).selectExpr("*", f"lot / {2**52} * texts AS turn")
    start = (
        f"1 + int(lot % greatest(octet_length(text) - {settings.excerpt_bytes} + 1, 1))"
    )
    excerpts = ranked.where(f"turn < {quota} AND {_HAS_LETTER}").selectExpr(
        "turn",
        "lang",
        f"substring(binary(text), {start}, {settings.excerpt_bytes}) AS excerpt",
    )
    sample = (
        excerpts.orderBy(*map(asc, excerpts.columns))
        .limit(settings.max_examples)
        .toArrow()
    )
    return sample.sort_by([("lang", "ascending"), ("excerpt", "ascending")])


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, window_bytes: int
) -> np.ndarray:
    positions = np.arange(window_bytes)
    windows = data.take(starts[:, None] + positions, mode="clip")
    windows[positions >= sizes[:, None]] = PADDING
    return windows
