"""Data selection with importance resampling (DSIR; Xie et al., 2023).

Target and raw text are each modelled as a bag of hashed unigrams and bigrams. A document's weight
is its likelihood ratio between the target and raw models. Adding Gumbel noise to the log weights
and taking the top k gives a weighted sample of k documents without replacement.

In a single bag of n-grams, a few toxic words can't outweigh pages of high-quality text. The raw
model can therefore be a mixture, whose second component is high-quality text containing such words.
A document far more likely under it than under the target gets a low weight, whatever its quality.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from doorstep.functions.sql import aliased_columns
from doorstep.llm.corpus import select_id_and_text
from doorstep.llm.lists import RaggedArray
from doorstep.llm.words import (
    WORD_PUNCT_CLASSES,
    tokenize_and_hash,
    ngrams,
    iter_chunk_slices,
    iter_chunks,
)
from doorstep.operators.frames import union_all
from doorstep.operators.sequences import number_rows
from doorstep.sources.scratch import materialize

# Sentinel hash for a token equal to the previous one, so all repetitions map to the same feature.
_REPEAT_TOKEN = 1
# Words cluster by document, so a frequency from n documents has a relative error of ~1/sqrt(n).
_STANDARD_ERRORS = 3.0
# Densities of toxic indicator words, relative to the training examples. Duplicate examples make
# their own rare words look like indicators, which overestimates the typical density.
_DOSES = (1.0, 0.25)
_NOT_TOXIC = "nvl(toxic, 0) = 0"


@dataclass(frozen=True)
class ToxicComponent:
    """Mixture component for raw text that resembles the target but has toxic indicator words.

    Attributes:
        share: Fraction of documents in this component, strictly between 0 and 1.
        log_ratios: Log probability ratio of this component to non-toxic text, per word hash
            bucket. There is one row per indicator density, and all densities are equally likely.
    """

    share: float
    log_ratios: np.ndarray

    def log_ratio(self, tokens: RaggedArray) -> np.ndarray:
        """Return each text's log-likelihood ratio of this component to non-toxic text."""
        by_density = [_total(tokens, row) for row in self.log_ratios]
        return np.logaddexp.reduce(by_density) - math.log(len(by_density))


@dataclass(frozen=True)
class ImportanceModel:
    """Likelihood ratio between the target and raw models.

    Attributes:
        log_ratios: Log ratio of each hash bucket's probability in the target to its probability
            in the full corpus.
        toxic: Optional second mixture component of the raw model.
    """

    log_ratios: np.ndarray
    toxic: ToxicComponent | None = None

    def assess(self, text: Column) -> Column:
        """Score the full text as a struct of ``log_weight`` and ``toxicity`` (both 0 if no words).

        Toxicity is the posterior probability of the toxic component versus non-toxic text.
        """

        @arrow_udf("struct<log_weight: double, toxicity: double>")
        def assess(texts: pa.Array) -> pa.Array:
            scores = np.zeros((2, len(texts)))
            for rows in iter_chunk_slices(texts):
                tokens = _tokenize(texts[rows])
                scores[:, rows] = np.where(tokens.sizes > 0, self._assess(tokens), 0)
            return pa.StructArray.from_arrays(list(scores), ["log_weight", "toxicity"])

        return assess(text)

    def _assess(self, tokens: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        target_log_ratio = sum(
            _total(features, self.log_ratios) for features in _extract_features(tokens)
        )
        if self.toxic is None:
            return target_log_ratio, np.zeros(len(tokens))
        log_prior = math.log1p(-self.toxic.share)
        log_toxic = math.log(self.toxic.share) + self.toxic.log_ratio(tokens)
        return -np.logaddexp(log_prior - target_log_ratio, log_toxic), np.exp(
            log_toxic - np.logaddexp(log_prior, log_toxic)
        )


@dataclass(frozen=True)
class ResamplingResult:
    """Output of importance resampling.

    Attributes:
        decisions: One row per input row, with ``doc_id``, ``log_weight``, ``toxicity``,
            ``sample_key`` and ``kept``.
        sample: The selected rows, with the input schema. Filtering them requires no shuffle.
    """

    decisions: DataFrame
    sample: DataFrame


def fit_importance_model(
    target_df: DataFrame,
    raw_df: DataFrame,
    num_buckets: int = 1 << 14,
    smoothing: float = 20.0,
    tolerance: float = 0.0,
    toxic: ToxicComponent | None = None,
) -> ImportanceModel:
    """Fit on the n-gram counts of ``text`` in both inputs. Only bucket totals are collected.

    Args:
        smoothing: Pseudocount added to each bucket's observed target count and to its expected
            count under the raw model. Sparse buckets therefore get a weight near 1, as does every
            document if the target is empty.
        tolerance: Soft threshold that shrinks each log ratio toward 0 to discount sampling noise.
            A small target differs from the corpus in its language and topic mix purely by chance.
        toxic: Second mixture component for the raw model, from ``fit_toxic_component``.
    """
    partial_counts = [
        _count_by_bucket(target_df, num_buckets).selectExpr(
            "bucket", "n AS found", "0L AS usual"
        ),
        _count_by_bucket(raw_df, num_buckets).selectExpr(
            "bucket", "0L AS found", "n AS usual"
        ),
    ]
    target_counts, raw_counts = _collect_bucket_totals(
        union_all(partial_counts), num_buckets
    )
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.log((target_counts + smoothing) / (expected_counts + smoothing))
    log_ratios -= log_ratios.clip(-tolerance, tolerance)
    normalizer = np.average(np.exp(log_ratios), weights=raw_counts + smoothing)
    return ImportanceModel(log_ratios - math.log(normalizer), toxic)


def fit_toxic_component(
    labelled_df: DataFrame,
    num_buckets: int = 1 << 18,
    min_ratio: float = 20.0,
    min_doc_freq: int = 5,
) -> ToxicComponent | None:
    """Learn toxic indicator words from ``text`` and boolean ``is_toxic``; None if none are found.

    Each word counts once per document, so long documents can't dominate the frequencies. Rows with
    a null label are skipped. Only bucket totals are collected.

    Args:
        num_buckets: Much larger than for n-grams, so indicators rarely collide with common words.
        min_ratio: Minimum toxic to non-toxic frequency ratio of an indicator, which must also occur
            in at least ``min_doc_freq`` toxic texts. Other words keep their relative frequencies.
    """

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((num_buckets, 2), np.int64)
        for chunk in iter_chunks(batches):
            tokens = _tokenize(chunk["text"])
            doc_buckets = np.unique(
                tokens.owners() * num_buckets + tokens.values % num_buckets
            )
            np.add.at(
                counts,
                (
                    doc_buckets % num_buckets,
                    chunk["label"].to_numpy()[doc_buckets // num_buckets],
                ),
                1,
            )
        nonzero = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero, *counts[nonzero].T], names=["bucket", "harmless", "toxic"]
        )

    examples = labelled_df.selectExpr("text", "int(is_toxic) AS label").where(
        "label IS NOT NULL"
    )
    partial_counts = examples.mapInArrow(
        count_doc_freqs, "bucket bigint, harmless bigint, toxic bigint"
    )
    non_toxic_counts, toxic_counts = _collect_bucket_totals(partial_counts, num_buckets)
    toxic_freq = toxic_counts / (toxic_counts.sum() + 1)
    non_toxic_freq = (non_toxic_counts + 0.5) / (non_toxic_counts.sum() + 1)
    is_indicator = (toxic_counts >= min_doc_freq) & (
        toxic_freq >= min_ratio * non_toxic_freq
    )
    if not (is_indicator.any() and non_toxic_counts.any()):
        return None
    background_ratio = (1 - toxic_freq[is_indicator].sum()) / (
        1 - non_toxic_freq[is_indicator].sum()
    )
    ratios = np.where(is_indicator, toxic_freq / non_toxic_freq, background_ratio)
    toxic_share = examples.selectExpr("avg(label)").first()[0]
    return ToxicComponent(toxic_share, np.log1p(np.outer(_DOSES, ratios - 1)))


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    size: int | None = None,
    min_share: float = 0.0,
    seed: int = 0,
) -> ResamplingResult:
    """Sample the documents with the highest log weight plus Gumbel noise (Gumbel top-k).

    The noise is a hash of id, text and seed, so results are deterministic and null ids are allowed.
    Duplicate rows tie and are kept or dropped together, the only way a sample can exceed its size.
    Null or empty text has weight 1. Other columns are ignored, and empty input gives empty results.

    Args:
        size: Sample size. Defaults to the sum of the weights capped at 1: a document contributes 1
            if it is at least as likely under the target as under the raw model, else its weight.
        min_share: Lower bound on the default size, as a fraction of the non-toxic documents.
    """
    texts = select_id_and_text(docs)
    scored = texts.select(
        "doc_id", model.assess(texts["text"]).alias("found"), _gumbel_noise(texts, seed)
    )
    sample_keys = materialize(
        scored.selectExpr(
            "doc_id", "found.*", "found.log_weight + noise AS sample_key"
        ),
        "weights",
    )
    num_docs, num_non_toxic, capped_weight_sum = sample_keys.selectExpr(
        "count(*)", "count_if(toxicity < 0.5)", "nvl(sum(exp(least(log_weight, 0))), 0)"
    ).first()
    if size is None:
        size = round(max(capped_weight_sum, min_share * num_non_toxic))
    threshold = _kth_largest_key(sample_keys, min(size, num_docs))
    return ResamplingResult(
        decisions=sample_keys.withColumn("kept", col("sample_key") >= threshold),
        sample=docs.where(
            model.assess(docs["text"])["log_weight"] + _gumbel_noise(docs, seed)
            >= threshold
        ),
    )


def resample_from_labels(
    docs: DataFrame, labels: DataFrame, max_examples: int = 100_000, seed: int = 0
) -> ResamplingResult:
    """Resample with the documents labelled high-quality and non-toxic as the target.

    Excluding toxic documents, the sampling fraction is at least the fraction of high-quality labels.
    Null labels are ignored. A single high-quality label makes an id a target example, and a single
    toxic label makes it a toxic example. With no labels, all documents are kept.

    Args:
        labels: ``doc_id``, plus ``quality`` and ``toxic`` as 0 or 1.
        max_examples: Maximum number of labels used to fit each of the target model and the toxic
            component, selected by id hash. The corpus model is fitted on all documents.
    """

    def sample_labels(condition: str) -> DataFrame:
        filtered = labels.where(condition).select("doc_id", "toxic")
        return filtered.orderBy(xxhash64("doc_id"), "doc_id", desc("toxic")).limit(
            max_examples
        )

    texts = select_id_and_text(docs)
    toxicity_labels = (
        sample_labels("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(*aliased_columns(is_toxic="any(toxic = 1)"))
    )
    toxic_component = fit_toxic_component(
        texts.join(broadcast(toxicity_labels), "doc_id")
    )
    target_labels = broadcast(sample_labels(f"quality = 1 AND {_NOT_TOXIC}"))
    target_df = texts.join(target_labels, "doc_id", "left_semi")
    tolerance = _STANDARD_ERRORS / math.sqrt(max(target_df.count(), 1))
    model = fit_importance_model(
        target_df, texts, tolerance=tolerance, toxic=toxic_component
    )
    high_quality_share = (
        labels.where(_NOT_TOXIC).selectExpr("nvl(avg(quality), 1)").first()[0]
    )
    return resample(docs, model, min_share=high_quality_share, seed=seed)


def _tokenize(texts: pa.Array) -> RaggedArray:
    tokens = tokenize_and_hash(texts, WORD_PUNCT_CLASSES)
    is_repeat = np.diff(tokens.values, prepend=0) == 0
    is_repeat[tokens.offsets[:-1][tokens.sizes > 0]] = False
    return RaggedArray(
        np.where(is_repeat, _REPEAT_TOKEN, tokens.values), tokens.offsets
    )


def _extract_features(tokens: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
    return tokens, ngrams(tokens, 2)


def _total(features: RaggedArray, bucket_weights: np.ndarray) -> np.ndarray:
    return features.sums(bucket_weights[features.values % len(bucket_weights)])


def _count_by_bucket(texts: DataFrame, num_buckets: int) -> DataFrame:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for chunk in iter_chunks(batches):
            for features in _extract_features(_tokenize(chunk["text"])):
                counts += np.bincount(
                    features.values % num_buckets, minlength=num_buckets
                )
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero, "n": counts[nonzero]})

    return texts.select("text").mapInArrow(count_ngrams, "bucket bigint, n bigint")


def _collect_bucket_totals(
    partial_counts: DataFrame, num_buckets: int
) -> list[np.ndarray]:
    """Collect an array of per-bucket sums for each column after ``bucket``."""
    totals = partial_counts.groupBy("bucket").sum(*partial_counts.columns[1:]).toArrow()
    bucket_ids, *count_columns = (column.to_numpy() for column in totals.columns)
    return [np.bincount(bucket_ids, counts, num_buckets) for counts in count_columns]


def _gumbel_noise(docs: DataFrame, seed: int) -> Column:
    row_hash = xxhash64(lit(seed), docs["doc_id"].cast("bigint"), docs["text"])
    uniform = (shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52
    return (-log(-log(uniform))).alias("noise")


def _kth_largest_key(sample_keys: DataFrame, k: int) -> float:
    if k < 1:
        return math.inf
    ranked = number_rows(
        sample_keys.selectExpr("-sample_key AS negated"), [], ["negated"]
    )
    return -ranked.where(f"position = {k}").selectExpr("max(negated)").first()[0]
