"""Detect benchmark contamination in training text, including edited copies of benchmark items.

Short, rare n-grams serve as seeds: joining on them finds candidate passages, and only those are
aligned with the item. Tasks prefilter with a Bloom filter of the benchmark's n-grams, so the full
set of corpus n-grams is never shuffled. Neither table needs to fit in memory.

Seeds are skip-grams in both the item and the text, so a match needs no unedited run of words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from doorstep.functions.sql import aliased_columns
from doorstep.llm.alignment import MATCH, find_best_alignment
from doorstep.llm.bloom import BloomFilter
from doorstep.llm.corpus import (
    DOC_TYPE,
    broadcast_if_small,
    document_key,
    anti_join_docs,
)
from doorstep.llm.lists import RaggedArray
from doorstep.llm.words import (
    ALPHANUMERIC_CLASSES,
    tokenize_and_hash,
    ngrams,
    iter_chunks,
)
from doorstep.operators.frames import union_all
from doorstep.operators.joins import lookup_join
from doorstep.sources.scratch import materialize

_MATCH_COLUMN_TYPES = {
    "item_id": "int64",
    "score": "double",
    "first_word": "int64",
    "last_word": "int64",
}

# The number of words a seed spans, and the positions it skips.
_SkipGramPattern = tuple[int, tuple[int, ...]]


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds that determine when a passage matches a benchmark item.

    Attributes:
        min_score: Minimum alignment score, normalized by the item's self-alignment score. A
            matching word scores 2 and a substitution, insertion or deletion costs 1, so 0.5
            allows a third of the words to be substituted.
        min_words: The score must also reach that of this many matching words, or of the whole
            item if it is shorter.
        enough_words: The score of this many matching words is always a match, regardless of
            ``min_score`` and item length, so excerpts of long items are detected too.
        seed_words: Number of words in a seed. Shorter items never match.
        max_skips: Maximum total number of words a seed skips. With three edits within every three
            matching words the score stays near 0.25, so 2 covers everything that 0.5 accepts.
        min_seeds: A document is aligned with an item if they share this many seeds, or all of
            the item's seeds.
        max_spread: An n-gram's spread is the number of items containing it times its number of
            distinct contexts (previous and next word) in the corpus. It is rare if its spread is
            at most this value or four times its item's median. Duplicates don't increase the
            spread, so an item that leaked a million times keeps its seeds.
        max_filter_bytes: Maximum size of the Bloom filter. Does not affect results.
    """

    min_score: float = 0.5
    min_words: int = 8
    enough_words: int = 13
    seed_words: int = 3
    max_skips: int = 2
    min_seeds: int = 2
    max_spread: int = 32
    max_filter_bytes: int = 16 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the best match for each item in each document, as a materialized table.

    Words are lowercased runs of ASCII letters, digits and non-ASCII characters, so matching ignores
    punctuation, case and line breaks. Null and empty texts match nothing. Duplicate rows in either
    table count once. Ids may be null or duplicated, other columns are ignored, and the result is
    empty if either table is empty.

    Args:
        benchmark: DataFrame with ``item_id`` and ``text`` columns.

    Returns:
        The document key ``doc``, ``item_id``, ``score`` (at most 1), and the zero-based
        ``first_word`` and ``last_word`` of the match.
    """
    patterns = _build_skipgram_patterns(settings)
    items = materialize(_tokenize_benchmark(benchmark, patterns), "items")
    grams_by_pattern = items.selectExpr("item", "posexplode(grams) AS (shape, grams)")
    grams = grams_by_pattern.selectExpr(
        "item", "shape", "posexplode(grams) AS (item_position, gram)"
    )
    texts = docs.select(document_key(docs), "text")
    bloom_filter = BloomFilter.of(grams, "gram", settings.max_filter_bytes)
    hits = materialize(_find_bloom_hits(texts, bloom_filter, patterns), "hits")

    seed_matches = (
        lookup_join(
            hits,
            _select_seed_ngrams(grams, hits, settings.max_spread),
            "gram",
            how="inner",
        )
        .groupBy("doc", "item", "item_seeds")
        .agg(
            *aliased_columns(
                seeds="count(*)", starts="collect_set(position - item_position)"
            )
        )
        .where(f"seeds >= least({settings.min_seeds}, item_seeds)")
    )
    candidates = (
        lookup_join(seed_matches, items.drop("grams"), "item", how="inner")
        .groupBy("doc")
        .agg(
            *aliased_columns(
                items="collect_list(struct(item_id, words, starts))",
                bytes="sum(128 + 8 * (size(words) + size(starts)))",
            )
        )
    )
    candidates = broadcast_if_small(materialize(candidates, "suspects"), "bytes")
    matches = lookup_join(texts, candidates, "doc", how="inner").mapInArrow(
        lambda batches: (
            _align_batch(chunk, settings) for chunk in iter_chunks(batches)
        ),
        f"doc {DOC_TYPE}, item_id bigint, score double, first_word bigint, last_word bigint",
    )
    return materialize(matches.distinct(), "contamination")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return one row per input row with its best match, breaking ties by the smallest item id.

    Returns:
        ``doc_id``, ``contaminated``, ``n_items``, and the match's ``item_id``, ``score``,
        ``first_word`` and ``last_word``. Without a match, the score is 0 and the other match
        columns are null.
    """
    best_match_expr = (
        "min(struct(-score AS rank, item_id, first_word, last_word, score))"
    )
    matches = find_contamination(docs, benchmark, settings)
    matches_by_doc = matches.groupBy("doc").agg(
        *aliased_columns(n_items="count(*)", best=best_match_expr)
    )
    return lookup_join(
        docs.select(document_key(docs)), matches_by_doc, "doc"
    ).selectExpr(
        "doc.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "best.item_id",
        "nvl(best.score, 0) AS score",
        "best.first_word",
        "best.last_word",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the documents that match no benchmark item, preserving all columns."""
    return anti_join_docs(docs, find_contamination(docs, benchmark, settings))


def _tokenize(texts: pa.Array) -> RaggedArray:
    return tokenize_and_hash(pc.utf8_lower(texts), ALPHANUMERIC_CLASSES)


def _build_skipgram_patterns(settings: MatchSettings) -> list[_SkipGramPattern]:
    return [
        (settings.seed_words + n_skips, skipped)
        for n_skips in range(settings.max_skips + 1)
        for skipped in combinations(
            range(1, settings.seed_words + n_skips - 1), n_skips
        )
    ]


def _tokenize_benchmark(
    benchmark: DataFrame, patterns: list[_SkipGramPattern]
) -> DataFrame:
    """Tokenize each item into ``words`` and ``grams``, one n-gram list per skip-gram pattern."""
    gram_columns = [f"grams_{n}" for n in range(len(patterns))]

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = _tokenize(chunk["text"])
            grams = (ngrams(words, *pattern).to_arrow() for pattern in patterns)
            columns = {"words": words.to_arrow()} | dict(
                zip(gram_columns, grams, strict=True)
            )
            yield pa.record_batch(
                {"item": chunk["item"], "item_id": chunk["item_id"]} | columns
            )

    distinct_items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "text"
    ).distinct()
    array_fields = ", ".join(
        f"{name} array<bigint>" for name in ["words", *gram_columns]
    )
    return (
        distinct_items.selectExpr("*", "xxhash64(item_id, text) AS item")
        .mapInArrow(tokenize_batches, f"item bigint, item_id bigint, {array_fields}")
        .selectExpr(
            "item", "item_id", "words", f"array({', '.join(gram_columns)}) AS grams"
        )
    )


def _find_bloom_hits(
    texts: DataFrame, bloom_filter: BloomFilter, patterns: list[_SkipGramPattern]
) -> DataFrame:
    """Return the n-grams that pass the Bloom filter, each with its position and context hash."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = _tokenize(chunk["text"])
            for span, skipped in patterns:
                grams = ngrams(words, span, skipped)
                hit_idx = np.flatnonzero(bloom_filter.passes(grams.values))
                doc_idx = np.searchsorted(grams.offsets, hit_idx, side="right") - 1
                position = hit_idx - grams.offsets[doc_idx]
                word_idx = words.offsets[doc_idx] + position
                prev_word = words.values[word_idx - 1] * (position > 0)
                next_word = words.values.take(word_idx + span, mode="clip")
                yield pa.record_batch(
                    {
                        "doc": chunk["doc"].take(doc_idx),
                        "position": position,
                        "gram": grams.values[hit_idx],
                        "setting": 3 * prev_word
                        + next_word * (hit_idx + 1 < grams.offsets[doc_idx + 1]),
                    }
                )

    return texts.mapInArrow(
        scan_batches, f"doc {DOC_TYPE}, position bigint, gram bigint, setting bigint"
    )


def _select_seed_ngrams(
    grams: DataFrame, hits: DataFrame, max_spread: int
) -> DataFrame:
    """Select each item's rare n-grams (at least half per pattern) and add its seed count."""
    occurrences = union_all(
        [grams.select("gram", "item"), hits.select("gram", "setting")]
    ).distinct()
    spreads = occurrences.groupBy("gram").agg(
        *aliased_columns(spread="count(item) * count(setting)")
    )
    return (
        lookup_join(grams, spreads, "gram")
        .selectExpr("*", "median(spread) OVER (PARTITION BY item, shape) AS usual")
        .where(f"spread <= greatest({max_spread}, 4 * usual)")
        .selectExpr(*grams.columns, "count(*) OVER (PARTITION BY item) AS item_seeds")
    )


def _align_batch(batch: pa.RecordBatch, settings: MatchSettings) -> pa.RecordBatch:
    words = _tokenize(batch["text"])
    row_indices = []
    matches = []
    for row_idx, candidates in enumerate(batch["items"]):
        for candidate in candidates.as_py():
            item = np.array(candidate["words"])
            score, start, end = _find_best_match(
                item, words[row_idx], np.sort(candidate["starts"])
            )
            max_score = MATCH * len(item)
            threshold = max(
                settings.min_score * max_score,
                min(MATCH * settings.min_words, max_score),
            )
            if score >= min(threshold, MATCH * settings.enough_words):
                row_indices.append(row_idx)
                matches.append(
                    (candidate["item_id"], score / max_score, start, end - 1)
                )
    match_batch = pa.RecordBatch.from_struct_array(
        pa.array(matches, pa.struct(_MATCH_COLUMN_TYPES))
    )
    return match_batch.add_column(
        0, "doc", batch["doc"].take(pa.array(row_indices, pa.int64()))
    )


def _find_best_match(
    item: np.ndarray, text: np.ndarray, starts: np.ndarray
) -> tuple[int, int, int]:
    """Return the best alignment among the candidate passages, each padded by the item's length."""
    best = (0, 0, 0)
    for cluster in np.split(
        starts, np.flatnonzero(np.diff(starts) > 3 * len(item)) + 1
    ):
        offset = max(int(cluster[0]) - len(item), 0)
        score, start, end = find_best_alignment(
            item, text[offset : cluster[-1] + 2 * len(item)]
        )
        if score > best[0]:
            best = (score, offset + start, offset + end)
    return best
