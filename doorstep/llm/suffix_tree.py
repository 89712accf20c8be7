"""Score text with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root is a unigram model. Every other state is a context that extends its parent by one earlier
word, and is retained only if its predictions differ significantly. Each token is scored in the
longest state that is a suffix of the preceding words.

Spark counts n-grams one length at a time over all training text and tests their contexts. An
n-gram can be frequent only if both of its (n-1)-grams are, so tasks prune most other candidates
with a Bloom filter before the shuffle, and encode common words as their ranks. The tree is
unbounded in size and remains a DataFrame: tasks cache its most frequent words and n-grams, and the
rest are partitioned by hash. Each block of texts requests every uncached n-gram it needs once, then
aggregates its scores from the responses.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from doorstep.functions.sql import literal, aliased_columns
from doorstep.llm.bloom import BloomFilter
from doorstep.llm.corpus import select_id_and_text
from doorstep.llm.lists import RaggedArray
from doorstep.llm.varints import pack, pack_deltas, unpack, unpack_deltas
from doorstep.llm.words import tokenize_and_hash, iter_chunk_slices, iter_chunks
from doorstep.operators.frames import tasks_for, union_all
from doorstep.operators.joins import lookup_join
from doorstep.sources.scratch import materialize

# Sentinel hash for the end of a text. It is also the context of a text's first word.
_END_TOKEN = 0x6A09E667F3BCC908
# Pseudocount added to each token's count at the root.
_ROOT_SMOOTHING = 0.5
_COUNT_BATCH_SIZE = 4_000_000
# Hashes are shuffled as arrays, one row per batch and bucket. Several buckets per task reduce skew.
_BUCKETS_PER_TASK = 8
# Flush a block once its partial sums and pending n-gram lookups use this much memory.
_BLOCK_BYTES = 16 << 20
_EMPTY_VOCABULARY = pd.Index([], np.int64)
_SCORE_TERMS = ("known", "base", "gain", "depth")


@dataclass(frozen=True)
class TreeSettings:
    """Settings for fitting a suffix tree.

    Attributes:
        max_depth: Maximum number of words in a context.
        min_count: Minimum number of times a word must follow a context to get its own estimate,
            regardless of corpus size. The remaining probability mass is divided among all other
            words in proportion to their probabilities under the parent context.
        smoothing: Number of pseudocounts from the parent distribution added to a context's counts.
        significance: Significance level of the G-test that compares a context with its parent.
        carried_words: Maximum number of words, and of n-grams of each length, cached in each task.
            Does not affect results.
        max_filter_bytes: Maximum size of a Bloom filter. Does not affect results.
    """

    max_depth: int = 3
    min_count: int = 8
    smoothing: float = 8.0
    significance: float = 1e-6
    carried_words: int = 500_000
    max_filter_bytes: int = 8 << 20


@dataclass(frozen=True)
class _NgramCache:
    """A tree's most frequent n-grams, plus a Bloom filter over the hashes of the uncached ones."""

    values: pd.Index
    terms: dict[str, np.ndarray]
    others: BloomFilter


@dataclass(frozen=True)
class SuffixTree:
    """A fitted probabilistic suffix tree.

    Text is split on ASCII whitespace, ASCII-lowercased and terminated with an end token.

    Each step from a state to a longer one multiplies a token's probability by a factor. A text's
    log probability is therefore a sum over its n-grams, which can be looked up independently.

    Attributes:
        tokens: Number of training tokens.
        root_total: ``tokens`` plus the root's pseudocounts, including one for all unseen words.
        grams: ``value`` (a hash), ``length`` and ``n`` for every word, state, and pair of a state
            and a frequent next word. Each occurrence contributes four terms to its text: ``known``
            (1 for a word), ``base`` (a word's log10 probability relative to an unseen word),
            ``gain`` (the tree's log10 probability relative to the root) and ``depth`` (1 for a
            state).
    """

    tokens: int
    root_total: float
    grams: DataFrame
    settings: TreeSettings

    def states_by_depth(self) -> list[int]:
        """Return the number of retained contexts of each length, from 1 to ``max_depth``."""
        state_counts = dict(
            self.grams.where("depth > 0").groupBy("length").count().collect()
        )
        return [
            state_counts.get(length, 0)
            for length in range(1, self.settings.max_depth + 1)
        ]

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full text of each document.

        Null text is treated as empty, and duplicate rows get the same score. Ids may be null or
        duplicated, other columns are ignored, and empty input produces empty output.

        Returns:
            One row per input row with ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in
            training), ``mean_depth`` (of the states used), and the text's log10 probability under
            the root alone (``base_score``) and under the full tree (``score``).
        """
        (cache, uncached), max_depth = (
            _split_frequent_ngrams(self.grams, self.settings),
            self.settings.max_depth,
        )
        texts = select_id_and_text(docs)
        tasks = max(
            tasks_for(docs.sparkSession, uncached.count()), texts.rdd.getNumPartitions()
        )
        buckets = _BUCKETS_PER_TASK * tasks

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matches = (
                _match_suffixes(chunk, cache, max_depth)
                for chunk in iter_chunks(batches)
            )
            for block_id, block in enumerate(
                _coalesce_batches(matches), TaskContext.get().partitionId() << 32
            ):
                yield from _build_text_and_request_rows(
                    block, block_id, buckets
                ).to_batches()

        schema = "doc_id bigint, n_tokens bigint, " + ", ".join(
            f"{term} double" for term in _SCORE_TERMS
        )
        partial_results = materialize(
            texts.mapInArrow(
                score_partition,
                f"{schema}, places binary, bucket bigint, asked binary, block bigint",
            ),
            "walks",
        )
        requests = partial_results.where("bucket IS NOT NULL").select(
            "block", "bucket", "asked"
        )
        partial_scores, responses = (
            df.repartition(tasks, "block").groupBy("block")
            for df in (
                partial_results.where("bucket IS NULL").drop("bucket", "asked"),
                _look_up(requests, uncached, tasks, buckets),
            )
        )
        totals = partial_scores.cogroup(responses).applyInArrow(
            _merge_lookup_results, schema
        )
        oov_log_prob = literal(math.log10(_ROOT_SMOOTHING / self.root_total))
        return totals.selectExpr(
            "doc_id",
            "n_tokens",
            "bigint(known) AS n_known",
            "depth / n_tokens AS mean_depth",
            f"n_tokens * {oov_log_prob} + base AS base_score",
            f"n_tokens * {oov_log_prob} + base + gain AS score",
        )


def fit_suffix_tree(
    train_df: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Fit a tree on the ``text`` column. If the input is empty, every token gets probability 1."""
    texts = train_df.select("text")
    is_frequent = f"n >= {settings.min_count}"
    vocabulary = materialize(
        _count_ngrams(texts, []).selectExpr("word AS value", "n"), "vocabulary"
    )
    vocab_size, n_tokens = vocabulary.selectExpr("count(*)", "nvl(sum(n), 0)").first()
    root_total = n_tokens + _ROOT_SMOOTHING * (vocab_size + 1)
    pseudocount = literal(_ROOT_SMOOTHING)

    level = vocabulary.where(is_frequent).selectExpr(
        "*",
        "0L AS shorter",
        f"(n + {pseudocount}) / {literal(root_total)} AS probability",
    )
    root = _select_ngram_columns(
        vocabulary, "value", 1, "n", known="1", base=f"log10(1 + n / {pseudocount})"
    )
    top_words = _collect_top_words(root.where(is_frequent), settings.carried_words)
    levels, filters = [], []
    for _ in range(settings.max_depth):
        filters = [*filters, BloomFilter.of(level, "value", settings.max_filter_bytes)]
        pairs = materialize(
            _count_ngrams(texts, filters, top_words, n_tokens, settings.min_count),
            "pairs",
        )
        level = materialize(
            _smooth_probabilities(pairs, level, settings.smoothing), "level"
        )
        levels.append(level)

    grams = (
        union_all([root, *_prune_levels(levels, settings)])
        .groupBy("value")
        .agg(
            *aliased_columns(
                length="min(length)",
                n="max(n)",
                **{term: f"sum({term})" for term in _SCORE_TERMS},
            )
        )
    )
    return SuffixTree(n_tokens, root_total, materialize(grams, "tree"), settings)


def _tokenize(texts: pa.Array) -> RaggedArray:
    words = tokenize_and_hash(texts)
    return RaggedArray.of_sizes(
        np.insert(words.values, words.offsets[1:], _END_TOKEN), words.sizes + 1
    )


def _hash_pair(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Extend a context's cyclic polynomial hash by one word. The empty context hashes to 0."""
    return (context << 1 | context >> 63 & 1) ^ word


def _hash_pair_sql(context: str, word: str) -> str:
    return f"(shiftleft({context}, 1) | shiftrightunsigned({context}, 63)) ^ {word}"


def _descend(
    tokens: RaggedArray, max_depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth from 0, yield each token's context hash and whether it lies within its text."""
    position = np.arange(len(tokens.values)) - np.repeat(
        tokens.offsets[:-1], tokens.sizes
    )
    contexts = np.zeros_like(tokens.values)
    for depth in range(max_depth + 1):
        yield contexts, position >= depth - 1
        contexts = np.roll(_hash_pair(contexts, tokens.values), 1)


def _generate_candidates(tokens: RaggedArray, filters: list[BloomFilter]) -> np.ndarray:
    """Return the next level's n-grams whose sub-n-grams may all be frequent, one per column."""
    *shorter_contexts, (_, in_bounds) = _descend(tokens, len(filters))
    maybe_frequent = np.ones(len(in_bounds), bool)
    for (contexts, _), bloom_filter in zip(shorter_contexts, filters, strict=True):
        indices = np.flatnonzero(maybe_frequent)
        maybe_frequent[indices] = bloom_filter.passes(
            _hash_pair(contexts[indices], tokens.values[indices])
        )
        maybe_frequent &= np.roll(maybe_frequent, 1)
    indices = np.flatnonzero(in_bounds & maybe_frequent)
    return np.stack(
        [tokens.values[indices - lag] for lag in range(len(filters), -1, -1)]
    )


def _sum_ngram_counts(
    words: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams (columns of ``words``) and the total count of each."""
    hashes = reduce(_hash_pair, words)
    order = np.argsort(hashes)
    hashes = hashes[order]
    group_starts = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    return words.take(order[group_starts], axis=1), np.add.reduceat(
        counts[order], group_starts
    )


def _group_by_bucket(
    hashes: np.ndarray, buckets: int
) -> tuple[np.ndarray, RaggedArray]:
    """Return the non-empty bucket ids and the indices of each bucket's hashes, in input order."""
    bucket_ids = (hashes % buckets).astype(np.min_scalar_type(buckets))
    sizes = np.bincount(bucket_ids)
    used_buckets = np.flatnonzero(sizes)
    return used_buckets, RaggedArray.of_sizes(
        np.argsort(bucket_ids, kind="stable"), sizes[used_buckets]
    )


def _pack_ngram_counts(
    buffer: list[np.ndarray], top_words: pd.Index, buckets: int
) -> pa.RecordBatch:
    """Pre-aggregate buffered n-grams and pack their words and counts into one row per bucket."""
    words = np.concatenate(buffer, axis=1)
    words, counts = _sum_ngram_counts(words, np.ones(words.shape[1], np.int64))
    used_buckets, indices = _group_by_bucket(reduce(_hash_pair, words), buckets)
    for word_row in words:
        ranks = top_words.get_indexer(word_row)
        np.copyto(word_row, ranks, where=ranks >= 0)
    records = np.stack([*words, counts], axis=1).take(indices.values, axis=0)
    packed = pack(RaggedArray(records.ravel(), indices.offsets * records.shape[1]))
    return pa.record_batch({"bucket": used_buckets, "counts": packed})


def _count_ngrams(
    texts: DataFrame,
    filters: list[BloomFilter],
    top_words: pd.Index = _EMPTY_VOCABULARY,
    n_tokens: int = 0,
    min_count: int = 1,
) -> DataFrame:
    """Count candidate (``context``, ``word``) pairs as ``n``. Contexts have one word per filter.

    Args:
        top_words: Words encoded as their ranks for the shuffle. Other words keep their hashes,
            which are no more likely to collide with a rank than with the hash of a top word.
        n_tokens: Total number of tokens, if known. Used to bound the bucket size.
    """
    tasks = max(texts.rdd.getNumPartitions(), 1)
    buckets = (
        tasks_for(texts.sparkSession, n_tokens)
        if n_tokens
        else _BUCKETS_PER_TASK * tasks
    )
    length = len(filters) + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for chunk in iter_chunks(batches):
            buffer.append(_generate_candidates(_tokenize(chunk["text"]), filters))
            buffer_size += buffer[-1].size + buffer[-1].shape[1]
            if buffer_size >= _COUNT_BATCH_SIZE:
                yield _pack_ngram_counts(buffer, top_words, buckets)
                buffer, buffer_size = [], 0
        if buffer:
            yield _pack_ngram_counts(buffer, top_words, buckets)

    def merge_counts(bucket: pa.Table) -> pa.Table:
        unpacked = unpack(bucket["counts"]).reshape(-1, length + 1).T
        words = unpacked[:-1].copy()
        is_rank = (words >= 0) & (words < len(top_words))
        words[is_rank] = top_words.to_numpy()[words[is_rank]]
        words, counts = _sum_ngram_counts(words, unpacked[-1])
        *context_words, word = words[:, counts >= min_count]
        context = reduce(_hash_pair, context_words, np.zeros_like(word))
        return pa.table(
            {"context": context, "word": word, "n": counts[counts >= min_count]}
        )

    partial_counts = texts.mapInArrow(count_partition, "bucket bigint, counts binary")
    return partial_counts.groupBy("bucket").applyInArrow(
        merge_counts, "context bigint, word bigint, n bigint"
    )


def _smooth_probabilities(
    pairs: DataFrame, above: DataFrame, smoothing: float
) -> DataFrame:
    """Add each pair's smoothed word ``probability`` and its ``prior`` under the parent context.

    ``above`` is the previous tree level. In the output, ``seen`` is the context's count and
    ``shorter`` is the hash of the pair without its first word.
    """
    contexts = above.selectExpr("value AS context", "n AS seen", "shorter AS parent")
    priors = above.selectExpr("value AS shorter", "probability AS prior")
    with_context = lookup_join(pairs, contexts, "context", how="inner").selectExpr(
        "* EXCEPT (word)",
        f"{_hash_pair_sql('context', 'word')} AS value",
        f"{_hash_pair_sql('parent', 'word')} AS shorter",
    )
    weight = literal(float(smoothing))
    return lookup_join(with_context, priors, "shorter", how="inner").selectExpr(
        "*", f"(n + {weight} * prior) / (seen + {weight}) AS probability"
    )


def _test_context_divergence(level: DataFrame, settings: TreeSettings) -> DataFrame:
    """G-test each context against its parent and compute the backoff gain for words with no pair."""
    context_stats = level.groupBy("context", "parent", "seen").agg(
        *aliased_columns(
            other_count="seen - sum(n)",
            other_prior="greatest(1 - sum(prior), 1e-15)",
            divergence="sum(n * ln(n / (seen * prior)))",
            freedom="count(*)",
        )
    )
    weight = literal(float(settings.smoothing))
    neg_log_alpha = literal(-math.log(settings.significance))
    # Under the null hypothesis, 2 * count * KL(context || parent) is chi-squared distributed. The
    # threshold is the tail bound from Laurent and Massart (2000).
    divergence = (
        "divergence + other_count * ln(greatest(other_count, 1) / (seen * other_prior))"
    )
    threshold = f"freedom + 2 * sqrt(freedom * {neg_log_alpha}) + 2 * {neg_log_alpha}"
    return context_stats.selectExpr(
        "context",
        "parent",
        "seen",
        f"log10((other_count / other_prior + {weight}) / (seen + {weight})) AS other_gain",
        f"2 * ({divergence}) > {threshold} AS differs",
    )


def _prune_levels(
    levels: list[DataFrame], settings: TreeSettings
) -> Iterator[DataFrame]:
    """Yield rows for retained states and their pairs. A state's suffixes are always retained."""
    states = None
    for depth, level in reversed(list(enumerate(levels, 1))):
        contexts = _test_context_divergence(level, settings)
        keep_condition = "differs"
        if states is not None:
            parents = states.selectExpr(
                "parent AS context", "true AS is_parent"
            ).distinct()
            contexts = contexts.join(parents, "context", "left")
            keep_condition = "differs OR is_parent"
        states = materialize(contexts.where(keep_condition), "states")
        yield _select_ngram_columns(
            states, "context", depth, "seen", gain="other_gain", depth="1"
        )
        pairs = lookup_join(
            level, states.select("context", "other_gain"), "context", how="inner"
        )
        yield _select_ngram_columns(
            pairs,
            "value",
            depth + 1,
            "n",
            gain="log10(probability / prior) - other_gain",
        )


def _select_ngram_columns(
    rows: DataFrame, value: str, length: int, n: str, **terms: str
) -> DataFrame:
    columns = {term: f"double({terms.get(term, 0)})" for term in _SCORE_TERMS}
    return rows.select(
        *aliased_columns(value=value, length=str(length), n=n, **columns)
    )


def _frequent_ngram_predicate(grams: DataFrame, most: int) -> str:
    """Build a SQL predicate for up to ``most`` rows per length, using power-of-two count cutoffs."""
    histogram = grams.groupBy(
        "length", *aliased_columns(least="shiftleft(1L, length(bin(n)) - 1)")
    ).count()
    totals, predicates = {}, {}
    for length, lower_bound, count in sorted(histogram.collect(), reverse=True):
        totals[length] = totals.get(length, 0) + count
        if totals[length] <= most:
            predicates[length] = f"length = {length} AND n >= {lower_bound}"
    return " OR ".join(predicates.values()) or "false"


def _collect_top_words(words: DataFrame, most: int) -> pd.Index:
    """Collect the hashes of the most frequent words, sorted by descending count."""
    table = (
        words.where(_frequent_ngram_predicate(words, most))
        .select("value", "n")
        .toArrow()
    )
    return pd.Index(table.sort_by([("n", "descending")])["value"].to_numpy())


def _split_frequent_ngrams(
    grams: DataFrame, settings: TreeSettings
) -> tuple[_NgramCache, DataFrame]:
    """Return a cache of the most frequent n-grams of each length and a DataFrame of the rest."""
    is_cached = _frequent_ngram_predicate(grams, settings.carried_words)
    columns = (
        "value",
        "tinyint(known) AS known",
        "base",
        "gain",
        "tinyint(depth) AS depth",
    )
    table = grams.where(is_cached).selectExpr(*columns).toArrow()
    uncached = grams.where(f"NOT ({is_cached})").selectExpr(*columns)
    cache = _NgramCache(
        pd.Index(table["value"].to_numpy()),
        {term: table[term].to_numpy() for term in _SCORE_TERMS},
        BloomFilter.of(uncached, "value", settings.max_filter_bytes),
    )
    return cache, uncached


def _match_suffixes(
    chunk: pa.RecordBatch, cache: _NgramCache, max_depth: int
) -> pa.RecordBatch:
    """Sum each text's cached score terms and list its possible uncached matches in ``others``.

    The tree contains every suffix of its n-grams, so traversal stops at a token's first missing one.
    """
    tokens = _tokenize(chunk["text"])
    shape = (len(tokens.values), max_depth + 1)
    offsets = tokens.offsets * (max_depth + 1)
    hashes = np.empty(shape, np.int64)
    cache_rows = np.full(shape, -1)
    needs_lookup = np.zeros(shape, bool)
    active = np.arange(len(tokens.values))
    for depth, (contexts, in_bounds) in enumerate(_descend(tokens, max_depth)):
        active = active[in_bounds[active]]
        hashes[active, depth] = grams = _hash_pair(
            contexts[active], tokens.values[active]
        )
        cache_rows[active, depth] = indices = cache.values.get_indexer(grams)
        needs_lookup[active, depth] = lookup_mask = (indices < 0) & cache.others.passes(
            grams
        )
        active = active[(indices >= 0) | lookup_mask]
    cache_hits = RaggedArray(cache_rows.ravel(), offsets).where(cache_rows.ravel() >= 0)
    return pa.record_batch(
        {
            # Copy the ids, because a slice would keep the whole text batch in memory.
            "doc_id": chunk["doc_id"].take(np.arange(len(chunk))),
            "n_tokens": tokens.sizes,
            "others": RaggedArray(hashes.ravel(), offsets)
            .where(needs_lookup.ravel())
            .to_arrow(),
            **{
                term: cache_hits.sums(cache.terms[term][cache_hits.values])
                for term in _SCORE_TERMS
            },
        }
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffer_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffer_bytes += batch.nbytes
        if buffer_bytes >= _BLOCK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _range_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Assign hashes to equal-width range buckets, preserving their sort order."""
    return (hashes >> 32) * buckets >> 32


def _range_bucket_sql(value: str, buckets: int) -> str:
    return f"shiftright(shiftright({value}, 32) * {buckets}, 32)"


def _build_text_and_request_rows(
    block: pa.Table, number: int, buckets: int
) -> pa.Table:
    """Build one row per text in a block and one lookup request per ``bucket`` that it needs.

    The hashes in ``others`` are deduplicated, sorted and requested in ``asked``. Each text stores
    its indices into that sorted list in ``places``.
    """
    uncached = RaggedArray.from_arrow(block["others"])
    lookup_keys, indices = np.unique(uncached.values, return_inverse=True)
    sort_offsets = uncached.owners() * len(lookup_keys)
    indices = RaggedArray(
        np.sort(sort_offsets + indices) - sort_offsets, uncached.offsets
    )
    texts = block.drop_columns("others").append_column("places", pack_deltas(indices))
    used_buckets, sizes = np.unique(
        _range_bucket(lookup_keys, buckets), return_counts=True
    )
    requests = pa.table(
        {
            "bucket": used_buckets,
            "asked": pack_deltas(RaggedArray.of_sizes(lookup_keys, sizes)),
        }
    )
    rows = pa.concat_tables([texts, requests], promote_options="default")
    return rows.append_column("block", pa.repeat(number, len(rows)))


def _look_up(
    requests: DataFrame, grams: DataFrame, tasks: int, buckets: int
) -> DataFrame:
    """Return one response per request, with the score terms of the n-grams in ``asked``.

    Most terms are zero and are omitted. ``present`` is a bitmask of each n-gram's nonzero terms.

    Each task holds a bounded shard of the table and streams the requests for that shard, so a hot
    key requested by many blocks uses no more memory than any other n-gram.
    """
    bucketed_grams = grams.selectExpr(
        f"{_range_bucket_sql('value', buckets)} AS bucket", "*", "X'' AS asked"
    )
    partitioned = union_all([bucketed_grams, requests]).repartition(tasks, "bucket")
    term_fields = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in grams.select(*_SCORE_TERMS).dtypes
    )
    schema = f"block bigint, bucket bigint, present binary, {term_fields}"
    return partitioned.sortWithinPartitions(partitioned["value"].isNull()).mapInArrow(
        _serve_lookup_requests, schema
    )


def _serve_lookup_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Load a partition's n-grams, which are sorted first, then serve its requests batch by batch."""
    gram_batches, requests = [], []
    for batch in batches:
        gram_count = len(batch) - batch["value"].null_count
        gram_batches.append(batch[:gram_count].select(["value", *_SCORE_TERMS]))
        if gram_count < len(batch):
            requests = chain([batch[gram_count:]], batches)
            break
    if not requests:
        return
    shard = pa.Table.from_batches(gram_batches)
    hash_index = pd.Index(shard["value"].to_numpy())
    # N-grams missing from the shard get index -1, which selects the zero padding at the end.
    terms = {term: np.pad(shard[term].to_numpy(), (0, 1)) for term in _SCORE_TERMS}
    bitmasks = sum((terms[term] != 0) << bit for bit, term in enumerate(_SCORE_TERMS))
    for batch in requests:
        for rows in iter_chunk_slices(batch["asked"]):
            lookup_keys = unpack_deltas(batch["asked"][rows])
            indices = hash_index.get_indexer(lookup_keys.values)
            results = {
                term: RaggedArray(terms[term][indices], lookup_keys.offsets)
                for term in _SCORE_TERMS
            }
            yield pa.record_batch(
                {
                    "block": batch["block"][rows],
                    "bucket": batch["bucket"][rows],
                    "present": pack(
                        RaggedArray(bitmasks[indices], lookup_keys.offsets)
                    ),
                    **{
                        term: scores.where(scores.values != 0).to_arrow()
                        for term, scores in results.items()
                    },
                }
            )


def _merge_lookup_results(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Add a block's lookup responses to the partial sums of its texts."""
    indices = unpack_deltas(texts["places"])
    answers = answers.sort_by("bucket")
    bitmasks, totals = unpack(answers["present"]), {}
    for bit, term in enumerate(_SCORE_TERMS):
        term_values = np.zeros(len(bitmasks))
        term_values[bitmasks >> bit & 1 == 1] = RaggedArray.from_arrow(
            answers[term]
        ).values
        totals[term] = texts[term].to_numpy() + indices.sums(
            term_values[indices.values]
        )
    return pa.table(
        {"doc_id": texts["doc_id"], "n_tokens": texts["n_tokens"], **totals}
    )
