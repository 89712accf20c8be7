"""Mix sources by target weight, with exact word counts. No Python runs on the executors.

Each document gets a pseudorandom hash key. A source's documents are partitioned into key ranges and
sorted within each, and the range totals convert per-range running sums into per-source ones. Each
source is read in that order, over multiple epochs if needed, until its word budget is reached. A
task holds at most one key range of a source at a time.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, xxhash64

from doorstep.functions.sql import array_of, literal, map_lookup, aliased_columns
from doorstep.operators.joins import lookup_join
from doorstep.operators.sequences import number_rows
from doorstep.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_RANGES_PER_PARTITION = 4
_WORD_COUNT = r"bigint(nvl(regexp_count(text, r'\S+'), 0))"


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to take from each document, summed over all epochs.

    A document's size is its word count, split on ASCII whitespace, or 0 for null text. Each source
    contributes exactly its rounded target, which may require truncating one document. A null source
    is treated like any other source. Duplicate rows are treated as separate documents. The result
    depends on the seed, but not on row order or partitioning. Empty input gives an empty
    result.

    Args:
        docs: ``doc_id``, ``text``, ``source`` and any other columns.
        weights: A mapping from source to weight, where unlisted sources get 0, or a sequence that
            is assigned cyclically to the sources in code point order, nulls last.
        share: Size of the mix, as a fraction of the total word count.
        max_epochs: Caps each target at this multiple of its source's size. Any shortfall is
            redistributed to the other sources by weight.

    Returns:
        One row per input row: ``document`` (a struct of its columns), ``size``, ``source_size``,
        ``target`` (for its source), ``offset`` (preceding words in the source) and ``taken``.
    """
    num_ranges = _RANGES_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    keyed = docs.select(
        struct("*").alias("document"),
        # Null-safe join key: structs compare equal even if their fields are null.
        struct("source").alias("origin"),
        xxhash64(lit(seed), "doc_id", "text").alias("key"),
        expr(_WORD_COUNT).alias("size"),
    ).selectExpr("*", f"shiftright(key, {64 - num_ranges.bit_length()}) AS key_range")

    range_totals = keyed.groupBy("origin", "key_range").agg(
        *aliased_columns(words="sum(size)")
    )
    range_totals = materialize(range_totals, "range-totals")
    range_starts = range_totals.selectExpr(
        "origin",
        "key_range",
        "sum(words) OVER (PARTITION BY origin ORDER BY key_range) - words AS range_start",
    )
    range_metadata = lookup_join(
        range_starts,
        _compute_source_targets(range_totals, weights, share, max_epochs),
        "origin",
    )

    range_window = "PARTITION BY origin, key_range ORDER BY key, document.doc_id"
    with_offsets = keyed.join(range_metadata, ["origin", "key_range"]).selectExpr(
        "*",
        f"range_start + sum(size) OVER ({range_window} ROWS UNBOUNDED PRECEDING) - size AS offset",
        "bigint(round(target)) AS budget",
        "greatest(source_size, 1) AS epoch_size",
    )
    partial_epoch_words = "least(greatest(budget % epoch_size - offset, 0), size)"
    return with_offsets.selectExpr(
        "document",
        "size",
        "source_size",
        "target",
        "offset",
        f"(budget DIV epoch_size) * size + {partial_epoch_words} AS taken",
    )


def expand_mix(mix: DataFrame) -> DataFrame:
    """Expand the output of ``mix_sources`` to one row per document for each epoch that includes it.

    The document that crosses the budget is truncated to fit. Documents with no words are dropped.

    Returns:
        The document columns, plus zero-based ``epoch``, ``n_words`` and ``progress`` (the fraction
        of the source's target that precedes the row; sorting by it interleaves sources evenly).
        These three overwrite any input columns with the same names.
    """
    exploded = mix.where("taken > 0").selectExpr(
        "*", "explode(sequence(0, (taken - 1) DIV size)) AS epoch"
    )
    truncated_text = r"array_join(slice(split(document.text, r'(?<=\S)(?=\s)'), 1, int(n_words)), '')"
    with_word_counts = exploded.selectExpr(
        "*", "least(taken - epoch * size, size) AS n_words"
    )
    document = (
        col("document")
        .withField("text", expr(f"IF(n_words = size, document.text, {truncated_text})"))
        .withField("epoch", col("epoch"))
        .withField("n_words", col("n_words"))
        .withField("progress", expr("(epoch * source_size + offset) / target"))
    )
    return with_word_counts.select(document.alias("document")).select("document.*")


def _compute_source_targets(
    range_totals: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Compute source sizes and targets by water-filling until no more sources reach their cap."""
    source_sizes = range_totals.groupBy("origin").agg(
        *aliased_columns(source_size="sum(words)")
    )
    sources = materialize(_with_weights(source_sizes, weights), "sources")
    max_words = f"{max_epochs} * source_size"
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = f"{max_words} <= weight * {literal(words_per_weight)}"
        num_capped, remaining_words, remaining_weight = sources.selectExpr(
            f"count_if({is_capped})",
            f"{literal(float(share))} * sum(source_size) - sum(IF({is_capped}, {max_words}, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if num_capped <= prev_num_capped or not remaining_weight:
            target = f"least(double({max_words}), weight * {literal(words_per_weight)}) AS target"
            return sources.selectExpr("origin", "source_size", target)
        words_per_weight = remaining_words / remaining_weight
        prev_num_capped = num_capped


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    is_mapping = isinstance(weights, Mapping)
    if min(weights.values() if is_mapping else weights, default=-1) < 0:
        raise ValueError("There must be at least one weight, and none below 0")
    if is_mapping:
        weight_lookup = map_lookup(
            "origin.source", {name: float(w) for name, w in weights.items()}, 0.0
        )
        weight = f"IF(origin.source IS NULL, {literal(float(weights.get(None, 0)))}, {weight_lookup})"
        return sources.selectExpr("*", f"{weight} AS weight")
    with_sort_keys = sources.selectExpr(
        "*", "origin.source IS NULL AS is_last", "origin.source AS name"
    )
    weight = f"{array_of(map(float, weights))}[int((position - 1) % {len(weights)})]"
    ranked = number_rows(with_sort_keys, [], ["is_last", "name"])
    return ranked.selectExpr("origin", "source_size", f"{weight} AS weight")
