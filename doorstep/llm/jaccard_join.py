"""Exact Jaccard similarity self-join on word shingles, implemented as a metric-space join.

Identical shingle sets are deduplicated, and sets that provably have no match are pruned. The rest
are partitioned into regions around pivots (``set_regions``), and each task joins its region by
partitioning it further (``voronoi``). Shingles and sets are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from doorstep.functions.sql import aliased_columns
from doorstep.llm.components import connected_components, label_local_components
from doorstep.llm.corpus import (
    DOC_TYPE,
    broadcast_if_small,
    document_key,
    semi_join_docs,
    anti_join_docs,
)
from doorstep.llm.lists import RaggedArray
from doorstep.llm.set_regions import TaskSize, partition_regions, assign_initial_regions
from doorstep.llm.voronoi import find_similar_pairs, intersection_and_union_sizes
from doorstep.llm.words import iter_chunks, mix64, shingle_sets
from doorstep.operators.frames import union_all
from doorstep.operators.joins import lookup_join
from doorstep.sources.scratch import materialize


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold_percent``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle
    size forms a single shingle. Rows with no words, null text or a null id are never linked.
    Duplicate rows and rows that share an id are treated as separate documents. Other columns are
    ignored, and empty input gives empty results.

    Attributes:
        membership: One row per input row, with its key ``doc``, its shingle set's ``size``, and a
            ``set_key`` shared by rows with the same set (null if the row can't be linked).
    """

    def __init__(
        self,
        docs: DataFrame,
        words: int = 5,
        threshold_percent: int = 80,
        task: TaskSize = TaskSize(),
    ):
        if not 0 < threshold_percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")
        self._docs = docs
        self._percent = threshold_percent
        self._task = task
        self.membership = materialize(
            _build_shingle_sets(docs, words, 0.0).drop("shingles"), "membership"
        )
        self._classes = materialize(self._classify(words), "classes")
        candidates = self._classes.where("NOT is_lonely")
        self._sets = materialize(
            _build_shingle_sets(semi_join_docs(docs, candidates), words, 1.0).drop(
                "doc"
            ),
            "sets",
        )
        # Only duplicate rows produce the same set twice here, so most inputs skip this shuffle.
        if self._sets.count() > candidates.count():
            self._sets = materialize(self._sets.dropDuplicates(["set_key"]), "sets")

    def pairs(self) -> DataFrame:
        """Return each linked pair of distinct sets once. ``membership`` maps sets to documents.

        Returns:
            ``set_a``, ``set_b``, ``similarity``, and each set's minimum id, ``doc_a`` and ``doc_b``.
        """
        threshold_percent = self._percent

        def list_pairs(tile: pa.Table) -> pa.Table:
            keys, left, right, similarity = _join_tile(
                tile.sort_by("set_key"), threshold_percent
            )
            return pa.table(
                {"set_a": keys[left], "set_b": keys[right], "similarity": similarity}
            )

        schema = "set_a bigint, set_b bigint, similarity double"
        pairs, _ = self._join_regions(list_pairs, schema, core_percent=math.inf)
        for side in "ab":
            doc_ids = self._classes.selectExpr(
                f"set_key AS set_{side}", f"doc.doc_id AS doc_{side}"
            )
            pairs = lookup_join(pairs, doc_ids, f"set_{side}")
        return pairs

    def groups(self) -> DataFrame:
        """Assign each input row to a component. Links are counted within tasks, never emitted.

        Returns:
            ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected component,
            or its own if unlinked) and ``n_links`` (directly linked rows, including duplicates).
        """
        return self._grouped(core_percent=(100 + self._percent) / 2).selectExpr(
            "doc.doc_id",
            "size AS n_shingles",
            "first.doc_id AS component_id",
            "n_links",
        )

    def survivors(self) -> DataFrame:
        """Deduplicate the input, keeping the row with the smallest id in each component."""
        # Link counts aren't needed, so sets linked to a pivot can skip pairwise comparison.
        grouped = self._grouped(core_percent=self._percent).where("set_key IS NOT NULL")
        decisions = grouped.groupBy("doc").agg(
            *aliased_columns(stays="any(doc = first)", rows="count(*)")
        )
        duplicates = materialize(decisions.where("NOT stays OR rows > 1"), "duplicates")
        unaffected_docs = anti_join_docs(self._docs, duplicates)
        keys_to_dedupe = duplicates.where("stays")
        if keys_to_dedupe.isEmpty():
            return unaffected_docs
        dedupe_aggs = aliased_columns(row="min_by(struct(*), to_json(struct(*)))")
        deduplicated = (
            semi_join_docs(self._docs, keys_to_dedupe)
            .groupBy("doc_id", "text")
            .agg(*dedupe_aggs)
        )
        return unaffected_docs.union(deduplicated.select("row.*"))

    def _classify(self, words: int) -> DataFrame:
        """Return each distinct shingle set with its first document and its row count.

        A set is flagged ``is_lonely`` if too many of its shingles are unique to it for any match
        to reach the threshold. Proving this only requires a fixed fraction of the hash range,
        slightly larger than the allowed mismatch. Sets that can't be pruned proceed to the join.
        """
        hash_fraction = 1.5 * (1 - self._percent / 100)
        unique_shingle_counts = (
            _build_shingle_sets(self._docs, words, min(max(hash_fraction, 0.05), 1.0))
            .selectExpr("set_key", "explode(shingles) AS shingle")
            .groupBy("shingle")
            .agg(*aliased_columns(set_key="min(set_key)", last_holder="max(set_key)"))
            .where("set_key = last_holder")
            .groupBy("set_key")
            .agg(*aliased_columns(private="count(*)"))
        )
        distinct_sets = (
            self.membership.where("set_key IS NOT NULL")
            .groupBy("set_key")
            .agg(*aliased_columns(doc="min(doc)", copies="count(*)", size="max(size)"))
        )
        is_isolated = (
            f"100 * (size - nvl(private, 0)) < {self._percent} * size AS is_lonely"
        )
        joined = distinct_sets.join(unique_shingle_counts, "set_key", "left")
        return joined.selectExpr("set_key", "doc", "copies", is_isolated)

    def _join_regions(
        self,
        join_tile: Callable[[pa.Table], pa.Table],
        schema: str,
        core_percent: float,
    ) -> tuple[DataFrame, DataFrame]:
        """Apply ``join_tile`` to every tile, and return its output and the regions' core members."""
        members = assign_initial_regions(self._sets, self._percent)
        tiles, cores = partition_regions(
            members, self._sets, self._percent, core_percent, self._task
        )
        candidates = self._classes.where("NOT is_lonely")
        copy_counts = broadcast_if_small(candidates.select("set_key", "copies"))
        tile_sets = lookup_join(
            lookup_join(tiles, copy_counts, "set_key"),
            self._sets,
            "set_key",
            how="inner",
        )
        joined = tile_sets.groupBy("tile").applyInArrow(join_tile, schema)
        return joined, lookup_join(cores, copy_counts, "set_key")

    def _grouped(self, core_percent: float) -> DataFrame:
        """Return ``membership`` with each row's ``n_links`` and its component's ``first`` document.

        All sets in a core are treated as pairwise linked. The triangle inequality guarantees this
        if they are within half the maximum link distance of their pivot.
        """
        threshold_percent = self._percent

        def count_links(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("set_key")
            keys, left, right, _ = _join_tile(tile, threshold_percent)
            copy_counts = tile["copies"].to_numpy()
            link_counts = np.zeros(len(tile), np.int64)
            np.add.at(link_counts, left, copy_counts[right])
            np.add.at(link_counts, right, copy_counts[left])
            root_keys = keys[label_local_components(len(tile), left, right)]
            return pa.table(
                {"set_key": keys, "anchor": root_keys, "links": link_counts}
            ).filter(link_counts > 0)

        schema = "set_key bigint, anchor bigint, links bigint"
        tile_links, cores = self._join_regions(count_links, schema, core_percent)
        core_sizes = cores.groupBy("region").agg(*aliased_columns(total="sum(copies)"))
        core_links = lookup_join(cores, core_sizes, "region").selectExpr(
            "set_key", "anchor", "total - copies AS links"
        )
        links = materialize(union_all([tile_links, core_links]), "links")
        components = connected_components(links.select("set_key", "anchor"))

        set_attributes = [
            self._classes.selectExpr("set_key", "doc", "copies - 1 AS links"),
            links.select("set_key", "links"),
            components.toDF("set_key", "component"),
        ]
        set_aggs = aliased_columns(
            doc="min(doc)", links="sum(links)", component="nvl(min(component), set_key)"
        )
        sets = union_all(set_attributes).groupBy("set_key").agg(*set_aggs)
        sets = materialize(sets.where("links > 0"), "linked-sets")
        canonical_docs = materialize(
            sets.groupBy("component").agg(*aliased_columns(first="min(doc)")), "firsts"
        )
        labelled = lookup_join(
            self.membership, broadcast_if_small(sets.drop("doc")), "set_key"
        )
        return lookup_join(
            labelled, broadcast_if_small(canonical_docs), "component"
        ).selectExpr(
            *self.membership.columns,
            "nvl(first, doc) AS first",
            "nvl(links, 0) AS n_links",
        )


def _build_shingle_sets(docs: DataFrame, words: int, hash_fraction: float) -> DataFrame:
    """Build each document's set, emitting only the ``shingles`` in a fraction of the hash range."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sets = shingle_sets(chunk["text"], words)
            hash_sums = np.diff(
                np.concatenate([[0], np.cumsum(sets.values)])[sets.offsets]
            )
            has_null_id = (
                chunk["doc"].field("doc_id").is_null().to_numpy(zero_copy_only=False)
            )
            is_sampled = sets.values & 0xFFFF < round(hash_fraction * 0x10000)
            yield pa.record_batch(
                {
                    "doc": chunk["doc"],
                    "set_key": pa.array(
                        mix64(hash_sums), mask=has_null_id | (sets.sizes == 0)
                    ),
                    "size": sets.sizes,
                    "shingles": sets.where(is_sampled).to_arrow(),
                }
            )

    schema = f"doc {DOC_TYPE}, set_key bigint, size bigint, shingles array<bigint>"
    return docs.select(document_key(docs), "text").mapInArrow(shingle_batches, schema)


def _join_tile(tile: pa.Table, threshold_percent: int) -> tuple[np.ndarray, ...]:
    """Return a tile's set keys, and the indexes and similarities of the links assigned to it."""
    shared_marks, _ = intersection_and_union_sizes(
        RaggedArray.from_arrow(tile["marks"]), np.arange(len(tile))
    )
    pair_batches = find_similar_pairs(
        RaggedArray.from_arrow(tile["shingles"]),
        np.triu(shared_marks == 0, 1),
        threshold_percent,
    )
    empty_batch = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    return tile["set_key"].to_numpy(), *map(
        np.concatenate, zip(empty_batch, *pair_batches, strict=True)
    )
