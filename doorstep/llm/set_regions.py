"""Partition shingle sets into regions so that each similar pair is handled by exactly one task.

Unrelated texts are all at distance 1 from each other, so the triangle inequality prunes nothing
and random pivots would put the whole corpus into one region. The initial pivots are therefore
chosen per shingle, which gives every set with a potential match a pivot that it overlaps. Regions
that are too large for one task are split recursively into Voronoi regions.

Each region member has ``marks``, which act as exclusion tags. Two members that share a mark are
not compared in that region, because another region or tile is responsible for the pair.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from doorstep.functions.sql import aliased_columns
from doorstep.llm.corpus import broadcast_if_small
from doorstep.llm.lists import RaggedArray
from doorstep.llm.voronoi import (
    PIVOT_CANDIDATES,
    intersection_and_union_sizes,
    select_pivots,
    assign_voronoi_regions,
)
from doorstep.operators.frames import union_all
from doorstep.operators.joins import lookup_join
from doorstep.sources.scratch import materialize

_MEMBER_COLUMNS = ("region", "set_key", "size", "marks", "load")
_ASSIGNMENT_SCHEMA = (
    "region bigint, set_key bigint, size bigint, marks array<bigint>, load bigint, "
    "cell bigint, is_visitor boolean, anchor bigint"
)


@dataclass(frozen=True)
class TaskSize:
    """Approximate limits on the sets and shingles a task compares at once. Results are unaffected."""

    sets: int = 1_000
    shingles: int = 2_000_000

    @property
    def load(self) -> str:
        """SQL expression for a member's contribution to region load, whose budget is ``shingles``."""
        return f"greatest(size, {self.shingles // self.sets})"


def assign_initial_regions(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Assign each set to the pivots of its rarest shingles (prefix filtering).

    A shingle's pivot is the set with the smallest key that contains it. With shingles ordered
    rarest first, at least ``threshold_pct`` percent of each of two similar sets lies at or after
    their first shared shingle. Both are therefore assigned to its pivot, while widely quoted lines
    or passages produce no assignments. Each pivot's region is then merged into that of its own
    smallest pivot, so that a cluster of duplicates is compared only once.

    Args:
        sets: A materialized DataFrame with ``set_key``, ``size`` and ``shingles``.

    Returns:
        A DataFrame with ``region``, ``set_key``, ``size`` and ``marks``.
    """
    postings = sets.selectExpr("set_key", "size", "explode(shingles) AS shingle")
    shingle_stats = postings.groupBy("shingle").agg(
        *aliased_columns(holders="count(*)", pivot="min(set_key)")
    )
    frequency_window = "OVER (PARTITION BY set_key ORDER BY holders DESC, pivot DESC)"
    set_pivots = (
        lookup_join(
            postings, shingle_stats.where("holders > 1"), "shingle", how="inner"
        )
        .groupBy("set_key", "size", "holders", "pivot")
        .agg(*aliased_columns(votes="count(*)"))
        .selectExpr("*", f"sum(votes) {frequency_window} AS remaining")
        .where(f"100 * remaining >= {threshold_pct} * size")
        .groupBy("set_key", "size")
        .agg(*aliased_columns(pivots="collect_set(pivot)"))
    )
    set_pivots = materialize(set_pivots, "pivots")
    pivot_mapping = broadcast_if_small(
        set_pivots.selectExpr("set_key AS pivot", "array_min(pivots) AS heir")
    )
    return (
        lookup_join(
            set_pivots.selectExpr("set_key", "size", "explode(pivots) AS pivot"),
            pivot_mapping,
            "pivot",
        )
        .groupBy("set_key", "size")
        .agg(*aliased_columns(regions="sort_array(collect_set(nvl(heir, pivot)))"))
        .selectExpr("*", "posexplode(regions) AS (earlier, region)")
        .selectExpr("region", "set_key", "size", "slice(regions, 1, earlier) AS marks")
    )


def partition_regions(
    members: DataFrame,
    sets: DataFrame,
    threshold_pct: int,
    core_threshold_pct: float,
    task_size: TaskSize,
) -> tuple[DataFrame, DataFrame]:
    """Split regions around pivots until they fit in a task or stop shrinking, then tile them.

    Args:
        core_threshold_pct: Members at least this similar to their pivot form the region's core.
            They are not compared with each other, so a dense duplicate cluster takes linear work.

    Returns:
        A tuple of the tile members (``tile``, ``set_key``, ``marks``) and the core members
        (``region``, ``set_key``, ``anchor``), where ``anchor`` is the pivot's key.
    """
    members = members.selectExpr(
        "*", "bigint(NULL) AS anchor", "double('infinity') AS load_before"
    )
    should_split = (
        f"load > {task_size.shingles} AND load < 0.9 * before AND 2 * core_load < load"
    )
    leaf_regions, cores = [], []
    while True:
        members = materialize(members, "regions")
        cores.append(
            members.where("anchor IS NOT NULL").select("region", "set_key", "anchor")
        )
        agg_exprs = aliased_columns(
            members="count(*)",
            load=f"sum({task_size.load})",
            core_load=f"sum(IF(anchor IS NULL, 0, {task_size.load}))",
            before="max(load_before)",
        )
        loads = materialize(
            members.groupBy("region").agg(*agg_exprs).where("members > 1"), "loads"
        )
        with_loads = lookup_join(
            members, broadcast_if_small(loads), "region", how="inner"
        )
        leaf_regions.append(with_loads.where(f"NOT ({should_split})"))
        if loads.where(should_split).isEmpty():
            return _build_tiles(union_all(leaf_regions), task_size), union_all(cores)
        members = _split_regions(
            with_loads.where(should_split),
            sets,
            threshold_pct,
            core_threshold_pct,
            task_size,
        )


def _split_regions(
    members: DataFrame,
    sets: DataFrame,
    threshold_pct: int,
    core_threshold_pct: float,
    task_size: TaskSize,
) -> DataFrame:
    """Assign members to subregions, replicating pivot candidates to every partition of a region."""
    max_distance = 1 - threshold_pct / 100

    def assign_cells(group: pa.Table) -> pa.Table:
        group = group.sort_by([("is_member", "ascending"), ("set_key", "ascending")])
        candidates = np.flatnonzero(~group["is_member"].to_numpy())
        intersections, unions = intersection_and_union_sizes(
            RaggedArray.from_arrow(group["shingles"]), candidates
        )
        distances = 1 - intersections / unions
        pivots = np.array(select_pivots(distances[candidates], max_distance))
        primary_cell, membership = assign_voronoi_regions(
            distances[:, pivots], max_distance
        )
        membership[candidates] = False
        row, cell = np.nonzero(membership)
        pivot = pivots.take(cell, mode="clip")
        is_replica = cell != primary_cell[row]
        is_core = (
            100 * intersections[row, pivot] >= core_threshold_pct * unions[row, pivot]
        ) & ~is_replica
        is_core &= (cell < len(pivots)) & (
            RaggedArray.from_arrow(group["marks"]).sizes[row] == 0
        )
        member_columns = {name: group[name].take(row) for name in _MEMBER_COLUMNS}
        anchors = pa.array(group["set_key"].to_numpy()[pivot], mask=~is_core)
        return pa.table(
            member_columns | {"cell": cell, "is_visitor": is_replica, "anchor": anchors}
        )

    hashed = members.selectExpr(
        *_MEMBER_COLUMNS,
        f"least(ceil(load / {task_size.shingles}), members) AS parts",
        "xxhash64(region, set_key) AS lot",
    )
    candidates = (
        hashed.groupBy(
            "region", "parts", *aliased_columns(slot=f"pmod(lot, {PIVOT_CANDIDATES})")
        )
        .agg(*aliased_columns(set_key="min_by(set_key, lot)"))
        .selectExpr(
            "region",
            "set_key",
            "explode(sequence(0, parts - 1)) AS part",
            "false AS is_member",
        )
    )
    salted = hashed.selectExpr(
        *_MEMBER_COLUMNS, "pmod(lot, parts) AS part", "true AS is_member"
    )
    with_shingles = lookup_join(
        union_all([salted, candidates]), sets.select("set_key", "shingles"), "set_key"
    )
    assignments = with_shingles.groupBy("region", "part").applyInArrow(
        assign_cells, _ASSIGNMENT_SCHEMA
    )
    needs_mark = "is_visitor OR anchor IS NOT NULL"
    return assignments.selectExpr(
        f"IF({needs_mark}, array_append(marks, xxhash64(region, cell, is_visitor)), marks) AS marks",
        "xxhash64(region, cell) AS region",
        "set_key",
        "size",
        "anchor",
        "double(load) AS load_before",
    )


def _build_tiles(members: DataFrame, task_size: TaskSize) -> DataFrame:
    """Hash-partition oversized regions into blocks and build one tile per pair of blocks.

    A region that fits in a task becomes a single tile. Otherwise, core members get separate blocks
    with negative ids, and two core blocks are never paired.
    """
    block_size = task_size.shingles // 2
    hash_expr = "xxhash64(set_key, region)"
    with_blocks = members.where("core_load < load").selectExpr(
        "region",
        "set_key",
        "marks",
        f"load <= {task_size.shingles} AS fits",
        f"IF(fits, 1, least(ceil((load - core_load) / {block_size}), members)) AS blocks",
        f"IF(fits, 0, least(ceil(core_load / {block_size}), members)) AS core_blocks",
        f"IF(fits OR anchor IS NULL, pmod({hash_expr}, blocks), -1 - pmod({hash_expr}, core_blocks)) AS block",
    )
    paired_block_expr = (
        "explode(sequence(IF(block < 0, 0, -core_blocks), blocks - 1)) AS partner"
    )
    return with_blocks.selectExpr("*", paired_block_expr).selectExpr(
        "struct(region, least(block, partner) AS low, greatest(block, partner) AS high) AS tile",
        "set_key",
        "IF(block = partner, marks, array_append(marks, xxhash64(block, region))) AS marks",
    )
