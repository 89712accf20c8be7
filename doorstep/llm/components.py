"""Distributed connected components for graphs that don't fit on a single machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from doorstep.functions.sql import aliased_columns
from doorstep.llm.corpus import broadcast_if_small
from doorstep.operators.joins import lookup_join
from doorstep.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000

_EDGE_SCHEMA = "node bigint, parent bigint"


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each node with the minimum node ID in its connected component.

    Each iteration repartitions the edges by node, contracts each partition into star graphs, and
    repoints every edge to its grandparent (pointer jumping). Path lengths halve with each
    iteration, and each result is materialized. To limit skew, a star's root is never used as a
    shuffle key, except in a join whose skewed partitions adaptive query execution can split.

    Args:
        links: A materialized edge list with two non-null integer columns.

    Returns:
        A DataFrame of ``node`` and ``component``, excluding the minimum node of each component.
    """
    num_edges = links.count()
    forest = links.toDF("node", "parent").mapInArrow(_contract_batches, _EDGE_SCHEMA)
    while True:
        partitioned = forest.repartition(
            max(math.ceil(num_edges / links_per_task), 1), "node"
        )
        forest = materialize(
            partitioned.mapInArrow(_contract_partition, _EDGE_SCHEMA), "forest"
        )
        node_stats = materialize(_compute_node_stats(forest), "nodes")
        is_unconverged = "parents > 0 AND links > 1"
        num_edges, num_unconverged = node_stats.selectExpr(
            "sum(parents)", f"count_if({is_unconverged})"
        ).first()
        if not num_unconverged:
            return forest.toDF("node", "component")
        grandparents = broadcast_if_small(
            node_stats.where(is_unconverged).selectExpr("id AS parent", "above")
        )
        forest = lookup_join(forest, grandparents, "parent").selectExpr(
            "node", "nvl(above, parent) AS parent"
        )


def label_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum reachable node ID for each node from 0 to ``num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    return roots


def _contract_to_stars(links: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([links["node"].to_numpy(), links["parent"].to_numpy()])
    nodes, indexes = np.unique(endpoints.astype(np.int64), return_inverse=True)
    parents = nodes[label_local_components(len(nodes), *np.split(indexes, 2))]
    is_non_root = parents != nodes
    return pa.record_batch({"node": nodes[is_non_root], "parent": parents[is_non_root]})


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_contract_to_stars, batches)


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered_batches := list(batches):
        yield _contract_to_stars(pa.Table.from_batches(buffered_batches))


def _compute_node_stats(forest: DataFrame) -> DataFrame:
    """Compute each node's degree (``links``), parent count (``parents``) and minimum parent (``above``)."""
    endpoints = forest.selectExpr("stack(2, node, parent, parent, NULL) AS (id, up)")
    return endpoints.groupBy("id").agg(
        *aliased_columns(links="count(*)", parents="count(up)", above="min(up)")
    )
