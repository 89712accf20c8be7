"""Helpers for creating, combining, repartitioning and observing DataFrames."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from doorstep.functions.sql import literal, aliased_columns

# Sorting or grouping this many narrow rows takes about 100 MB.
ROWS_PER_TASK = 500_000


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Inline a few rows in the query plan. Unlike ``createDataFrame``, needs no Python worker."""
    json_literal = literal(
        json.dumps(list(rows), default=lambda value: value.isoformat())
    )
    schema_literal = literal(f"array<struct<{schema}>>")
    return spark.sql(
        f"SELECT inline(from_json({json_literal}, {schema_literal}, map('mode', 'FAILFAST')))"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A few compressed megabytes are read by a single task, regardless of parsing cost. An input
    with more partitions than cores is returned unchanged, so this never shuffles much data.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() > parallelism
        else rows.repartition(parallelism)
    )


def tasks_for(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses all cores with at most ``ROWS_PER_TASK`` rows per task.

    Spark sizes tasks by compressed bytes, which are a poor estimate of in-memory size.
    """
    return max(spark.sparkContext.defaultParallelism, -(-row_count // ROWS_PER_TASK))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, sized with ``tasks_for``. The input should be cheap to count."""
    return rows.repartition(tasks_for(rows.sparkSession, rows.count()), *keys)


def observe_metrics(rows: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to be collected during the DataFrame's next action."""
    observation = Observation()
    return rows.observe(observation, *aliased_columns(**metrics)), observation


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
