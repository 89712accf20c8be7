"""Test helpers for building small inputs, running SQL definitions and comparing rows."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from doorstep.catalog import build_sql_query
from doorstep.sources.raw import SCHEMAS
from doorstep.sources.tables import Table

at = datetime.fromisoformat

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


class Stop(Exception):
    """Simulated failure that interrupts a job mid-run."""


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from tuples. ``schema`` is a DDL string or a raw table name."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write each raw table as a single Parquet file and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(rows, name), folder / f"{name}.parquet")
    return str(folder)


def append_files(folder: Path, name: str, *files: Iterable[Sequence]) -> str:
    """Append Parquet files to a raw table directory to simulate an incremental feed."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    for rows in files:
        # Write then rename, so a running stream never reads a partially written file.
        pq.write_table(make_arrow_table(rows, name), table_dir / "_incoming")
        (table_dir / "_incoming").rename(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(folder)


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return [tuple(row) for row in result]


def run_sql_definition(name: str, data_dir: str, *extra_roots: Path) -> pa.Table:
    """Run the named SQL definition in DuckDB against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(build_sql_query(name, *extra_roots)))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sum_shuffle_metric(
    df: DataFrame, carrying: str = "", metric: str = "shuffleRecordsWritten"
) -> int:
    """Execute ``df`` and sum ``metric`` over shuffles whose output columns contain ``carrying``."""

    def sum_subtree(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_subtree(node.plan())
        is_matching_shuffle = (
            name == "Exchange" and carrying in node.output().toString()
        )
        node_value = node.metrics().apply(metric).value() if is_matching_shuffle else 0
        return node_value + sum(
            sum_subtree(node.children().apply(n)) for n in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def stopped_before_publishing(path_end: str) -> Iterator[None]:
    """Raise ``Stop`` after a matching table's data is written but before it is published."""
    original_publish = Table._publish

    def publish_or_stop(table: Table, **changes) -> None:
        if table.path.endswith(path_end):
            raise Stop(table.path)
        original_publish(table, **changes)

    with patch.object(Table, "_publish", publish_or_stop):
        yield


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
