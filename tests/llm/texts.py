"""Helpers for building small test corpora. All text in this directory is synthetic."""

import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names the operators use internally, added to test inputs to catch collisions.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "size",
    "key",
    "site",
    "page",
    "row",
    "noise",
    "words",
    "score",
    "epoch",
    "kept",
)

_SYLLABLES = "ba ko mi tu re sa lo ne vi du fa go".split()


def generate_words(rng: Random, n_words: int) -> list[str]:
    """Generate synthetic words from random syllables. Shorter words repeat more often."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def replace_random_words(
    rng: Random, words: Sequence[str], n_replacements: int
) -> list[str]:
    positions = set(rng.sample(range(len(words)), n_replacements))
    return [
        f"x{rng.getrandbits(30)}" if n in positions else word
        for n, word in enumerate(words)
    ]


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering nulls in each column, empty and very long texts, and duplicate rows and IDs."""
    duplicate_row = (first_id + 5, "this row stands twice in the table", "en", "a")
    return [
        (first_id, None, "en", "a"),
        (first_id + 1, "", None, "a"),
        (first_id + 2, " \t\r\n\x0b\x0c", "en", None),
        (first_id + 3, "Éa b 😀 \0 K <|endoftext|>", "fr", "é"),
        (
            first_id + 4,
            " ".join(generate_words(Random(0), 120_000)) + " " + "z" * 100_000,
            "en",
            "b",
        ),
        duplicate_row,
        duplicate_row,
        (first_id + 5, "another text under the same id", "en", "b"),
        (None, "a text without any id", "en", "a"),
        (None, None, None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding conflicting columns."""
    padded_rows = [(*row, *("en", "a")[len(row) - 2 :]) for row in rows]
    extra_columns = (f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    return (
        make_dataframe(spark, padded_rows, DOCUMENTS_SCHEMA)
        .selectExpr("*", *extra_columns)
        .coalesce(2)
    )


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def run_duckdb_query(sql: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))
