"""Spark expressions and joins shared by all operators that work on a documents table."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, struct, xxhash64

DOC_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
MAX_BROADCAST_BYTES = 32 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a batch size.

    Spark's default is 64 MB, and each task holds several off-heap copies of a batch.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")


def document_key(docs: DataFrame) -> Column:
    """Build the composite key ``doc``, which distinguishes documents with null or duplicate ids."""
    return struct(docs["doc_id"], xxhash64(docs["text"])).cast(DOC_TYPE).alias("doc")


def semi_join_docs(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose key is in the ``doc`` column of a materialized table."""
    return _filter_by_doc_key(docs, keys_df, "left_semi")


def anti_join_docs(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose key is not in the ``doc`` column of a materialized table."""
    return _filter_by_doc_key(docs, keys_df, "left_anti")


def broadcast_if_small(df: DataFrame, row_bytes: str = "64") -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small, to avoid shuffling the text.

    A larger table is returned unchanged, so joining it requires a shuffle.

    Args:
        row_bytes: SQL expression estimating the in-memory size of a row.
    """
    estimated_bytes = df.selectExpr(f"sum(bigint({row_bytes}))").first()[0] or 0
    return broadcast(df) if estimated_bytes <= MAX_BROADCAST_BYTES else df


def lower_ascii(text: str) -> str:
    """Return a SQL expression that lowercases A-Z and leaves all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def in_fold(fold: int, folds: int) -> str:
    """Return a SQL predicate for fold membership by CRC32 of ``doc_id``. Null ids match no fold."""
    return f"(crc32(string(doc_id)) % {folds} <=> {fold})"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in the SQL expression ``body``, evaluating the value only once.

    Catalyst may otherwise inline a projected column into a lambda and recompute it per element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def _filter_by_doc_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    keys = broadcast_if_small(keys_df.select("doc"))
    return docs.join(keys, document_key(docs) == keys["doc"], how)
