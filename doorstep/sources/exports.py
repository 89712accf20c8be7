"""Readers for shop exports, stored in the raw table ``source_files`` or as files in a directory.

Export files are named ``exports/drop_<id>/<feed>.csv``. They are streamed through Spark's text and
CSV readers, so no file has to fit in memory.
"""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from doorstep.errors import DataQualityError
from doorstep.functions.sql import pushdown_barrier, aliased_columns
from doorstep.operators.frames import literal_dataframe
from doorstep.sources.files import Folder
from doorstep.sources.raw import read_table
from doorstep.sources.scratch import materialize

# Set lineSep explicitly: auto-detection would also normalize line endings inside quoted fields.
_DIALECT = {"multiLine": True, "escape": '"', "lineSep": "\n"}
# Join on the last two URI segments, since listings and readers may format the prefix differently.
_FILE_KEY = "substring_index({}, '/', -2) AS file_key"
_RECORD_SCHEMA = "file_key string, fields array<string>, place bigint"


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per export file, with its ``file_path``, ``drop_id`` and ``feed``.

    Rows from the raw table include ``file_bytes``. Rows from a directory listing have a ``uri``
    instead, plus the audit metadata ``size_bytes``, ``is_utf8`` and ``first_line``.
    """
    folder = Folder(spark, data_dir)
    if not folder.has("exports"):
        return read_table(spark, data_dir, "source_files")
    if folder.has("source_files.parquet"):
        raise DataQualityError(
            f"{data_dir} has both exports/ and source_files.parquet; keep one"
        )
    return _build_file_listing(spark, folder.file_sizes("exports/drop_[0-9]*/*"))


def read_records(files: DataFrame) -> DataFrame:
    """Read the listed CSV files, including headers, as ``file_key``, ``fields`` and ``place``.

    Within a file, ``place`` increments by one per record. Only file paths and header widths are
    collected to the driver.
    """
    # This is an upper bound on the header's column count. Fields beyond the header are never used.
    file_metadata = files.selectExpr(
        "uri", "regexp_count(first_line, ',') + 1"
    ).collect()
    if not file_metadata:
        return literal_dataframe(files.sparkSession, [], _RECORD_SCHEMA)
    uris, column_counts = zip(*file_metadata, strict=True)
    column_names = [f"field_{index}" for index in range(max(column_counts))]
    schema = ", ".join(f"{name} string" for name in column_names)
    records = files.sparkSession.read.csv(
        list(map(_escape_glob, uris)), schema, **_DIALECT
    )
    # Strip the carriage return that CRLF line endings leave in the last field.
    fields_expr = r"""
        transform(raw, (field, at) -> IF(
            endswith(field, '\r') AND forall(slice(raw, at + 2, size(raw)), next -> next IS NULL),
            left(field, length(field) - 1),
            field))"""
    raw_fields_expr = pushdown_barrier(f"array({', '.join(column_names)})")
    return (
        records.selectExpr(
            _FILE_KEY.format("_metadata.file_path"), f"{raw_fields_expr} AS raw"
        )
        .where(r"NOT (raw[0] <=> '\r' AND size(array_compact(raw)) = 1)")
        .selectExpr(
            "file_key",
            f"{fields_expr} AS fields",
            "monotonically_increasing_id() AS place",
        )
    )


def _build_file_listing(spark: SparkSession, file_sizes: dict[str, int]) -> DataFrame:
    """Build and materialize a listing of export files with their audit metadata.

    Spark's readers skip files whose names start with ``_`` or a dot, so those are unreadable.
    """
    readable_sizes = {
        uri: size
        for uri, size in file_sizes.items()
        if not re.search(r"/[_.][^/]*\Z", uri)
    }
    rows = [
        {"uri": uri, "path": unquote(uri), "size_bytes": readable_sizes.get(uri)}
        for uri in sorted(file_sizes)
    ]
    files = literal_dataframe(
        spark, rows, "uri string, path string, size_bytes bigint"
    ).selectExpr(
        "substring_index(path, '/', -2) AS file_path",
        "bigint(regexp_extract(path, '/drop_([0-9]+)[^/]*/[^/]+$', 1)) AS drop_id",
        "substring_index(substring_index(path, '/', -1), '.', 1) AS feed",
        "size_bytes",
        "uri",
        _FILE_KEY.format("uri"),
    )
    csv_paths = [
        _escape_glob(uri) for uri in readable_sizes if uri.lower().endswith(".csv")
    ]
    lines = spark.read.text(csv_paths, lineSep="\n").selectExpr(
        _FILE_KEY.format("_metadata.file_path"),
        "struct(_metadata.file_block_start, monotonically_increasing_id() AS line) AS place",
        "value",
    )
    audit_metadata = lines.groupBy("file_key").agg(
        *aliased_columns(
            is_utf8="bool_and(is_valid_utf8(value))", first_line="min_by(value, place)"
        )
    )
    return materialize(files.join(audit_metadata, "file_key", "left"), "export_files")


def _escape_glob(uri: str) -> str:
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(uri))
