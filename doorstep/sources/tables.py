"""Atomic writes to plain Parquet or CSV folders.

Spark's overwrite mode deletes before it writes, so a job that fails midway leaves a corrupt table.
Here every write goes to a new folder and is then committed with a small numbered manifest in
``_versions`` that lists the table's folders. Readers use the latest manifest, so they see either
the old version or the new one. Files are never deleted or modified in place.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from doorstep.errors import (
    CheckpointMismatchError,
    ColumnMismatchError,
    ConcurrentWriteError,
    EmptyWriteError,
    MissingTableError,
)
from doorstep.functions.sql import literal
from doorstep.operators.frames import literal_dataframe, observe_metrics
from doorstep.settings import Period
from doorstep.sources import csv_files
from doorstep.sources.files import Folder

TableMetadata = Mapping[str, Any]
PartitionFolders = dict[str, list[str]]

OPEN = "open"
UNDATED = "undated"
_WRITE_ID_COLUMN = "write_id"
_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"
# Used unless the session sets a codec. Spark's default, Snappy, doesn't compress hexadecimal keys.
_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_CODEC = "zstd"


@dataclass(frozen=True)
class Partitioning:
    """A table's partitioning scheme, which lets updates rewrite only the affected partitions.

    Attributes:
        expression: SQL for a row's partition name, limited to letters, digits, ``_`` and ``-``.
        gather: Whether to rebalance rows by partition before writing, to avoid many small files.
    """

    expression: str
    gather: bool = False

    @classmethod
    def by_period(cls, time_expr: str, period: Period) -> "Partitioning":
        """Partition by the period of a date or timestamp, using its start date as the name."""
        return cls(
            f"coalesce(string({Period(period).start(time_expr)}), '{UNDATED}')",
            gather=True,
        )

    @classmethod
    def open_or_closed(cls, open_condition: str) -> "Partitioning":
        """Partition into ``OPEN`` for rows that may still change and ``closed`` for the rest."""
        return cls(f"IF({open_condition}, {literal(OPEN)}, 'closed')")

    def with_open_apart(self, open_condition: str) -> "Partitioning":
        """Split rows that may still change into sibling partitions suffixed with ``OPEN``."""
        return replace(
            self, expression=f"{self.expression} || IF({open_condition}, '_{OPEN}', '')"
        )


@dataclass(frozen=True)
class _Version:
    number: int = 0
    file_format: str = "parquet"
    schema: str = ""
    layout: Partitioning | None = None
    folders: PartitionFolders = field(default_factory=dict)
    notes: TableMetadata = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str) -> "_Version":
        manifest = json.loads(text)
        return cls(
            **manifest
            | {"layout": manifest["layout"] and Partitioning(**manifest["layout"])}
        )


class Table:
    """A snapshot of a table taken when it was opened, plus writes made through this instance.

    If another writer commits in the meantime, the next write raises ``ConcurrentWriteError``
    instead of overwriting that commit. Each write returns the number of rows written and accepts
    ``notes``: progress metadata that is committed atomically with the rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        file_format: str = "parquet",
        partitioning: Partitioning | None = None,
    ):
        self.spark = spark
        self.path = path
        self._wanted_layout = partitioning
        self._folder = Folder(spark, path)
        self._version = _Version(file_format=file_format)
        if latest := self._folder.last_name("_versions/*.json"):
            self._version = _Version.parse(
                self._folder.read_text(f"_versions/{latest}")
            )

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return self._version.number > 0

    @property
    def notes(self) -> TableMetadata:
        """The table metadata, with the latest value for each key."""
        return self._version.notes

    @property
    def partitions(self) -> list[str]:
        """The names of the non-empty partitions."""
        return list(self._version.folders)

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the data folders of the current version. Unreferenced folders are orphaned."""
        return [
            f"{self.path}/{folder}"
            for partition, folders in self._version.folders.items()
            if partitions is None or partition in partitions
            for folder in folders
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table or the given partitions. Later writes don't affect the result."""
        if not self.exists:
            raise MissingTableError(f"Nothing is stored at {self.path}")
        folders = self.folders(partitions)
        if not folders:
            return literal_dataframe(self.spark, [], self._version.schema)
        options = csv_files.read_options() if self._format == "csv" else {}
        return self.spark.read.load(
            folders, self._format, self._version.schema, **options
        )

    def read_with_period(self) -> DataFrame:
        """Read a table partitioned by period, adding a ``period_start`` column.

        The column is derived from folder names, so any filter on it enables partition pruning.
        """
        schema = f"{self._version.schema}, {_WRITE_ID_COLUMN} string, {_PARTITION_COLUMN} string"
        if folders := self.folders():
            df = self.spark.read.load(
                folders, self._format, schema, basePath=f"{self.path}/data"
            )
        else:
            df = literal_dataframe(self.spark, [], schema)
        return df.selectExpr(
            f"* EXCEPT ({_WRITE_ID_COLUMN}, {_PARTITION_COLUMN})",
            f"try_cast(left({_PARTITION_COLUMN}, 10) AS DATE) AS period_start",
        )

    def read_or_empty(self, schema: str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it doesn't exist."""
        return self.read() if self.exists else literal_dataframe(self.spark, [], schema)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition names that ``rows`` map to."""
        if self._layout is None:
            return [_DEFAULT_PARTITION]
        return [
            name
            for (name,) in rows.selectExpr(self._layout.expression).distinct().collect()
        ]

    def replace(
        self,
        rows: DataFrame,
        *,
        notes: TableMetadata | None = None,
        allow_empty: bool = True,
    ) -> int:
        """Overwrite the entire table with ``rows``."""
        folders, row_count = self._write(rows, self._wanted_layout)
        if row_count == 0 and not allow_empty:
            raise EmptyWriteError(f"There are no rows to replace {self.path} with")
        self._publish(
            schema=_schema_ddl(rows),
            layout=self._wanted_layout,
            folders=folders,
            notes=notes or {},
        )
        return row_count

    def append(self, rows: DataFrame, *, notes: TableMetadata | None = None) -> int:
        """Append ``rows``, creating the table if it doesn't exist."""
        return self.rewrite((), rows, notes=notes)

    def append_once(self, rows: DataFrame, writer_id: str, batch_id: int) -> int:
        """Append a batch, skipping a replay of the writer's last one. Batch IDs must ascend."""
        last_id = self.notes.get(writer_id, -1)
        if batch_id < last_id:
            raise CheckpointMismatchError(
                f"{self.path} has batch {last_id}, but got batch {batch_id}"
            )
        return (
            self.append(rows, notes={writer_id: batch_id}) if batch_id > last_id else 0
        )

    def rewrite(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        *,
        notes: TableMetadata | None = None,
    ) -> int:
        """Atomically drop ``partitions`` and append ``rows``, which may map to any partition."""
        schema = _schema_ddl(rows)
        if self.exists and schema != self._version.schema:
            raise ColumnMismatchError(
                f"{self.path} holds ({self._version.schema}), not ({schema})"
            )
        added, row_count = self._write(rows, self._layout)
        retained = {
            name: paths
            for name, paths in self._version.folders.items()
            if name not in partitions
        }
        folders = {
            name: retained.get(name, []) + added.get(name, [])
            for name in retained | added
        }
        notes = {**self.notes, **(notes or {})}
        self._publish(schema=schema, layout=self._layout, folders=folders, notes=notes)
        return row_count

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], partitions: Collection[str]
    ) -> int:
        """Upsert ``rows`` by ``keys``. All existing rows that match must be in ``partitions``."""
        if self.folders(partitions):
            unmatched_df = self.read(partitions).join(rows, list(keys), "left_anti")
            rows = rows.unionByName(unmatched_df)
        return self.rewrite(partitions, rows)

    def compact(self) -> int:
        """Compact the small files left by repeated appends, preserving rows and metadata."""
        return self.rewrite(self._version.folders, self.read())

    def annotate(self, notes: TableMetadata) -> None:
        """Commit a metadata-only update."""
        self._publish(notes={**self.notes, **notes})

    @property
    def _format(self) -> str:
        return self._version.file_format

    @property
    def _layout(self) -> Partitioning | None:
        """The partitioning for incremental writes. An existing table keeps its stored scheme."""
        return self._version.layout if self.exists else self._wanted_layout

    def _write(
        self, rows: DataFrame, partitioning: Partitioning | None
    ) -> tuple[PartitionFolders, int]:
        """Write ``rows`` to an uncommitted folder; return the partition folders and row count."""
        folder = f"data/{_WRITE_ID_COLUMN}={uuid4().hex}"
        codec = self.spark.conf.get(_CODEC_SETTING, _CODEC)
        options = (
            csv_files.write_options()
            if self._format == "csv"
            else {"compression": codec}
        )
        if partitioning:
            options["partitionBy"] = _PARTITION_COLUMN
            rows = rows.selectExpr(
                "*", f"{partitioning.expression} AS {_PARTITION_COLUMN}"
            )
            if partitioning.gather:
                rows = rows.hint("rebalance", _PARTITION_COLUMN)
        rows, observation = observe_metrics(rows, row_count="count(*)")
        rows.write.save(f"{self.path}/{folder}", self._format, **options)
        row_count = observation.get["row_count"]
        if partitioning:
            names = self._folder.names(f"{folder}/{_PARTITION_COLUMN}=*")
            return {
                name.partition("=")[2]: [f"{folder}/{name}"] for name in names
            }, row_count
        return ({_DEFAULT_PARTITION: [folder]} if row_count else {}), row_count

    def _publish(self, **changes: Any) -> None:
        version = replace(self._version, number=self._version.number + 1, **changes)
        manifest_path = f"_versions/{version.number:012d}.json"
        if not self._folder.publish_text(
            manifest_path, json.dumps(asdict(version), indent=1)
        ):
            raise ConcurrentWriteError(f"{self.path} was changed by another writer")
        self._version = version


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in rows.dtypes)
