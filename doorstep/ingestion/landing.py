"""Landing area layout and run tracking for ingestion loads."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from enum import StrEnum
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from doorstep.errors import EmptyWriteError
from doorstep.ingestion.ledger import STALE_AFTER_MINUTES, RunLedger, utc_now
from doorstep.operators.frames import literal_dataframe
from doorstep.operators.joins import lookup_join
from doorstep.sources.files import Folder
from doorstep.sources.raw import SCHEMAS
from doorstep.sources.scratch import new_scratch_path
from doorstep.sources.tables import TableMetadata, Table

log = logging.getLogger(__name__)


class LoadMode(StrEnum):
    """Whether a load overwrites its landing table or appends to it."""

    FULL_REFRESH = "full_refresh"
    APPEND = "append"


def get_landing_table(
    spark: SparkSession, target: str, source_name: str, table_name: str
) -> Table:
    """Return a landing table under the ``target`` directory."""
    return Table(spark, f"{target}/landing/{source_name}/{table_name}")


class LandingArea:
    """A directory holding landing tables, their CSV caches, quarantined rows and the run ledger.

    ``target`` defaults to a new scratch directory. An unwritable target fails fast, before any
    source is read. Another load still running after ``lock_minutes`` is assumed to have crashed, so
    set that timeout above the longest load duration.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str | None = None,
        lock_minutes: float = STALE_AFTER_MINUTES,
    ):
        self.spark = spark
        self.target = str(target or new_scratch_path(spark, "landing"))
        Folder(spark, self.target).check_writable()
        self.ledger = RunLedger(spark, f"{self.target}/ledger", lock_minutes)

    def table(self, source_name: str, table_name: str) -> Table:
        """Return a source's landing table."""
        return get_landing_table(self.spark, self.target, source_name, table_name)

    def cache(self, name: str) -> Table:
        """Return a table's CSV cache, used for replays and manual inspection."""
        return Table(self.spark, f"{self.target}/cache/{name}", file_format="csv")

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table that holds rejected data and rejection reasons."""
        return Table(self.spark, f"{self.target}/quarantine/{name}")

    def checkpoint_path(self, name: str) -> str:
        """Return the checkpoint path for a resumable job."""
        return f"{self.target}/checkpoints/{name}"

    @contextmanager
    def loading(
        self, source_name: str, table_names: Sequence[str], mode: LoadMode
    ) -> Iterator["Load"]:
        """Lock tables for the ``with`` block and record each run's start and end in the ledger."""
        load = Load(self, source_name, table_names, LoadMode(mode))
        self.ledger.start(load.start_messages(), source_name, table_names)
        try:
            yield load
        except BaseException as error:
            try:
                self.ledger.finish(load.end_messages(error))
            except Exception:
                log.exception("The failed load of %s couldn't be recorded", source_name)
            raise
        self.ledger.finish(load.end_messages())


class Load:
    """A load started by ``LandingArea.loading``, tracking one run per table."""

    def __init__(
        self,
        landing_area: LandingArea,
        source_name: str,
        table_names: Sequence[str],
        mode: LoadMode,
    ):
        self._area = landing_area
        self._source_name = source_name
        self._mode = mode
        self._run_ids = {name: uuid4().hex for name in table_names}
        self._ends: dict[str, dict[str, Any]] = {}

    @property
    def row_counts(self) -> dict[str, int]:
        """The number of rows written to each table so far."""
        return {
            name: self._ends.get(name, {}).get("row_count", 0) for name in self._run_ids
        }

    def kept_notes(self, table_name: str) -> TableMetadata:
        """Return the table's existing metadata for an append, or ``{}`` for a full refresh."""
        is_append = self._mode is LoadMode.APPEND
        return (
            self._area.table(self._source_name, table_name).notes if is_append else {}
        )

    def land(
        self,
        table_name: str,
        df: DataFrame,
        keys: Sequence[str] = (),
        notes: TableMetadata | None = None,
    ) -> bool:
        """Atomically write a landing table and its metadata, and return whether it succeeded.

        A full refresh with no rows leaves the table unchanged and is marked as failed. An append
        skips rows whose ``keys`` already exist in the table, which makes it idempotent.
        """
        table = self._area.table(self._source_name, table_name)
        if self._mode is LoadMode.APPEND:
            if table.exists and keys:
                df = lookup_join(
                    df, table.read().select(*keys).distinct(), *keys, how="left_anti"
                )
            self.succeed(table_name, table.append(df, notes=notes))
            return True
        try:
            self.succeed(table_name, table.replace(df, notes=notes, allow_empty=False))
        except EmptyWriteError as error:
            log.warning("%s", error)
            self._ends[table_name] = _build_failure_fields(error)
            return False
        return True

    def succeed(self, table_name: str, row_count: int) -> None:
        """Mark a table's run as successful and record its row count."""
        self._ends[table_name] = {"run_status": "success", "row_count": row_count}

    def start_messages(self) -> DataFrame:
        """Build the ledger start message for each run."""
        return self._messages(
            {name: {"run_status": "running"} for name in self._run_ids}
        )

    def end_messages(self, error: BaseException | None = None) -> DataFrame:
        """Build the ledger end messages, marking unwritten tables as failed with ``error``."""
        failure_fields = _build_failure_fields(
            error or EmptyWriteError("The job ended without writing the table")
        )
        return self._messages(
            {name: self._ends.get(name, failure_fields) for name in self._run_ids}
        )

    def _messages(self, fields_by_table: Mapping[str, Mapping[str, Any]]) -> DataFrame:
        common_fields = {
            "source_name": self._source_name,
            "load_mode": self._mode,
            "logged_at": utc_now(),
        }
        rows = [
            {
                "run_id": self._run_ids[name],
                "table_name": name,
                **common_fields,
                **fields,
            }
            for name, fields in fields_by_table.items()
        ]
        return literal_dataframe(self._area.spark, rows, SCHEMAS["load_events"])


def _build_failure_fields(error: BaseException) -> dict[str, Any]:
    return {"run_status": "failed", "error_message": f"{type(error).__name__}: {error}"}
