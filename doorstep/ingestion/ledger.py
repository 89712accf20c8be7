"""Audit ledger of table loads, also used as a lock to prevent concurrent loads of a table."""

import logging
from collections.abc import Callable, Collection
from datetime import UTC, datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from doorstep.errors import ConcurrentWriteError, LoadInProgressError
from doorstep.functions.dates import minutes_between
from doorstep.functions.sql import literal, aliased_columns, is_in
from doorstep.sources.tables import Table

log = logging.getLogger(__name__)

# A load still running after this timeout is assumed to have crashed.
STALE_AFTER_MINUTES = 5.0

_MAX_WRITE_ATTEMPTS = 5
_MAX_APPENDS = 30


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the ledger."""
    return datetime.now(UTC).replace(tzinfo=None)


def aggregate_run_messages(messages_df: DataFrame) -> DataFrame:
    """Aggregate messages into one row per run, tolerating duplicate, late or missing messages."""
    return _merge_runs(_messages_to_runs(messages_df))


def get_lock_status(
    runs: DataFrame, now: datetime, stale_after_minutes: float = STALE_AFTER_MINUTES
) -> DataFrame:
    """Return each table's latest run and lock state: ``free``, ``locked`` or ``stale``."""
    latest_df = runs.groupBy("source_name", "table_name").agg(
        *aliased_columns(run="max(struct(started_at, run_id, run_status))")
    )
    age_expr = minutes_between("run.started_at", literal(now))
    with_age_df = latest_df.selectExpr(
        "source_name",
        "table_name",
        "run.run_id",
        "run.run_status",
        "run.started_at",
        f"IF(run.run_status = 'running', {age_expr}, NULL) AS age_minutes",
    )
    return with_age_df.selectExpr(
        "*",
        f"""CASE WHEN age_minutes IS NULL THEN 'free'
                 WHEN age_minutes < {literal(stale_after_minutes)} THEN 'locked'
                 ELSE 'stale' END AS lock_state""",
    )


class RunLedger:
    """A persistent table exposing the current state of each run, created on first write.

    A load only appends its start and end messages, so write cost doesn't grow with the ledger.
    Messages are merged into one row per run on read, and compacted by the next ``upsert``.
    """

    def __init__(
        self, spark: SparkSession, path: str, lock_minutes: float = STALE_AFTER_MINUTES
    ):
        self._spark = spark
        self._path = path
        self._lock_minutes = lock_minutes
        self._one_thread_at_a_time = Lock()

    def runs(self) -> DataFrame:
        """Return the current state of every run."""
        table = self._open()
        return _merge_runs(table.read()) if len(table.folders()) > 1 else table.read()

    def upsert(self, messages_df: DataFrame) -> None:
        """Merge messages into the stored runs. This operation is idempotent."""
        self._update(lambda table: _upsert(table, messages_df))

    def start(
        self, messages_df: DataFrame, source_name: str, table_names: Collection[str]
    ) -> None:
        """Record the start of new runs, unless any of their tables is locked by another load.

        Raises:
            LoadInProgressError: A table's latest run is still in progress and not yet stale.
        """

        def acquire_locks(table: Table) -> None:
            if table.exists:
                _check_locks(table.read(), source_name, table_names, self._lock_minutes)
            table.append(_messages_to_runs(messages_df))

        self._update(acquire_locks)

    def finish(self, messages_df: DataFrame) -> None:
        """Record the end of runs, compacting the ledger once it reaches the append limit."""

        def release_locks(table: Table) -> None:
            if len(table.folders()) < _MAX_APPENDS:
                table.append(_messages_to_runs(messages_df))
            else:
                _upsert(table, messages_df)

        self._update(release_locks)

    def _open(self) -> Table:
        return Table(self._spark, self._path)

    def _update(self, update_fn: Callable[[Table], None]) -> None:
        """Apply an update, retrying against the latest table state on a write conflict."""
        with self._one_thread_at_a_time:
            for retries_left in reversed(range(_MAX_WRITE_ATTEMPTS)):
                try:
                    return update_fn(self._open())
                except ConcurrentWriteError:
                    if not retries_left:
                        raise


def _upsert(table: Table, messages_df: DataFrame) -> None:
    runs = _messages_to_runs(messages_df)
    table.replace(_merge_runs(runs.unionByName(table.read()) if table.exists else runs))


def _check_locks(
    ledger_df: DataFrame,
    source_name: str,
    table_names: Collection[str],
    lock_minutes: float,
) -> None:
    table_filter = (
        f"source_name = {literal(source_name)} AND {is_in('table_name', table_names)}"
    )
    for run in get_lock_status(
        _merge_runs(ledger_df.where(table_filter)), utc_now(), lock_minutes
    ).collect():
        load_description = (
            f"{source_name}.{run.table_name}, begun at {run.started_at} UTC"
        )
        if run.lock_state == "locked":
            raise LoadInProgressError(
                f"The load of {load_description}, is still running"
            )
        if run.lock_state == "stale":
            log.warning("The load of %s, never ended; going on", load_description)


def _messages_to_runs(messages_df: DataFrame) -> DataFrame:
    """Convert each message to an unmerged ledger row."""
    is_terminal = is_in("run_status", ("success", "failed"))
    return messages_df.selectExpr(
        "run_id",
        "source_name",
        "table_name",
        "load_mode",
        f"IF({is_terminal}, run_status, 'running') AS run_status",
        f"IF({is_terminal}, row_count, NULL) AS row_count",
        f"IF({is_terminal}, error_message, NULL) AS error_message",
        "logged_at AS started_at",
        f"IF({is_terminal}, logged_at, NULL) AS finished_at",
    )


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge ledger rows by ``run_id``, keeping the earliest start and the latest end.

    Min and max are unaffected by ordering or duplicates, so merging stored rows with new messages
    is idempotent. If two end messages share a timestamp, the failure takes precedence.
    """
    merged_df = runs.groupBy("run_id").agg(
        *aliased_columns(
            first="min(struct(started_at, source_name, table_name, load_mode))",
            last="""max(struct(finished_at, run_status = 'failed' AS has_failed,
                               row_count, error_message, run_status))""",
        )
    )
    return merged_df.selectExpr(
        "run_id",
        "first.source_name",
        "first.table_name",
        "first.load_mode",
        "last.run_status",
        "last.row_count",
        "last.error_message",
        "first.started_at",
        "last.finished_at",
    )
