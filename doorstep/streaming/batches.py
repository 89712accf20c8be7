"""Run a stream as a series of micro-batch updates to stored tables.

These streams must never drop late rows, so a watermark cannot be used to bound a state store.
State is kept in the tables instead, and each batch reads and rewrites only the affected partitions.
Spark replays an interrupted batch on restart, so every update must be idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

FILES_PER_BATCH = 1000


def start(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID, resuming from the checkpoint.

    Args:
        every: Trigger interval, such as ``"5 minutes"``. If omitted, the stream processes all
            available files and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.start(checkpointLocation=checkpoint)
