"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A build compiles far more classes than the default cache size of 100, and reuses many.
    "spark.sql.codegen.cache.maxEntries": "5000",
}


def build_session(local_cores: int | None = None, **config: str) -> SparkSession:
    """Get or create a Spark session.

    Without ``local_cores``, the master and resource sizing are left to ``spark-submit``. These
    settings don't affect results, so the library also works with any other session.
    """
    local_config = {}
    if local_cores:
        local_config = {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            "spark.driver.memory": "8g",
            "spark.ui.showConsoleProgress": "false",
        }
    builder = SparkSession.builder.appName("doorstep")
    return builder.config(map=SESSION_DEFAULTS | local_config | config).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order.

    This keeps the cluster busy while a step waits on straggler tasks. All steps finish before the
    first error is raised, so none is left writing in the background.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
