"""Scratch space on shared storage, so intermediate results survive executor loss."""

import logging
import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from doorstep.errors import DoorstepError

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """The path of an unused folder below the one that ``spark.checkpoint.dir`` names."""
    scratch_root = spark.conf.get(SHARED_FOLDER_SETTING, None)
    master = spark.conf.get("spark.master").partition("[")[0]
    if not scratch_root:
        if master != "local":
            raise DoorstepError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        scratch_root = _local_temp_folder()
    elif scratch_root.startswith("file:") and not master.startswith("local"):
        _warn_of_local_path(scratch_root)
    return f"{scratch_root.rstrip('/')}/doorstep/{spark.conf.get('spark.app.id')}/{label}-{uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write a DataFrame to scratch space as Parquet and read it back.

    Use this for results shared by several downstream steps. It truncates lineage, allows column
    pruning and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@cache
def _warn_of_local_path(path: str) -> None:
    log.warning("%s must be mounted on every machine, or jobs will lose rows", path)


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="doorstep-")
