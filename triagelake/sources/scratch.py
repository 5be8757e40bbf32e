"""Shared scratch storage for intermediate results that must survive executor loss."""

import re
import tempfile
import uuid
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from triagelake.session import is_single_machine

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new location under ``spark.checkpoint.dir``.

    Results are read from it lazily, so it is left to the retention policy of the shared folder.
    """
    return f"{_scratch_root(spark).rstrip('/')}/triagelake-{purpose}-{uuid.uuid4().hex}"


def is_scratch_folder(location: str) -> bool:
    """Return whether a location is within a path generated by `new_scratch_folder`."""
    return re.search("/triagelake-[a-z-]+-[0-9a-f]{32}", location) is not None


def materialise(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, computing it once and truncating its lineage."""
    spark = df.sparkSession
    folder = new_scratch_folder(spark, "rows")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    return _local_scratch_root()


@cache
def _local_scratch_root() -> str:
    return Path(tempfile.mkdtemp(prefix="triagelake-")).as_uri()
