"""Spark session utilities: shared scratch space, partition sizing and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
BYTES_PER_TASK = 1 << 20


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="lexishard-")
        spark.conf.set(CHECKPOINT_DIR_CONF, shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame once to the shared directory, preserving partitions and row order."""
    if vars(df).get("_is_checkpoint"):
        return df
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    checkpointed_df = df.checkpoint()
    checkpointed_df._is_checkpoint = True
    return checkpointed_df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the number of tasks for a stage whose parallelism must be fixed in advance.

    The result is at least one task per core. Beyond that it grows with Spark's input size estimate,
    up to the number of shuffle partitions.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    waves = 1 + estimated_bytes // (cores * BYTES_PER_TASK)
    return max(cores, min(waves * cores, get_shuffle_partitions(df.sparkSession)))


def spread(df: DataFrame) -> DataFrame:
    """Repartition rows evenly across all cores.

    Adaptive query execution sizes partitions by bytes, which leaves too few tasks for CPU-bound
    stages, where processing a row costs far more than shuffling it.
    """
    return df.repartition(estimate_task_count(df))


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_local_df(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame from records, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
