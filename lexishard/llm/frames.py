"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexishard.cluster import checkpoint

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"
ROWS_PER_TASK = 1_000_000
KEY_TYPE = "struct<high: bigint, low: bigint>"

Value = TypeVar("Value")


def stage(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and let Spark clean up its shuffle files.

    Without cleanup, shuffle files from all earlier steps of a job would stay on executor disks.
    ``num_partitions`` coalesces the final stage of a step that is known to be small.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        # The setting only applies to DataFrames created while it is enabled.
        return checkpoint(
            df.coalesce(num_partitions) if num_partitions else df.select("*")
        )
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def stage_partitioned(df: DataFrame) -> DataFrame:
    """Like :func:`stage`, but preserve the partitioning so later steps can avoid a shuffle.

    AQE is disabled because Spark loses the partitioning when it checkpoints an adaptive plan.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(AQE_ENABLED_CONF)
    conf.set(AQE_ENABLED_CONF, "false")
    try:
        return stage(df)
    finally:
        conf.set(AQE_ENABLED_CONF, previous_value)


def task_count_for_size(
    spark: SparkSession, total_size: int, size_per_task: int = ROWS_PER_TASK
) -> int:
    """Return the number of tasks for a workload of the given size, at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / size_per_task)
    )


def document_key(*content_cols: str) -> Column:
    """Build a non-null join key that distinguishes rows with a null or duplicate ``doc_id``.

    Rows share a key only if they match on ``doc_id`` and on all of ``content_cols``.
    """
    return F.struct(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("high"),
        F.xxhash64("doc_id", *content_cols).alias("low"),
    )


def content_key(content: Column) -> Column:
    """Return a 128-bit hash of a string or binary column."""
    return F.struct(
        F.xxhash64(content).alias("high"), F.xxhash64(F.lit(1), content).alias("low")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``lookup_df`` on ``key`` and add its ``value`` as ``output_col`` (null if unmatched)."""
    key_col = unique_column_name(df, "found_key")
    value_col = unique_column_name(df, "found_value")
    lookup_df = lookup_df.select(
        F.col("key").alias(key_col), F.col("value").alias(value_col)
    )
    joined = df.join(lookup_df, key == F.col(key_col), "left")
    return joined.withColumn(output_col, F.col(value_col)).drop(key_col, value_col)


class PortableBroadcast(Generic[Value]):
    """A broadcast value pickled with its class definitions, so executors need not install them."""

    def __init__(self, spark: SparkSession, value: Value) -> None:
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def load(self) -> Value:
        """Deserialize a task-local copy of the value."""
        return cloudpickle.loads(self._pickled.value)
