"""Row numbers and running totals that avoid shuffling a whole group into one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexishard.cluster import checkpoint, estimate_task_count


def with_offsets(
    df: DataFrame,
    order_cols: Sequence[str],
    weight: Column | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``offset``, the total weight of the preceding rows in each row's group.

    Without a weight, this is the zero-based row number. ``order_cols`` must uniquely identify a
    row within its group.

    Rows are range-partitioned evenly, so a large group spans several partitions. Each partition
    computes a local prefix sum, then adds its first group's carry-over from earlier partitions.
    """
    num_partitions = estimate_task_count(df)
    # Range bounds are sampled. Checkpoint the input so that sampling does not recompute it, and
    # the partitioned result so that both downstream branches see the same bounds.
    df = checkpoint(df)
    partitioned = checkpoint(
        df.repartitionByRange(num_partitions, *group_cols, *order_cols).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_group": F.struct(*group_cols) if group_cols else F.lit(0),
                "_weight": (F.lit(1) if weight is None else weight).cast("bigint"),
            }
        )
    )
    # Only a partition's first group can have rows in earlier partitions, so there is at most one
    # carry-over per partition.
    carryovers = (
        partitioned.groupBy("_range", "_group")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            "_range",
            "_group",
            _preceding_weight_sum(["_group"], ["_range"]).alias("_carry"),
        )
        .filter(F.col("_carry") != 0)
    )
    # Repartition by id; the window's default hash partitioning would put several ranges in one task.
    return (
        partitioned.repartitionById(num_partitions, "_range")
        .withColumn(
            "_inside", _preceding_weight_sum(["_range", *group_cols], order_cols)
        )
        .join(F.broadcast(carryovers), ["_range", "_group"], "left")
        .select(
            *df.columns, (F.col("_inside") + F.zeroifnull("_carry")).alias("offset")
        )
    )


def _preceding_weight_sum(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("_weight").over(cumulative_window) - F.col("_weight")
