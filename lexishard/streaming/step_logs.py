"""Streaming aggregation of training step logs into per-epoch metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lexishard.cluster import checkpoint
from lexishard.operators.step_logs import (
    EPOCH_KEY,
    STEP_KEY,
    batch_aggregates,
    get_latest_attempts,
)
from lexishard.sources.keyed_table import NUM_BUCKETS, KeyedTable
from lexishard.sources.stores import StepStore
from lexishard.streaming.job import StreamingJob

STEP_SCHEMA = (
    "run_id bigint, shard int, iteration bigint, attempt int, epoch int, samples int, "
    "correct int, loss double"
)
METRICS_SCHEMA = "run_id bigint, epoch int, loss double, accuracy_pct double, batches bigint, predictions bigint"


class EpochMetricsStream(StreamingJob):
    """Maintains loss and accuracy per run and epoch.

    A retry replaces a step that was already aggregated, and a NaN cannot be subtracted from a
    running sum. The steps are therefore stored, and each micro-batch recomputes the epochs it
    affects from them.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = NUM_BUCKETS):
        super().__init__(spark, folder)
        self._steps = StepStore(spark, f"{folder}/steps", STEP_SCHEMA, buckets)
        self._epochs = KeyedTable(spark, f"{folder}/epochs", METRICS_SCHEMA, EPOCH_KEY)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        steps = stream_df.select(
            *STEP_KEY, "attempt", "epoch", "samples", "correct", "loss"
        )
        return steps.writeStream.foreachBatch(self._update)

    def read(self) -> DataFrame:
        """Return one row per run and epoch that has at least one step."""
        return self._epochs.read().filter(F.col("batches") > 0)

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = checkpoint(get_latest_attempts(batch_df))
        buckets = self._steps.buckets_of(updates)
        self._steps.merge(updates, batch_id, buckets)
        # A retry may have a different epoch than the step it replaces, so recompute both epochs.
        replaced = self._steps.read(batch_id - 1, buckets).join(
            updates, STEP_KEY, "left_semi"
        )
        affected = checkpoint(
            updates.select(EPOCH_KEY).union(replaced.select(EPOCH_KEY)).distinct()
        )
        steps = self._steps.read(batch_id, buckets).join(
            affected, EPOCH_KEY, "left_semi"
        )
        totals = steps.groupBy(EPOCH_KEY).agg(*batch_aggregates())
        self._epochs.upsert(affected.join(totals, EPOCH_KEY, "left"), batch_id)
