"""Base classes and helpers for streaming jobs: checkpointing, deduplication and triggers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lexishard.cluster import checkpoint
from lexishard.operators.corpus import LINE_KEY
from lexishard.sources.versions import VersionedOutput

# Duplicates can arrive arbitrarily late, so deduplication state cannot be expired by a watermark.
# RocksDB keeps the state on disk instead of on the heap, and uploads only each batch's changelog.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Unlike a batch job, a stream shuffles every duplicate before dropping it. Each Arrow batch is
    therefore deduplicated first, so that a heavily duplicated key cannot skew a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                ~batch.select(key_cols).to_pandas().duplicated().to_numpy()
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key_cols)
    )


def deduplicate_line_stream(stream_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Deduplicate lines by key and return the key columns, ``extra_cols`` and ``text``."""
    return deduplicate_stream(
        stream_df.select(*LINE_KEY, *extra_cols, "text"), LINE_KEY
    )


class StreamingJob(ABC):
    """Base class for a streaming job that stores its checkpoint and output in one folder.

    A new job on the same folder resumes from the checkpoint. Spark replays the interrupted
    micro-batch, and every sink here is idempotent: it skips batches it has already committed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and return the writer for its sink."""

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the query. ``trigger`` takes the arguments of ``DataStreamWriter.trigger``."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        with _with_default_conf(stream_df.sparkSession, STATE_DEFAULTS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all currently available data, then stop."""
        query = self.start(stream_df, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()


class AppendingJob(StreamingJob):
    """Streaming job that appends each micro-batch's results to a Parquet table exactly once.

    Each micro-batch is transformed as a static DataFrame, so it can be joined with a vocabulary of
    any size.
    """

    schema: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._batches = VersionedOutput(spark, f"{folder}/table")

    @abstractmethod
    def new_rows(self, stream_df: DataFrame) -> DataFrame:
        """Return the deduplicated stream."""

    @abstractmethod
    def transform(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to append, matching ``schema``."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self.new_rows(stream_df).writeStream.foreachBatch(self._append)

    def read(self) -> DataFrame:
        """Return all rows committed so far."""
        return self.spark.read.schema(self.schema).parquet(
            *self._batches.published().values()
        )

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize even a replayed batch, or its keys would be missing from the state store.
        batch_df = checkpoint(batch_df)
        if not self._batches.find(batch_id):
            with self._batches.publish(batch_id) as folder:
                self.transform(batch_df).write.parquet(folder)


@contextmanager
def _with_default_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
