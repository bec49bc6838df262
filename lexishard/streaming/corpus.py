"""Streaming jobs that build a vocabulary and training samples from incoming lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lexishard.operators.encoding import Vocabulary
from lexishard.operators.windows import sliding_windows
from lexishard.sources.keyed_table import NUM_BUCKETS
from lexishard.sources.stores import VocabularyStore
from lexishard.streaming.job import AppendingJob, StreamingJob, deduplicate_line_stream


class VocabularyStream(StreamingJob):
    """Incrementally updates a vocabulary and its word counts. Stored token ids never change."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        base_vocab: Vocabulary,
        buckets: int = NUM_BUCKETS,
    ):
        super().__init__(spark, folder)
        self._store = VocabularyStore(spark, f"{folder}/vocabulary", buckets)
        self._start_from = base_vocab

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        self._store.start_from(self._start_from.table)
        return deduplicate_line_stream(stream_df).writeStream.foreachBatch(self._merge)

    def read(self) -> DataFrame:
        """Return the current vocabulary: ``word``, ``token_id``, ``is_new`` and ``freq``."""
        return self._store.read()

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._store.merge(batch_df, accumulate=True, version=batch_id + 1)


class SampleStream(AppendingJob):
    """Encodes lines and appends their samples to a training table."""

    schema = "file_id bigint, line_no bigint, window_no int, context array<bigint>, target bigint"

    def __init__(
        self, spark: SparkSession, folder: str, vocabulary: Vocabulary, window_size: int
    ):
        super().__init__(spark, folder)
        self._vocabulary = vocabulary
        self._window_size = window_size

    def new_rows(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_line_stream(stream_df)

    def transform(self, batch_df: DataFrame) -> DataFrame:
        return sliding_windows(self._vocabulary.encode(batch_df), self._window_size)
