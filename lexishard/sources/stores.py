"""Keyed tables that batch and streaming jobs update incrementally with upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexishard.cluster import checkpoint
from lexishard.operators.step_logs import STEP_KEY, get_latest_attempts
from lexishard.operators.vocabulary import extend_vocabulary, next_free_id, word_counts
from lexishard.sources.keyed_table import NUM_BUCKETS, KeyedTable
from lexishard.sources.tables import SCHEMAS


class VocabularyStore(KeyedTable):
    """A vocabulary whose words are never removed. ``is_new`` flags words added after seeding."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = NUM_BUCKETS):
        schema = "word string, token_id bigint, is_new boolean, freq bigint"
        super().__init__(spark, folder, schema, ["word"], buckets=buckets)

    def start_from(self, vocab_df: DataFrame) -> None:
        """Seed the store with a vocabulary as version 0, unless it is already initialized."""
        if self.version < 0:
            initial_df = vocab_df.withColumns(
                {"is_new": F.lit(False), "freq": F.lit(0)}
            )
            self.upsert(initial_df, next_id=next_free_id(vocab_df))

    def merge(
        self, lines_df: DataFrame, accumulate: bool = False, version: int | None = None
    ) -> None:
        """Assign the next available ids to new words and update the word frequencies.

        By default all stored counts are overwritten, with 0 for words absent from ``lines_df``, so
        the merge is idempotent. With ``accumulate`` the counts are added instead, only the buckets
        of the incoming words are read, and idempotency depends on passing ``version``.
        """
        counts_df = checkpoint(word_counts(lines_df))
        next_id = self.notes.get("next_id", 0)
        stored_df = self.read(
            buckets=self.buckets_of(counts_df) if accumulate else None
        )
        stored_df = stored_df.withColumnRenamed("freq", "stored_freq")
        merged_df = extend_vocabulary(stored_df, counts_df, next_id).fillna(
            True, "is_new"
        )
        if accumulate:
            merged_df = merged_df.withColumn(
                "freq", F.col("freq") + F.zeroifnull("stored_freq")
            )
        else:
            absent_df = stored_df.join(counts_df, "word", "left_anti").withColumn(
                "freq", F.lit(0)
            )
            merged_df = merged_df.unionByName(absent_df)
        changed_df = checkpoint(merged_df.filter(~F.equal_null("freq", "stored_freq")))
        self.upsert(changed_df, version, next_id=max(next_id, next_free_id(changed_df)))


class StepStore(KeyedTable):
    """The step log, deduplicated to the latest attempt of each step."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str = SCHEMAS["train_steps"],
        buckets: int = NUM_BUCKETS,
    ):
        super().__init__(spark, folder, schema, STEP_KEY, buckets=buckets)

    def merge(
        self,
        steps_df: DataFrame,
        version: int | None = None,
        buckets: Sequence[int] | None = None,
    ) -> None:
        """Upsert steps that are new or have a higher attempt number, regardless of load order.

        Only the ``buckets`` of the incoming runs are read; pass them if they are already known.
        """
        stored_df = self.read(
            buckets=self.buckets_of(steps_df) if buckets is None else buckets
        )
        loaded_df = get_latest_attempts(steps_df).alias("loaded")
        stored_df = stored_df.alias("stored")
        stale_cond = [
            F.col(f"loaded.{key}") == F.col(f"stored.{key}") for key in STEP_KEY
        ]
        stale_cond.append(F.col("loaded.attempt") <= F.col("stored.attempt"))
        self.upsert(loaded_df.join(stored_df, stale_cond, "left_anti"), version)
