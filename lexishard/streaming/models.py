"""Streaming jobs for text generation, model evaluation and incremental training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lexishard.cluster import checkpoint
from lexishard.functions.arrays import count_occurrences
from lexishard.operators.corpus import LINE_KEY
from lexishard.operators.encoding import UNKNOWN
from lexishard.operators.evaluation import is_correct
from lexishard.operators.generation import generate
from lexishard.operators.language_model import LanguageModel
from lexishard.operators.prompts import PROMPT_KEY
from lexishard.operators.scoring import score_lines
from lexishard.settings import TrainingSettings
from lexishard.sources import filesystem
from lexishard.sources.keyed_table import KeyedTable
from lexishard.sources.models import load_model, save_model
from lexishard.sources.versions import VersionedOutput
from lexishard.streaming.job import (
    AppendingJob,
    StreamingJob,
    deduplicate_stream,
    deduplicate_line_stream,
)
from lexishard.training.data import Shards
from lexishard.training.epochs import train_epoch

SECONDS_PER_DAY = 86_400


class GenerationStream(AppendingJob):
    """Generates one sampled continuation for each distinct prompt key."""

    schema = (
        "prompt_id bigint, status string, context array<bigint>, n_generated int, "
        "draws array<double>, token_ids array<bigint>, text string"
    )

    def __init__(
        self, spark: SparkSession, folder: str, model: LanguageModel, seed: int = 42
    ):
        super().__init__(spark, folder)
        self._model = model
        self._seed = seed

    def new_rows(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(stream_df, PROMPT_KEY)

    def transform(self, batch_df: DataFrame) -> DataFrame:
        return generate(batch_df, self._model, self._seed)


class DailyEvaluationStream(StreamingJob):
    """Tracks a model's accuracy, loss and out-of-vocabulary targets per UTC day of ``read_at``."""

    def __init__(self, spark: SparkSession, folder: str, model: LanguageModel):
        super().__init__(spark, folder)
        schema = (
            "read_date date, samples bigint, unknown_targets bigint, correct bigint, "
            "summed_loss double"
        )
        self._days = KeyedTable(
            spark, f"{folder}/days", schema, ["read_date"], buckets=1
        )
        self._model = model

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        day = F.floor(F.unix_seconds("read_at") / SECONDS_PER_DAY).cast("int")
        lines = deduplicate_line_stream(
            stream_df, F.date_from_unix_date(day).alias("read_date")
        )
        return lines.writeStream.foreachBatch(self._add)

    def read(self) -> DataFrame:
        """Return one row per day that has samples.

        Lines without a timestamp are grouped under a null ``read_date``.
        """
        return self._days.read().select(
            "read_date",
            "samples",
            "unknown_targets",
            (F.col("correct") / F.col("samples")).alias("accuracy"),
            (F.col("summed_loss") / F.col("samples")).alias("loss"),
        )

    def _add(self, lines: DataFrame, batch_id: int) -> None:
        updates = checkpoint(self._day_totals(checkpoint(lines)))
        stored = self._days.read()
        stored = stored.join(
            updates, stored.read_date.eqNullSafe(updates.read_date), "left_semi"
        )
        sums = [F.sum(name).alias(name) for name in updates.drop("read_date").columns]
        self._days.upsert(
            updates.unionByName(stored).groupBy("read_date").agg(*sums), batch_id
        )

    def _day_totals(self, lines: DataFrame) -> DataFrame:
        encoded = self._model.vocabulary.encode(lines, unknown_id=UNKNOWN)
        window_size = self._model.window_size
        targets = F.slice("token_ids", window_size + 1, F.array_size("token_ids"))
        encoded = encoded.withColumn(
            "unknown_in_line", count_occurrences(targets, UNKNOWN)
        )
        unknown_count = F.when(F.col("window_no") == 0, F.col("unknown_in_line"))
        scored = score_lines(encoded.drop(*LINE_KEY), self._model.network)
        return scored.groupBy("read_date").agg(
            F.count("*").alias("samples"),
            F.sum(unknown_count).alias("unknown_targets"),
            F.count_if(is_correct()).alias("correct"),
            F.sum("loss").alias("summed_loss"),
        )


class TrainingStream(StreamingJob):
    """Trains a model for one epoch on each micro-batch of new lines and saves each version.

    Only the learning rate, dropout, batch size, shard count and seed settings apply. There is no
    validation split.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial_model: LanguageModel,
        settings: TrainingSettings,
    ):
        super().__init__(spark, folder)
        self._models = VersionedOutput(spark, f"{folder}/models")
        self._start_from = initial_model
        self._settings = settings

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return deduplicate_line_stream(stream_df).writeStream.foreachBatch(self._train)

    def model(self) -> LanguageModel:
        """Return the latest saved model, or the initial model if none has been saved."""
        _, folder = self._models.latest()
        return load_model(self.spark, folder) if folder else self._start_from

    def trained_samples(self) -> int:
        """Return the total number of samples this stream has trained the latest model on."""
        _, folder = self._models.latest()
        return (
            int(filesystem.read_file(self.spark, f"{folder}/samples.txt"))
            if folder
            else 0
        )

    def _train(self, lines: DataFrame, batch_id: int) -> None:
        lines = checkpoint(lines)
        if self._models.find(batch_id):
            return
        model = self.model()
        encoded = checkpoint(self._start_from.vocabulary.encode(lines))
        shards = Shards.at_random(encoded, model.window_size, self._settings)
        if not shards.sizes:
            return
        epoch = train_epoch(shards, model.network, self._settings, number=1)
        trained_samples = self.trained_samples() + epoch.predictions
        with self._models.publish(batch_id) as folder:
            save_model(LanguageModel(epoch.network, model.vocabulary), folder)
            filesystem.create_file(
                self.spark, f"{folder}/samples.txt", str(trained_samples)
            )
