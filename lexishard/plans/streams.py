"""Streaming jobs. Each processes all available input, stops, and returns its stored result.

Rerunning a job with the same ``output`` processes only the files added since the previous run.
The whole backlog is always processed, in micro-batches of about ``bytes_per_trigger``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lexishard.cluster import checkpoint, run_concurrently, create_local_df
from lexishard.operators.evaluation import measure
from lexishard.operators.generation import with_start_id
from lexishard.operators.windows import as_id_pairs, count_samples
from lexishard.plans import inputs
from lexishard.plans.step_logs import EPOCH_TOTALS_SQL
from lexishard.plans.training import FINE_TUNING
from lexishard.sources.tables import BYTES_PER_TRIGGER, stream_table
from lexishard.streaming.corpus import SampleStream, VocabularyStream
from lexishard.streaming.models import (
    DailyEvaluationStream,
    GenerationStream,
    TrainingStream,
)
from lexishard.streaming.step_logs import EpochMetricsStream


def stream_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Update the saved vocabulary and word counts from incoming lines, preserving existing ids."""
    saved_vocab = inputs.load_saved_vocabulary(spark, data_dir)
    job = VocabularyStream(
        spark, inputs.resolve_output_folder(spark, output), saved_vocab
    )
    job.catch_up(stream_table(spark, data_dir, "corpus_lines", bytes_per_trigger))
    return job.read()


def stream_training_samples(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Encode incoming lines and append their samples (window size 1) to a training table."""
    saved_vocab = inputs.load_saved_vocabulary(spark, data_dir)
    job = SampleStream(
        spark, inputs.resolve_output_folder(spark, output), saved_vocab, window_size=1
    )
    job.catch_up(stream_table(spark, data_dir, "corpus_lines", bytes_per_trigger))
    return as_id_pairs(job.read())


STREAM_TRAINING_SAMPLES_SQL = f"""
WITH {inputs.SAVED_PAIRS_SQL}
SELECT file_id, line_no, window_no, context AS context_id, target AS target_id FROM pairs
"""


def stream_generate_text(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Sample one continuation from the base model for each incoming prompt."""
    model = inputs.load_saved_model(spark, data_dir, inputs.BASE)
    job = GenerationStream(spark, inputs.resolve_output_folder(spark, output), model)
    job.catch_up(stream_table(spark, data_dir, "prompts", bytes_per_trigger))
    return with_start_id(job.read())


def stream_epoch_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Incrementally update loss and accuracy per run and epoch as steps and retries are logged."""
    job = EpochMetricsStream(spark, inputs.resolve_output_folder(spark, output))
    job.catch_up(stream_table(spark, data_dir, "train_steps", bytes_per_trigger))
    return job.read()


STREAM_EPOCH_METRICS_SQL = f"""
WITH {EPOCH_TOTALS_SQL} SELECT run_id, epoch, loss, accuracy_pct, batches, predictions FROM totals
"""


def stream_daily_evaluation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Track the base model's daily accuracy, loss and out-of-vocabulary words on incoming text."""
    model = inputs.load_saved_model(spark, data_dir, inputs.BASE)
    job = DailyEvaluationStream(
        spark, inputs.resolve_output_folder(spark, output), model
    )
    job.catch_up(stream_table(spark, data_dir, "corpus_lines", bytes_per_trigger))
    return job.read()


def stream_train_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Fine-tune the base model on incoming lines and report its loss on the held-out text files."""
    base_model = inputs.load_saved_model(spark, data_dir, inputs.BASE)
    job = TrainingStream(
        spark, inputs.resolve_output_folder(spark, output), base_model, FINE_TUNING
    )
    job.catch_up(stream_table(spark, data_dir, "corpus_lines", bytes_per_trigger))
    test_df = checkpoint(
        count_samples(base_model.samples(inputs.file_lines(spark, data_dir)))
    )
    base_metrics, final_metrics = run_concurrently(
        spark,
        *[
            partial(measure, test_df, model.network)
            for model in (base_model, job.model())
        ],
    )
    summary = {
        "trained_samples": job.trained_samples(),
        "test_samples": base_metrics.samples,
        "saved_loss": base_metrics.loss,
        "final_loss": final_metrics.loss,
    }
    schema = "trained_samples bigint, test_samples bigint, saved_loss double, final_loss double"
    return create_local_df(spark, [summary], schema)
