"""End-to-end job: train a model on a corpus, generate completions, and write texts and metrics."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame

from lexishard.functions.text import trim
from lexishard.operators.generation import generate
from lexishard.operators.language_model import LanguageModel
from lexishard.operators.prompts import prompt_or_default
from lexishard.settings import TrainingSettings
from lexishard.sources.text_files import write_lines
from lexishard.sources.versions import VersionedOutput
from lexishard.training.run import TrainingRun

log = logging.getLogger(__name__)


def train_and_generate_text(
    lines: DataFrame,
    prompts: DataFrame,
    settings: TrainingSettings,
    output: str,
    run_name: str | None = None,
    single_file: bool = False,
    temper_probabilities: bool = False,
) -> DataFrame:
    """Train a model, generate completions for the prompts and return the saved completions.

    Under ``output``, epochs are saved to ``runs/<run_name>``, their metrics CSV to ``metrics`` and
    completions to ``texts``. Pass the name of an existing run to resume it; by default a new run
    is started.
    """
    run_dir = f"{output}/runs/{run_name or uuid.uuid4().hex[:12]}"
    log.info("storing the run in %s", run_dir)
    run = TrainingRun(lines.sparkSession, run_dir, settings, f"{output}/metrics")
    run.train(lines)
    log.info(
        "the model is in %s, its metrics in %s",
        run.model_folder(),
        run.metrics_csv.current(),
    )
    return generate_completions(
        prompts,
        run.model(),
        f"{output}/texts",
        settings.seed,
        single_file,
        temper_probabilities,
    )


def generate_completions(
    prompts: DataFrame,
    model: LanguageModel,
    output: str,
    seed: int = 42,
    single_file: bool = False,
    temper_probabilities: bool = False,
) -> DataFrame:
    """Generate a completion per prompt, publish them under ``output`` and return the saved rows.

    Each output version contains the ``answers`` table and a ``text`` directory with one plain-text
    line per accepted prompt.
    """
    spark = prompts.sparkSession
    normalized_prompts = prompts.withColumn("prompt", trim(prompt_or_default()))
    completions = generate(
        normalized_prompts, model, seed, temper_probabilities, keep=["prompt"]
    )
    completions = completions.select("prompt_id", "prompt", "n_generated", "text")
    with VersionedOutput(spark, output).publish() as version_dir:
        completions.write.parquet(f"{version_dir}/answers")
        saved_df = spark.read.schema(completions.schema).parquet(
            f"{version_dir}/answers"
        )
        write_lines(
            saved_df.dropna(subset="text"),
            "prompt_id",
            f"{version_dir}/text",
            single_file,
        )
    log.info("the texts are in %s/text", version_dir)
    return saved_df
