"""Jobs that generate prompt completions with the saved models."""

from __future__ import annotations

from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexishard.operators import generation
from lexishard.plans import inputs
from lexishard.sources.models import load_model, save_model
from lexishard.sources.tables import read_table


def generate_text(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    temper_probabilities: bool = False,
) -> DataFrame:
    """Complete each prompt with the wide model using temperature sampling; write the results."""
    model = inputs.load_saved_model(spark, data_dir, inputs.WIDE)
    prompts = inputs.prompts(spark, data_dir)
    completions = generation.generate(
        prompts, model, temper_probabilities=temper_probabilities
    )
    return _write_and_read_back(completions, output)


def generate_text_from_probabilities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Generate and write base model completions, applying temperature to the probabilities.

    Probabilities differ by at most 1, so the output is far more random than with logits.
    """
    model = inputs.load_saved_model(spark, data_dir, inputs.BASE)
    completions = generation.generate(
        inputs.prompts(spark, data_dir), model, temper_probabilities=True
    )
    return _write_and_read_back(generation.with_start_id(completions), output)


def _write_and_read_back(completions: DataFrame, output: str | None) -> DataFrame:
    spark = completions.sparkSession
    with inputs.get_output_versions(spark, output).publish() as folder:
        completions.write.parquet(folder)
    return spark.read.schema(completions.schema).parquet(folder)


def generate_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete each prompt with the wide model using greedy decoding."""
    model = inputs.load_saved_model(spark, data_dir, inputs.WIDE)
    return generation.generate_greedy(inputs.prompts(spark, data_dir), model)


def top_next_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide model's top five next-word predictions for each prompt."""
    model = inputs.load_saved_model(spark, data_dir, inputs.WIDE)
    return generation.predict_top_words(inputs.prompts(spark, data_dir), model, 5)


def temperature_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the wide model's next-token diversity at five temperatures, to help choose one."""
    model = inputs.load_saved_model(spark, data_dir, inputs.WIDE)
    temperatures = [0.2, 0.5, 0.7, 1.0, 1.5]
    sweep = generation.temperature_sweep(
        inputs.prompts(spark, data_dir), model, temperatures
    )
    return sweep.withColumn("temperature", F.col("temperature").cast("decimal(2,1)"))


def sample_with_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one token per request from external logits, using its temperature and uniform draw."""
    sampled_tokens = generation.sample_with_temperature(
        read_table(spark, data_dir, "token_scores")
    )
    return sampled_tokens.select("request_id", "token_id", "probability")


SAMPLE_WITH_TEMPERATURE_SQL = """
WITH requests AS (SELECT *, coalesce(temperature, 0.7) AS t FROM token_scores),
weights AS (
    SELECT request_id, draw, generate_subscripts(scores, 1) - 1 AS token_id,
           exp((unnest(scores)::DOUBLE - list_max(scores)) / t) AS weight
    FROM requests WHERE t > 0 AND isfinite(t) AND list_bool_and([isfinite(s) FOR s IN scores])
),
shares AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY request_id) AS probability FROM weights
),
running AS (
    SELECT *, sum(probability) OVER (PARTITION BY request_id ORDER BY token_id) >= draw AS reached
    FROM shares
),
picks AS (SELECT DISTINCT ON (request_id) * FROM running ORDER BY reached DESC, token_id)
SELECT request_id, token_id, probability FROM token_scores LEFT JOIN picks USING (request_id)
"""


def save_load_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each saved model to its own folder, reload it, and score the prompts with it."""
    model_names = [
        row.model_name for row in read_table(spark, data_dir, "saved_models").collect()
    ]
    with inputs.get_output_versions(spark, output).publish() as version_folder:
        model_folders = {
            name: f"{version_folder}/model-{quote(name, safe='')}"
            for name in model_names
        }
        for name, folder in model_folders.items():
            save_model(inputs.load_saved_model(spark, data_dir, name), folder)
    prompts = inputs.prompts(spark, data_dir)
    predictions = [
        generation.predict_top_words(prompts, load_model(spark, folder), 1).select(
            F.lit(name).alias("model_name"),
            "prompt_id",
            F.col("token_id").alias("prediction"),
            "word",
            "probability",
        )
        for name, folder in model_folders.items()
    ]
    return reduce(DataFrame.union, predictions)
