"""Loading models from tables, and saving and loading model folders.

A model folder contains ``settings.json``, a ``vocabulary`` table and a ``weights`` table with one
row per matrix row.
"""

from __future__ import annotations

import json
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexishard.cluster import run_concurrently
from lexishard.model import blocks
from lexishard.model.network import (
    MAX_PARAMETERS,
    Architecture,
    InvalidModelError,
    Network,
    Tensors,
)
from lexishard.operators.encoding import Vocabulary
from lexishard.operators.language_model import LanguageModel
from lexishard.sources import filesystem

VOCABULARY_SCHEMA = "token_id bigint, word string"
WEIGHTS_SCHEMA = "tensor string, row_no int, weights array<float>"


def collect_tensors(
    weights_df: DataFrame, shapes: dict[str, tuple[int, int]]
) -> Tensors:
    """Collect ``tensor``, ``row_no`` and ``weights`` into matrices, raising on a shape mismatch.

    The data collected to the driver is bounded by ``shapes``, regardless of the table's size.
    """
    expected_rows = sum(n_rows for n_rows, _ in shapes.values())
    within_max_width = F.array_size("weights") <= max(
        width for _, width in shapes.values()
    )
    weights_col = F.when(within_max_width, F.col("weights").cast("array<float>")).alias(
        "weights"
    )
    table = (
        weights_df.select("tensor", "row_no", weights_col)
        .limit(expected_rows + 1)
        .toArrow()
    )
    if table.num_rows != expected_rows:
        raise InvalidModelError(
            f"the weights do not have the {expected_rows} rows of {shapes}"
        )
    return blocks.rows_to_tensors(table, shapes)


def network_from_tables(
    settings_df: DataFrame, weights_df: DataFrame, name: str
) -> Network:
    """Load the network called ``name`` from multi-model tables keyed by ``model_name``."""
    name_filter = F.col("model_name") == name
    settings_row = settings_df.filter(name_filter).drop("model_name").first()
    if settings_row is None:
        raise InvalidModelError(f"there is no model named {name!r}")
    architecture = Architecture(**settings_row.asDict())
    return Network(
        architecture,
        collect_tensors(weights_df.filter(name_filter), architecture.shapes),
    )


def collect_embedding(embedding_df: DataFrame) -> Tensors:
    """Collect one model's ``embedding`` matrix, inferring and validating its size from the rows."""
    height, width = embedding_df.agg(
        F.count("*"), F.max(F.array_size("weights"))
    ).first()
    if not height or height * width > MAX_PARAMETERS:
        raise InvalidModelError("the embedding is missing or too large")
    return collect_tensors(embedding_df, {"embedding": (height, width)})


def save_model(model: LanguageModel, folder: str) -> None:
    """Write a model to a new folder. ``settings.json`` is written last as a completion marker."""
    vocab_df = model.vocabulary.table
    spark = vocab_df.sparkSession
    weights_table = pa.table(blocks.tensors_to_rows(model.network.tensors))
    weights_df = spark.createDataFrame(weights_table, WEIGHTS_SCHEMA)
    run_concurrently(
        spark,
        lambda: weights_df.coalesce(1).write.parquet(f"{folder}/weights"),
        lambda: vocab_df.write.parquet(f"{folder}/vocabulary"),
    )
    settings_json = json.dumps(asdict(model.network.architecture))
    filesystem.create_file(spark, f"{folder}/settings.json", settings_json)


def load_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a model from a folder, validating its vocabulary and weights against its settings."""
    settings = json.loads(filesystem.read_file(spark, f"{folder}/settings.json"))
    architecture = Architecture(**settings)
    weights_df = spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{folder}/weights")
    vocab_df = spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{folder}/vocabulary")
    if not vocab_df.filter(
        ~F.col("token_id").between(0, architecture.vocab_size - 1)
    ).isEmpty():
        raise InvalidModelError(
            f"the vocabulary has ids that do not fit {architecture}"
        )
    network = Network(architecture, collect_tensors(weights_df, architecture.shapes))
    return LanguageModel(network, Vocabulary(vocab_df))
