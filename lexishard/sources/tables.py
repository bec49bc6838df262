"""The input tables, each stored as ``<data_dir>/<name>.parquet`` (a file or a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexishard.sources import filesystem

# Process a backlog in micro-batches of about this size, so a failure reprocesses only one batch.
BYTES_PER_TRIGGER = 64 << 30

SCHEMAS = {
    "corpus_lines": "file_id bigint, line_no bigint, text string, folder string, read_at timestamp",
    "text_files": "file_id bigint, path string, content binary",
    "prompts": (
        "prompt_id bigint, prompt string, n_tokens int, temperature double, asked_at timestamp"
    ),
    "token_sequences": "sequence_id bigint, token_ids array<bigint>",
    "token_scores": "request_id bigint, scores array<float>, temperature double, draw double",
    "train_runs": (
        "run_id bigint, profile string, batch_size int, epochs int, learning_rate double, "
        "decay_rate double, shards int, n_lines bigint, started_at timestamp"
    ),
    "train_steps": (
        "run_id bigint, shard int, iteration bigint, attempt int, epoch int, samples int, "
        "correct int, loss double, gradient array<float>, logged_at timestamp"
    ),
    "shard_weights": (
        "run_id bigint, epoch int, shard int, chunk_no int, samples bigint, weights array<float>"
    ),
    "metrics_files": "run_id bigint, content string",
    "saved_vocab": "token_id bigint, word string",
    "saved_models": (
        "model_name string, vocab_size int, embedding_size int, window_size int, hidden_size int"
    ),
    "saved_weights": "model_name string, tensor string, row_no int, weights array<float>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, without deduplicating rows."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Read a table as a file stream. Each micro-batch contains at least one file."""
    path = f"{data_dir}/{name}.parquet"
    if filesystem.is_file(spark, path):
        # The file stream source accepts a folder or a glob pattern, but not a single file path.
        path = f"{data_dir}/{{{name}}}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", bytes_per_trigger).parquet(path)
