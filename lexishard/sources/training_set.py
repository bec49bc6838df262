"""A training set stored as the full corpus vocabulary and pairs of adjacent token ids.

The folder contains the tables ``vocabulary``, ``samples/split=train`` and
``samples/split=validation``, each of which can be read independently.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexishard.cluster import checkpoint, run_concurrently
from lexishard.operators.corpus import TRAIN, VALIDATION, with_split
from lexishard.operators.encoding import Vocabulary
from lexishard.operators.vocabulary import fit_vocabulary
from lexishard.operators.windows import as_id_pairs, sliding_windows

VOCABULARY_SCHEMA = "word string, token_id bigint, freq bigint"
SAMPLES_SCHEMA = (
    "file_id bigint, line_no bigint, window_no int, context_id bigint, target_id bigint, "
    "split string"
)


def write(
    lines_df: DataFrame, folder: str, validation_share: float = 0.2, seed: int = 42
) -> None:
    """Write the three tables to a new folder. The vocabulary is fitted on both splits."""
    spark = lines_df.sparkSession
    lines_df = checkpoint(lines_df)
    fit_vocabulary(lines_df).write.parquet(f"{folder}/vocabulary")
    encoded_df = Vocabulary(read_vocabulary(spark, folder)).encode(lines_df)
    encoded_df = checkpoint(with_split(encoded_df, validation_share, seed))
    # Filtering the encoded lines twice is much cheaper than sorting all samples by split once.
    write_tasks = []
    for split in (TRAIN, VALIDATION):
        pairs_df = as_id_pairs(
            sliding_windows(encoded_df.filter(F.col("split") == split), window_size=1)
        )
        write_tasks.append(
            partial(pairs_df.write.parquet, f"{folder}/samples/split={split}")
        )
    run_concurrently(spark, *write_tasks)


def read_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored words with their token ids and frequencies."""
    return spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{folder}/vocabulary")


def read_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Read the samples of both splits. Filtering on ``split`` prunes the other partition."""
    return spark.read.schema(SAMPLES_SCHEMA).parquet(f"{folder}/samples")
