"""Transformations on corpus lines with columns ``file_id``, ``line_no`` and ``text``.

Delivery is at-least-once, and duplicates of a line always have identical content. Operators with a
``raw_lines`` parameter accept duplicates and reduce row size before the deduplication shuffle.
All others expect unique lines, as returned by :func:`deduplicate_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexishard.functions.draws import uniform
from lexishard.functions.text import trim, word_count, words

LINE_KEY = ["file_id", "line_no"]
TRAIN, VALIDATION = "train", "validation"


def deduplicate_lines(raw_lines: DataFrame) -> DataFrame:
    """Deduplicate lines by key. Duplicates within a partition are dropped before the shuffle."""
    return raw_lines.dropDuplicates(LINE_KEY)


def clean_lines(raw_lines: DataFrame) -> DataFrame:
    """Trim the text, drop blank lines and deduplicate."""
    return deduplicate_lines(
        raw_lines.withColumn("text", trim("text")).filter(F.col("text") != "")
    )


def compute_line_lengths(raw_lines: DataFrame) -> DataFrame:
    """Replace ``text`` with its word count, ``length``, and deduplicate."""
    return deduplicate_lines(
        raw_lines.withColumn("length", word_count("text")).drop("text")
    )


def tokenize(lines: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``word``, with its zero-based position as ``pos``."""
    return lines.select("*", F.posexplode(words("text")).alias("pos", "word")).drop(
        "text"
    )


def with_split(
    lines: DataFrame, validation_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split`` ('train' or 'validation'), sampled independently per line based on its key."""
    is_validation = uniform("split", seed, *LINE_KEY) < validation_share
    return lines.withColumn("split", F.when(is_validation, VALIDATION).otherwise(TRAIN))
