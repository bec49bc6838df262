"""Sliding-window samples and mini-batches.

A sample consists of a ``context`` of consecutive tokens from one line and a ``target``, the token
that follows them. Its ``window_no`` is the position of its first token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexishard.functions.arrays import index_range
from lexishard.operators.corpus import LINE_KEY

SAMPLE_KEY = [*LINE_KEY, "window_no"]


def sample_count(length: Column, window_size: Column | int) -> Column:
    """Return the number of samples in a line of ``length`` tokens."""
    return F.greatest(length - window_size, F.lit(0))


def sliding_windows(
    sequences: DataFrame,
    window_size: int,
    tokens_col: str = "token_ids",
    keep_short: bool = False,
) -> DataFrame:
    """Explode ``tokens_col`` into one row per sample: ``window_no``, ``context`` and ``target``.

    With ``keep_short``, a non-empty sequence that is too short for a full window yields a single
    sample with a shorter context.
    """
    tokens = F.col(tokens_col)
    length = F.array_size(tokens_col)
    start = F.col("window_no")
    context_size = F.lit(window_size)
    if keep_short:
        context_size = F.least(context_size, F.greatest(length - 1, F.lit(0)))
    return (
        sequences.withColumn("window_no", F.explode(index_range(length - context_size)))
        .withColumn("context", F.slice(tokens, start + 1, context_size))
        .withColumn("target", tokens[start + context_size])
        .drop(tokens_col)
    )


def as_id_pairs(samples: DataFrame, *extra_cols: str) -> DataFrame:
    """Project samples of window size 1 to their key, ``context_id`` and ``target_id``."""
    id_cols = F.col("context")[0].alias("context_id"), F.col("target").alias(
        "target_id"
    )
    return samples.select(*SAMPLE_KEY, *id_cols, *extra_cols)


def count_samples(samples: DataFrame) -> DataFrame:
    """Count the ``samples`` for each distinct ``context`` and ``target`` pair."""
    return samples.groupBy("context", "target").agg(F.count("*").alias("samples"))
