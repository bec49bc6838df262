"""Vocabulary construction. Token ids are contiguous and ordered by first occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexishard.cluster import checkpoint
from lexishard.operators.corpus import LINE_KEY, tokenize
from lexishard.operators.numbering import with_offsets

TOKEN_KEY = [*LINE_KEY, "pos"]


def word_counts(lines: DataFrame) -> DataFrame:
    """Return each distinct ``word`` with its ``freq`` and ``first_seen`` position.

    Taking the minimum of the three-field position struct would force a sort-based aggregation over
    every token. Instead, each task reads its lines in order and finds each word's first position
    with a hash aggregation, so the struct minimum only runs over one row per task and word.
    """
    tokens = tokenize(
        lines.select(*LINE_KEY, "text").sortWithinPartitions(LINE_KEY)
    ).withColumns(
        {"task": F.spark_partition_id(), "turn": F.monotonically_increasing_id()}
    )
    partial_counts = tokens.groupBy("task", "word").agg(
        F.count("*").alias("freq"),
        *[F.min_by(key_col, "turn").alias(key_col) for key_col in TOKEN_KEY],
    )
    return partial_counts.groupBy("word").agg(
        F.sum("freq").alias("freq"), F.min(F.struct(*TOKEN_KEY)).alias("first_seen")
    )


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` words with a 1-based ``rank``, breaking ties by first occurrence.

    ``counts`` is read twice and should be checkpointed. The first pass finds a frequency threshold
    to filter on, so that the final task does not merge ``limit`` rows from every partition.
    """
    top_freqs = counts.select("freq").distinct().orderBy(F.desc("freq")).limit(limit)
    candidates = counts.filter(F.col("freq") >= top_freqs.agg(F.min("freq")).first()[0])
    sort_order = [F.desc("freq"), F.asc("first_seen")]
    top_words = candidates.orderBy(sort_order).limit(limit)
    return top_words.withColumn("rank", F.row_number().over(Window.orderBy(sort_order)))


def fit_vocabulary(lines: DataFrame) -> DataFrame:
    """Return each distinct ``word`` with its 0-based ``token_id`` and ``freq``."""
    indexed_words = with_offsets(word_counts(lines), ["first_seen"])
    return indexed_words.select("word", F.col("offset").alias("token_id"), "freq")


def fit_capped_vocabulary(lines: DataFrame, max_size: int) -> DataFrame:
    """Build a vocabulary of at most ``max_size`` ids.

    If there are more distinct words than that, the ``max_size - 1`` most frequent get ids from 1.
    Id 0 is then the out-of-vocabulary token: its ``word`` is the empty string and its ``freq`` is
    the total frequency of all remaining words.
    """
    counts = checkpoint(word_counts(lines))
    num_words, num_tokens = counts.agg(F.count("*"), F.sum("freq")).first()
    is_capped = num_words > max_size
    top_words = most_frequent(counts, max_size - 1 if is_capped else max_size)
    row_number = F.row_number().over(Window.orderBy("first_seen")).cast("bigint")
    vocabulary = top_words.select(
        "word", (row_number if is_capped else row_number - 1).alias("token_id"), "freq"
    )
    if not is_capped:
        return vocabulary
    return vocabulary.union(
        top_words.agg(F.lit(""), F.lit(0), num_tokens - F.zeroifnull(F.sum("freq")))
    )


def next_free_id(vocabulary: DataFrame) -> int:
    """Return the maximum token id plus one, or 0 for an empty vocabulary."""
    return vocabulary.agg(F.zeroifnull(F.max("token_id") + 1)).first()[0]


def extend_vocabulary(
    vocabulary: DataFrame, counts: DataFrame, next_id: int
) -> DataFrame:
    """Assign token ids to new :func:`word_counts`, returning ``word``, ``token_id`` and ``freq``.

    Words already in ``vocabulary`` keep their id and any additional vocabulary columns. New words
    get ids starting at ``next_id``, and null in those columns.
    """
    joined = counts.join(vocabulary.drop("freq"), "word", "left")
    joined = with_offsets(joined, ["first_seen"], weight=F.col("token_id").isNull())
    token_id = F.coalesce("token_id", F.col("offset") + next_id)
    return joined.withColumn("token_id", token_id).drop("first_seen", "offset")
