"""Corpus statistics from mergeable sketches, whose size is independent of the vocabulary size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexishard.operators.corpus import compute_line_lengths, tokenize

# Pre-aggregate sketches into this many groups, so no task merges one from every input partition.
MERGE_GROUPS = 256

# A theta sketch of 2^14 hashes counts exactly up to that size and within about 0.8% beyond it.
THETA_BITS = 14

# A frequent-items sketch with m counters overestimates by at most 3.5/m of the total item count.
COUNTERS_PER_SLOT = 8


def _tokenize_with_merge_groups(lines: DataFrame) -> DataFrame:
    return tokenize(
        lines.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
    )


def approx_vocabulary_size(raw_lines: DataFrame, by: str) -> DataFrame:
    """Estimate ``distinct_words`` per value of ``by``, plus a total row with ``scope`` 'all'.

    The sketch keeps the smallest hashes, so duplicate rows and row order do not affect the result.
    """
    merged_sketch = F.theta_union_agg("sketch", THETA_BITS)
    sketches = (
        _tokenize_with_merge_groups(raw_lines.select(by, "text"))
        .groupBy(by, "merge_group")
        .agg(F.theta_sketch_agg("word", THETA_BITS).alias("sketch"))
    )
    estimates = sketches.rollup(by).agg(
        F.when(F.grouping(by) == 1, "all").otherwise(by).alias("scope"),
        F.theta_sketch_estimate(merged_sketch).alias("distinct_words"),
    )
    # Groups without words, and the total of an empty table, have no sketch but still get a row.
    groups = raw_lines.select(F.lit(by).alias("scope"), by)
    total_row = raw_lines.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("scope")
    )
    return (
        estimates.unionByName(groups, allowMissingColumns=True)
        .unionByName(total_row, allowMissingColumns=True)
        .groupBy("scope", by)
        .agg(F.zeroifnull(F.max("distinct_words")).alias("distinct_words"))
    )


def approx_frequent_words(lines: DataFrame, vocab_size: int) -> DataFrame:
    """Return the words whose ``est_freq`` exceeds ``1 / vocab_size`` of all ``tokens``.

    The sketch never underestimates, and overestimates by less than half of that threshold. Every
    word above the threshold is therefore reported, and none below half of it.
    """
    num_counters = F.lit(COUNTERS_PER_SLOT * vocab_size)
    sketch = F.call_function("approx_top_k_accumulate", F.col("word"), num_counters)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    candidates = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * vocab_size)
    )
    return (
        _tokenize_with_merge_groups(lines.select("text"))
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("tokens"))
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("tokens").alias("tokens"))
        .select(F.inline(candidates).alias("word", "est_freq"), "tokens")
        .filter(F.col("est_freq") > F.col("tokens") / vocab_size)
    )


def line_length_quantiles(
    raw_lines: DataFrame, by: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the count and length percentiles of non-empty lines for each value of ``by``.

    The percentiles come from a histogram and are exact. The histogram stays small, because a corpus
    of n words has at most sqrt(2n) distinct line lengths.
    """
    histogram = (
        compute_line_lengths(raw_lines)
        .groupBy(by, "length")
        .count()
        .filter(F.col("length") > 0)
    )
    window = Window.partitionBy(by)
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("count").over(window.orderBy("length")),
            "all": F.sum("count").over(window),
        }
    )

    def length_at_percentile(percentile: int) -> Column:
        meets_threshold = 100 * F.col("up_to") >= percentile * F.col("all")
        return F.min(F.when(meets_threshold, F.col("length"))).alias(f"p{percentile}")

    return cumulative.groupBy(by).agg(
        F.sum("count").alias("num_lines"), *map(length_at_percentile, percentiles)
    )
