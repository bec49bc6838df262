"""Exact statistics for profiling a corpus before training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexishard.cluster import checkpoint, create_local_df
from lexishard.functions.text import words
from lexishard.operators.contexts import count_contexts
from lexishard.operators.corpus import LINE_KEY, compute_line_lengths, tokenize
from lexishard.operators.encoding import Vocabulary
from lexishard.operators.summaries import summary_rows
from lexishard.operators.vocabulary import most_frequent, word_counts
from lexishard.operators.windows import sliding_windows


def corpus_stats(raw_lines: DataFrame) -> DataFrame:
    """Return one row of file, line, token and distinct word counts, without shuffling line text."""
    line_stats = compute_line_lengths(raw_lines).agg(
        F.count_distinct("file_id").alias("files"),
        F.count("*").alias("raw_lines"),
        F.count_if(F.col("length") > 0).alias("num_lines"),
        F.sum("length").alias("tokens"),
        F.max("length").alias("longest_line"),
    )
    word_stats = tokenize(raw_lines).agg(
        F.count_distinct("word").alias("vocabulary_size")
    )
    stat_cols = [
        "files",
        "raw_lines",
        "num_lines",
        "tokens",
        "vocabulary_size",
        "longest_line",
    ]
    combined = line_stats.unionByName(word_stats, allowMissingColumns=True)
    return combined.agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in stat_cols])


def profile_window_sizes(lines: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    """Count samples, lines too short for a sample, and distinct contexts per window size."""
    totals = count_contexts(lines, window_sizes)
    size_rows = [{"window_size": window_size} for window_size in window_sizes]
    sizes = create_local_df(lines.sparkSession, size_rows, "window_size int")
    return sizes.join(totals, "window_size", "left").fillna(0)


def top_bigrams(lines: DataFrame, limit: int) -> DataFrame:
    """Return the most frequent bigrams, with their conditional probability given the first word."""
    samples = sliding_windows(lines.select(words("text").alias("words")), 1, "words")
    bigrams = samples.select(
        F.col("context")[0].alias("context_word"), F.col("target").alias("target_word")
    )
    counts = checkpoint(
        bigrams.groupBy(bigrams.columns).agg(F.count("*").alias("samples"))
    )
    order = [F.desc("samples"), F.asc("context_word"), F.asc("target_word")]
    rank = F.row_number().over(Window.orderBy(order)).alias("rank")
    top = counts.orderBy(order).limit(limit).select(rank, "*")
    return (
        counts.select("context_word", F.col("samples").alias("of_context"))
        .join(F.broadcast(top), "context_word")
        .groupBy(top.columns)
        .agg((F.col("samples") / F.sum("of_context")).alias("share"))
    )


def vocabulary_coverage(lines: DataFrame, vocab_sizes: Sequence[int]) -> DataFrame:
    """Count the retained words, and the tokens and bigrams they cover, per vocabulary size."""
    counts = checkpoint(word_counts(lines))
    top_words = checkpoint(
        most_frequent(counts, max(vocab_sizes) + 1).select("word", "rank")
    )
    num_words = top_words.count()
    cutoffs = {
        size: num_words if num_words <= size else size - 1 for size in vocab_sizes
    }
    # Encode each word as the smallest rank cutoff that includes it, so one pass covers all sizes.
    oov_level = max(vocab_sizes) + 1
    candidate_levels = [
        F.when(F.col("rank") <= cutoff, cutoff) for cutoff in cutoffs.values()
    ]
    level_vocab = Vocabulary(
        top_words.withColumn("token_id", F.least(*candidate_levels, F.lit(oov_level)))
    )
    level_counts = (
        level_vocab.encode(lines, unknown_id=oov_level)
        .select("token_ids", F.posexplode_outer("token_ids").alias("pos", "level"))
        .groupBy("level", F.get("token_ids", F.col("pos") + 1).alias("next_level"))
        .count()
    )

    def count_tokens(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    def build_summary(size: int, cutoff: int) -> dict[str, Column]:
        is_covered = F.col("level") <= cutoff
        return {
            "vocab_size": F.lit(size),
            "kept_words": F.lit(cutoff).cast("bigint"),
            "covered_tokens": count_tokens(is_covered),
            "coverage": F.try_divide(
                count_tokens(is_covered), count_tokens(F.isnotnull("level"))
            ),
            "covered_samples": count_tokens(
                is_covered & (F.col("next_level") <= cutoff)
            ),
        }

    return summary_rows(
        level_counts, [build_summary(size, cutoff) for size, cutoff in cutoffs.items()]
    )


def unknown_words_by_file(lines: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the out-of-vocabulary words in each file and find the most frequent one."""
    tokens = lines.withColumn("words", words("text")).select(
        *LINE_KEY,
        F.array_size("words").alias("length"),
        F.posexplode_outer("words").alias("pos", "word"),
    )
    is_line_start = F.zeroifnull("pos") == 0
    unknown_word = F.col("unknown")
    # Keep only unknown words and each line's first token, which supplies the line length.
    counts = (
        vocabulary.with_ids(tokens)
        .withColumn("unknown", F.when(F.col("token_id").isNull(), F.col("word")))
        .filter(is_line_start | unknown_word.isNotNull())
        .groupBy("file_id", "unknown")
        .agg(
            F.sum(F.when(is_line_start, F.col("length"))).alias("tokens"),
            F.count(unknown_word).alias("freq"),
            F.min(F.struct("line_no", "pos")).alias("first_seen"),
        )
    )
    return counts.groupBy("file_id").agg(
        F.zeroifnull(F.sum("tokens")).alias("tokens"),
        F.sum("freq").alias("unknown_tokens"),
        F.count(unknown_word).alias("unknown_words"),
        F.try_divide(F.sum("freq"), F.sum("tokens")).alias("unknown_share"),
        F.min_by(unknown_word, F.struct(-F.col("freq"), "first_seen")).alias(
            "top_unknown"
        ),
    )
