"""Corpus profiling jobs, for choosing the vocabulary, window and shard sizes before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexishard.operators import profiling, sketches
from lexishard.plans import inputs
from lexishard.settings import TrainingSettings
from lexishard.sources.tables import read_table


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the corpus's files, lines, words and distinct words, and find the max line length."""
    return profiling.corpus_stats(read_table(spark, data_dir, "corpus_lines"))


CORPUS_STATS_SQL = f"""
WITH {inputs.TOKENS_SQL}
SELECT count(DISTINCT file_id) AS files,
       count(*) AS raw_lines,
       count(*) FILTER (len(words) > 0) AS num_lines,
       (SELECT count(*) FROM tokens) AS tokens,
       (SELECT count(DISTINCT word) FROM tokens) AS vocabulary_size,
       coalesce(max(len(words)), 0) AS longest_line
FROM lines
"""


def window_size_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples and distinct contexts for window sizes 1, 2, 4 and 8."""
    return profiling.profile_window_sizes(
        inputs.corpus_lines(spark, data_dir), [1, 2, 4, 8]
    )


WINDOW_SIZE_YIELD_SQL = f"""
WITH {inputs.TOKENS_SQL},
sizes AS (SELECT unnest([1, 2, 4, 8]) AS w),
histories AS (
    SELECT pos, list(word) OVER earlier AS history, unnest([1, 2, 4, 8]) AS w
    FROM tokens
    WINDOW earlier AS (
        PARTITION BY file_id, line_no ORDER BY pos ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    )
),
windows AS (SELECT w, history[-w:] AS context FROM histories WHERE pos >= w)
SELECT w AS window_size,
       (SELECT count(*) FROM windows WHERE windows.w = sizes.w) AS samples,
       (SELECT count(*) FROM lines WHERE len(words) BETWEEN 1 AND w) AS short_lines,
       (SELECT count(DISTINCT context) FROM windows WHERE windows.w = sizes.w) AS distinct_contexts
FROM sizes
"""


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corpus coverage for vocabulary sizes from 1,000 to 100,000."""
    vocab_sizes = [1000, 3000, 10_000, 30_000, 100_000]
    return profiling.vocabulary_coverage(
        inputs.corpus_lines(spark, data_dir), vocab_sizes
    )


VOCABULARY_COVERAGE_SQL = f"""
WITH {inputs.WORD_COUNTS_SQL},
ranks AS (SELECT word, row_number() OVER (ORDER BY freq DESC, first_seen) AS r FROM word_counts),
ranked AS (
    SELECT r, lead(r) OVER (PARTITION BY file_id, line_no ORDER BY pos) AS next_r
    FROM tokens JOIN ranks USING (word)
),
sizes AS (
    SELECT v, if(n <= v, n, v - 1) AS kept
    FROM (SELECT unnest([1000, 3000, 10000, 30000, 100000]) AS v, count(*) AS n FROM ranks)
)
SELECT v AS vocab_size, kept AS kept_words,
       (SELECT count(*) FROM ranked WHERE r <= kept) AS covered_tokens,
       (SELECT avg((r <= kept)::INT) FROM ranked) AS coverage,
       (SELECT count(*) FROM ranked WHERE r <= kept AND next_r <= kept) AS covered_samples
FROM sizes
"""


def unknown_words_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's out-of-vocabulary words, which the saved vocabulary encodes as id 0."""
    lines = inputs.corpus_lines(spark, data_dir)
    vocabulary = inputs.load_saved_vocabulary(spark, data_dir)
    return profiling.unknown_words_by_file(lines, vocabulary)


UNKNOWN_WORDS_BY_FILE_SQL = f"""
WITH {inputs.SAVED_IDS_SQL},
files AS (SELECT file_id, coalesce(sum(len(words)), 0)::BIGINT AS n FROM lines GROUP BY file_id),
missing AS (
    SELECT file_id, word, count(*) AS freq, min([line_no, pos]) AS place
    FROM saved_ids WHERE is_unknown GROUP BY file_id, word
)
SELECT file_id, n AS tokens, coalesce(sum(freq), 0)::BIGINT AS unknown_tokens,
       count(word) AS unknown_words, coalesce(sum(freq), 0) / nullif(n, 0) AS unknown_share,
       first(word ORDER BY freq DESC, place) AS top_unknown
FROM files LEFT JOIN missing USING (file_id) GROUP BY file_id, n
"""


def top_training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent bigrams (context word, target word) in the corpus."""
    return profiling.top_bigrams(inputs.corpus_lines(spark, data_dir), 100)


TOP_TRAINING_PAIRS_SQL = f"""
WITH {inputs.LINES_SQL},
pairs AS (SELECT unnest(words[:-2]) AS context_word, unnest(words[2:]) AS target_word
          FROM lines WHERE len(words) > 1),
counts AS (SELECT context_word, target_word, count(*) AS samples FROM pairs GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY samples DESC, context_word, target_word))::INT AS rank, *,
       samples / sum(samples) OVER (PARTITION BY context_word) AS share
FROM counts ORDER BY rank LIMIT 100
"""


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct word count per folder and overall, without shuffling the words."""
    return sketches.approx_vocabulary_size(
        read_table(spark, data_dir, "corpus_lines"), "folder"
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words are frequent enough to guarantee a slot in the default vocabulary.

    The default vocabulary size is 3,000.
    """
    lines = inputs.corpus_lines(spark, data_dir)
    return sketches.approx_frequent_words(lines, TrainingSettings.vocab_size)


def approx_line_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of line length in words for each folder, using a histogram."""
    raw_lines = read_table(spark, data_dir, "corpus_lines")
    return sketches.line_length_quantiles(raw_lines, "folder", [10, 50, 90, 99])
