"""Jobs that split text into training samples and batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexishard.operators import batches, windows
from lexishard.operators.prompts import with_contexts
from lexishard.plans import inputs
from lexishard.sources import training_set
from lexishard.sources.tables import read_table


def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split encoded lines into four-token contexts and targets; a short line yields one sample."""
    encoded = inputs.load_saved_vocabulary(spark, data_dir).encode(
        inputs.corpus_lines(spark, data_dir)
    )
    return windows.sliding_windows(encoded, window_size=4, keep_short=True)


SLIDING_WINDOWS_SQL = f"""
WITH {inputs.SAVED_IDS_SQL}
SELECT file_id, line_no, greatest(pos - 4, 0) AS window_no,
       coalesce(list(id) OVER earlier, []) AS context, id AS target
FROM saved_ids
WINDOW earlier AS (
    PARTITION BY file_id, line_no ORDER BY pos ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
)
QUALIFY pos >= 4 OR pos = max(pos) OVER (PARTITION BY file_id, line_no)
"""


def prompt_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each prompt and keep its last four token ids as the initial generation context."""
    prompts = inputs.prompts(spark, data_dir)
    vocabulary = inputs.load_saved_vocabulary(spark, data_dir)
    contexts = with_contexts(prompts, vocabulary, window_size=4)
    return contexts.select("prompt_id", "n_words", "context", "n_unknown")


PROMPT_CONTEXT_SQL = f"""
WITH asked AS (
    SELECT DISTINCT prompt_id, {inputs.words_sql("coalesce(prompt, 'Hello')")} AS words FROM prompts
),
tokens AS (
    SELECT prompt_id, len(words) - generate_subscripts(words, 1) AS back, unnest(words) AS word
    FROM asked
),
tails AS (
    SELECT prompt_id, list(coalesce(token_id, 0) ORDER BY back DESC) AS ids,
           count(*) - count(token_id) AS missing
    FROM tokens LEFT JOIN saved_vocab USING (word) WHERE back < 4 GROUP BY prompt_id
)
SELECT prompt_id, len(words)::INT AS n_words, coalesce(ids, [0]) AS context,
       coalesce(missing, 0)::INT AS n_unknown
FROM asked LEFT JOIN tails USING (prompt_id)
"""


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each file's samples (window size 1) to consecutive batches of 16, in text order."""
    raw_lines = read_table(spark, data_dir, "corpus_lines")
    return batches.compute_batch_slots(raw_lines, window_size=1, batch_size=16)


ASSIGN_BATCHES_SQL = f"""
WITH {inputs.TOKENS_SQL},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no, pos) - 1 AS k
    FROM tokens WHERE pos > 0
)
SELECT file_id, line_no, pos - 1 AS window_no, k // 16 AS batch_no, (k % 16)::INT AS slot
FROM numbered
"""


def prepare_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus's full vocabulary and its samples by split, and read the samples back."""
    with inputs.get_output_versions(spark, output).publish() as folder:
        training_set.write(inputs.corpus_lines(spark, data_dir), folder)
    return training_set.read_samples(spark, folder)
