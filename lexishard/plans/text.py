"""Reading, cleaning, splitting and tokenizing text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexishard.functions import text
from lexishard.operators import corpus
from lexishard.operators.corpus import LINE_KEY
from lexishard.operators.prompts import normalize_prompts
from lexishard.plans import inputs
from lexishard.sources.tables import read_table


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the files in ``text_files`` and split them into numbered, untrimmed lines."""
    return inputs.file_lines(spark, data_dir)


def read_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each prompt to one trimmed line, using the default prompt for null values."""
    return normalize_prompts(
        inputs.prompts(spark, data_dir).select("prompt_id", "prompt")
    )


READ_PROMPTS_SQL = rf"""
WITH joined AS (
    SELECT DISTINCT prompt_id, regexp_replace(prompt, '\r\n|\r|\n', ' ', 'g') AS line FROM prompts
)
SELECT prompt_id, coalesce({inputs.trim_sql("line")}, 'Hello') AS prompt,
       line IS NULL AS used_default
FROM joined
"""


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the corpus lines and drop those that are empty after trimming."""
    return corpus.clean_lines(read_table(spark, data_dir, "corpus_lines")).select(
        *LINE_KEY, "text"
    )


CLEAN_LINES_SQL = f"""
SELECT *
FROM (SELECT DISTINCT file_id, line_no, {inputs.trim_sql("text")} AS text FROM corpus_lines)
WHERE text <> ''
"""


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace consecutive whitespace characters in the corpus lines with a single space."""
    return inputs.corpus_lines(spark, data_dir).withColumn(
        "text", text.collapse_whitespace("text")
    )


COLLAPSE_WHITESPACE_SQL = r"""
SELECT DISTINCT file_id, line_no, regexp_replace(text, '[ \t\n\x0B\f\r]+', ' ', 'g') AS text
FROM corpus_lines
"""


def split_train_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each non-empty line to training (80%) or validation (20%)."""
    return corpus.with_split(clean_lines(spark, data_dir).select(LINE_KEY))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per word in the corpus, with its position in the line."""
    return corpus.tokenize(inputs.corpus_lines(spark, data_dir))


TOKENIZE_SQL = (
    f"WITH {inputs.TOKENS_SQL} SELECT file_id, line_no, pos, word FROM tokens"
)
