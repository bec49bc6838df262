"""Input loaders shared by several jobs, and their equivalent SQL common table expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexishard.cluster import new_temp_path
from lexishard.model.network import Network
from lexishard.operators.corpus import LINE_KEY, deduplicate_lines
from lexishard.operators.encoding import Vocabulary
from lexishard.operators.language_model import LanguageModel
from lexishard.operators.prompts import deduplicate_prompts
from lexishard.sources import text_files
from lexishard.sources.models import network_from_tables
from lexishard.sources.tables import read_table
from lexishard.sources.versions import VersionedOutput

# Names of the saved models, with context windows of one and four words respectively.
BASE, WIDE = "base", "wide"


def corpus_lines(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Read and deduplicate the lines of the large corpus."""
    raw_lines = read_table(spark, data_dir, "corpus_lines")
    return deduplicate_lines(raw_lines.select(*LINE_KEY, "text", *extra))


def file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus that is stored as whole files and split it into lines."""
    return text_files.file_lines(read_table(spark, data_dir, "text_files"))


def prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the prompts."""
    return deduplicate_prompts(read_table(spark, data_dir, "prompts"))


def load_saved_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Load the vocabulary shared by the saved models."""
    return Vocabulary(read_table(spark, data_dir, "saved_vocab"))


def load_saved_network(spark: SparkSession, data_dir: str, name: str) -> Network:
    """Load a saved model's network."""
    settings = read_table(spark, data_dir, "saved_models")
    return network_from_tables(
        settings, read_table(spark, data_dir, "saved_weights"), name
    )


def load_saved_model(spark: SparkSession, data_dir: str, name: str) -> LanguageModel:
    """Load a saved model with its vocabulary."""
    return LanguageModel(
        load_saved_network(spark, data_dir, name),
        load_saved_vocabulary(spark, data_dir),
    )


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new path in the shared scratch space."""
    return output or new_temp_path(spark, "output")


def get_output_versions(spark: SparkSession, output: str | None) -> VersionedOutput:
    """Return a job's versioned output. Each run publishes a version that supersedes the last."""
    return VersionedOutput(spark, resolve_output_folder(spark, output))


def trim_sql(text: str) -> str:
    """Return a SQL expression that trims spaces and control characters from ``text``."""
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def words_sql(text: str) -> str:
    """Return a SQL expression that splits ``text`` into a list of words."""
    return rf"regexp_extract_all({trim_sql(text)}, '[^ \t\n\x0B\f\r]+')"


LINES_SQL = f"""lines AS (
    SELECT *, {words_sql("text")} AS words FROM (SELECT DISTINCT * FROM corpus_lines)
)"""

TOKENS_SQL = f"""{LINES_SQL},
tokens AS (
    SELECT file_id, line_no, folder, read_at,
           (generate_subscripts(words, 1) - 1)::INT AS pos, unnest(words) AS word
    FROM lines
)"""

SAVED_IDS_SQL = f"""{TOKENS_SQL},
saved_ids AS (
    SELECT tokens.*, coalesce(token_id, 0) AS id, token_id IS NULL AS is_unknown
    FROM tokens LEFT JOIN saved_vocab USING (word)
)"""

SAVED_PAIRS_SQL = f"""{SAVED_IDS_SQL},
pairs AS (
    SELECT file_id, line_no, read_at, pos - 1 AS window_no, is_unknown, id AS target,
           lag(id) OVER (PARTITION BY file_id, line_no ORDER BY pos) AS context
    FROM saved_ids QUALIFY pos > 0
)"""

WORD_COUNTS_SQL = f"""{TOKENS_SQL},
word_counts AS (
    SELECT word, count(*) AS freq,
           row_number() OVER (ORDER BY min([file_id, line_no, pos])) - 1 AS first_seen
    FROM tokens GROUP BY word
)"""

LATEST_STEPS_SQL = """steps AS (
    SELECT * FROM train_steps
    QUALIFY row_number() OVER (PARTITION BY run_id, shard, iteration ORDER BY attempt DESC) = 1
)"""
