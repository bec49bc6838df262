"""Fitting and extending vocabularies, and encoding and decoding token ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexishard.functions.arrays import clamp_negative_ids, count_occurrences
from lexishard.operators import vocabulary
from lexishard.operators.encoding import UNKNOWN
from lexishard.operators.generation import with_decoded_text
from lexishard.plans import inputs
from lexishard.settings import TrainingSettings
from lexishard.sources import text_files
from lexishard.sources.stores import VocabularyStore
from lexishard.sources.tables import read_table


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to distinct words in order of first occurrence, and count their frequencies."""
    return vocabulary.fit_vocabulary(inputs.corpus_lines(spark, data_dir))


FIT_VOCABULARY_SQL = f"""
WITH {inputs.WORD_COUNTS_SQL} SELECT word, first_seen AS token_id, freq FROM word_counts
"""


def fit_capped_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a vocabulary capped at the default model's 3,000 ids, keeping the most frequent words."""
    lines_df = inputs.corpus_lines(spark, data_dir)
    vocab_df = vocabulary.fit_capped_vocabulary(lines_df, TrainingSettings.vocab_size)
    return vocab_df.select("token_id", "word", "freq")


FIT_CAPPED_VOCABULARY_SQL = f"""
WITH {inputs.WORD_COUNTS_SQL},
marked AS (
    SELECT *, count(*) OVER () <= 3000
              OR row_number() OVER (ORDER BY freq DESC, first_seen) < 3000 AS kept
    FROM word_counts
),
merged AS (
    SELECT if(kept, word, '') AS entry, sum(freq)::BIGINT AS freq,
           min(if(kept, first_seen, -1)) AS turn
    FROM marked GROUP BY entry
)
SELECT row_number() OVER (ORDER BY turn) - 1 AS token_id, entry AS word, freq FROM merged
"""


def extend_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge new corpus words into a stored copy of the saved vocabulary, preserving its ids."""
    store = VocabularyStore(spark, inputs.resolve_output_folder(spark, output))
    store.start_from(read_table(spark, data_dir, "saved_vocab"))
    store.merge(inputs.corpus_lines(spark, data_dir))
    return store.read()


EXTEND_VOCABULARY_SQL = f"""
WITH {inputs.WORD_COUNTS_SQL}
SELECT word, token_id, false AS is_new, coalesce(freq, 0) AS freq
FROM saved_vocab LEFT JOIN word_counts USING (word)
UNION ALL
SELECT word,
       (SELECT coalesce(max(token_id), -1) FROM saved_vocab)
       + row_number() OVER (ORDER BY first_seen),
       true, freq
FROM word_counts ANTI JOIN saved_vocab USING (word)
"""


def encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each line with the saved vocabulary. Unknown words map to id 0 and are counted."""
    lines_df = inputs.corpus_lines(spark, data_dir)
    encoded_df = inputs.load_saved_vocabulary(spark, data_dir).encode(
        lines_df, unknown_id=UNKNOWN
    )
    n_unknown = count_occurrences("token_ids", UNKNOWN)
    token_ids = clamp_negative_ids("token_ids")
    return encoded_df.withColumns({"token_ids": token_ids, "n_unknown": n_unknown})


ENCODE_SQL = f"""
WITH {inputs.SAVED_IDS_SQL},
encoded AS (
    SELECT file_id, line_no, list(id ORDER BY pos) AS ids, count(*) FILTER (is_unknown) AS missing
    FROM saved_ids GROUP BY file_id, line_no
)
SELECT file_id, line_no,
       if(text IS NULL, NULL, coalesce(ids, [])) AS token_ids,
       if(text IS NULL, NULL, coalesce(missing, 0))::INT AS n_unknown
FROM lines LEFT JOIN encoded USING (file_id, line_no)
"""


def decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode id sequences to text. Unknown ids become empty strings, so their separators remain."""
    sequences_df = read_table(spark, data_dir, "token_sequences")
    saved_vocab = inputs.load_saved_vocabulary(spark, data_dir)
    return saved_vocab.decode(sequences_df, ["sequence_id"]).drop("token_ids")


DECODE_SQL = """
WITH ids AS (
    SELECT sequence_id, generate_subscripts(token_ids, 1) AS pos, unnest(token_ids) AS token_id
    FROM token_sequences
),
joined AS (
    SELECT sequence_id, string_agg(coalesce(word, ''), ' ' ORDER BY pos) AS words
    FROM ids LEFT JOIN saved_vocab USING (token_id) GROUP BY sequence_id
)
SELECT sequence_id, if(token_ids IS NULL, NULL, coalesce(words, '')) AS text
FROM token_sequences LEFT JOIN joined USING (sequence_id)
"""


def write_generated_text(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write decoded, whitespace-normalized lines in ``sequence_id`` order and read them back."""
    sequences_df = read_table(spark, data_dir, "token_sequences").dropna(
        subset="token_ids"
    )
    decoded_df = with_decoded_text(
        sequences_df, inputs.load_saved_vocabulary(spark, data_dir), ["sequence_id"]
    )
    with inputs.get_output_versions(spark, output).publish() as folder:
        text_files.write_lines(decoded_df, "sequence_id", folder, single_file)
    return text_files.read_lines(spark, folder).select(
        F.col("offset").alias("line_no"), "text"
    )


WRITE_GENERATED_TEXT_SQL = f"""
SELECT row_number() OVER (ORDER BY sequence_id) - 1 AS line_no,
       regexp_replace(text, ' +', ' ', 'g') AS text
FROM ({DECODE_SQL}) WHERE text IS NOT NULL
"""
