"""Jobs for each stage of the feature pipeline: embeddings, positional encoding and attention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexishard.operators import batches, features
from lexishard.operators.vocabulary import fit_vocabulary
from lexishard.operators.windows import SAMPLE_KEY, sliding_windows
from lexishard.plans import inputs
from lexishard.settings import TrainingSettings
from lexishard.sources.models import collect_embedding
from lexishard.sources.tables import read_table


def token_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each word in the corpus a fixed, random 32-dimensional embedding."""
    vocabulary = fit_vocabulary(inputs.corpus_lines(spark, data_dir)).drop("freq")
    return features.with_embeddings(vocabulary, TrainingSettings.embedding_size)


def positional_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 32-dimensional positional encoding for every position in the token sequences."""
    sequences = read_table(spark, data_dir, "token_sequences")
    return features.positional_encoding(sequences, TrainingSettings.embedding_size)


POSITIONAL_ENCODING_SQL = """
WITH positions AS (SELECT unnest(range(max(len(token_ids))))::INT AS pos FROM token_sequences),
cells AS (SELECT pos, unnest(range(32))::INT AS dim FROM positions),
angles AS (SELECT *, pos / pow(10000, 2 * dim / 32) AS angle FROM cells)
SELECT pos, dim, if(dim % 2 = 0, sin(angle), cos(angle)) AS encoding FROM angles
"""


def _read_wide_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    weights = read_table(spark, data_dir, "saved_weights")
    return weights.filter(
        (F.col("model_name") == inputs.WIDE) & (F.col("tensor") == "embedding")
    )


def embed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each four-token context as rows of token embedding plus positional encoding."""
    samples = sliding_windows(read_table(spark, data_dir, "token_sequences"), 4).drop(
        "target"
    )
    column_mapping = {"row_no": "token_id", "weights": "embedding"}
    embeddings = _read_wide_embeddings(spark, data_dir).withColumnsRenamed(
        column_mapping
    )
    return features.embed_contexts(samples, embeddings, window_size=4)


SEQUENCE_IDS_SQL = """ids AS (
    SELECT sequence_id, place, if(id BETWEEN 0 AND 2999, id, 0) AS token_id, n
    FROM (SELECT sequence_id, len(token_ids) AS n, unnest(token_ids) AS id,
                 generate_subscripts(token_ids, 1) - 1 AS place FROM token_sequences)
)"""

EMBED_WINDOWS_SQL = f"""
WITH {SEQUENCE_IDS_SQL},
uses AS (SELECT *, unnest([0, 1, 2, 3]) AS pos FROM ids)
SELECT sequence_id, (place - pos)::INT AS window_no, pos, token_id,
       [weights[i + 1]::DOUBLE
        + if(i % 2 = 0, sin(pos / pow(10000, i / 8)), cos(pos / pow(10000, i / 8)))
        FOR i IN range(16)] AS embedded
FROM uses JOIN saved_weights ON row_no = token_id
WHERE model_name = 'wide' AND tensor = 'embedding' AND place - pos BETWEEN 0 AND n - 5
"""


def self_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply single-head self-attention to full token sequences of any length."""
    sequences = read_table(spark, data_dir, "token_sequences")
    embedding = collect_embedding(_read_wide_embeddings(spark, data_dir))
    return features.self_attention(sequences, embedding)


def training_examples(
    spark: SparkSession, data_dir: str, one_hot_label: bool = False
) -> DataFrame:
    """Convert token sequences to attention features and targets for training the wide model."""
    network = inputs.load_saved_network(spark, data_dir, inputs.WIDE)
    sequences = read_table(spark, data_dir, "token_sequences")
    samples = sliding_windows(sequences, network.architecture.window_size)
    return features.training_examples(samples, network, one_hot_label)


TRAINING_EXAMPLES_SQL = f"""
WITH {SEQUENCE_IDS_SQL},
x AS ({EMBED_WINDOWS_SQL}),
affinities AS (
    SELECT sequence_id, window_no, q.pos,
           exp(list_dot_product(q.embedded, k.embedded) / 4) AS weight,
           generate_subscripts(k.embedded, 1) AS dim, unnest(k.embedded) AS value
    FROM x AS q JOIN x AS k USING (sequence_id, window_no)
),
attended AS (
    SELECT sequence_id, window_no, pos, dim, sum(weight * value) / sum(weight) AS z
    FROM affinities GROUP BY ALL
)
SELECT attended.sequence_id, window_no, list(z ORDER BY pos, dim) AS features, token_id AS target
FROM attended JOIN ids ON ids.sequence_id = attended.sequence_id AND place = window_no + 4
GROUP BY attended.sequence_id, window_no, token_id
"""


def validation_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the held-out text files to base model features, in batches of 16 that span files."""
    model = inputs.load_saved_model(spark, data_dir, inputs.BASE)
    lines = inputs.file_lines(spark, data_dir)
    lines = batches.lines_with_offsets(lines, model.window_size, per_file=False)
    samples = sliding_windows(model.vocabulary.encode(lines), model.window_size)
    samples = batches.assign_batches(samples, 16).select(
        *SAMPLE_KEY, "batch_no", "context", "target"
    )
    return features.training_examples(samples, model.network)
