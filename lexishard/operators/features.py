"""Network input features as DataFrames: embeddings, positional encodings and self-attention."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexishard.cluster import spread
from lexishard.functions.arrays import valid_id_or_zero, index_range, one_hot
from lexishard.functions.draws import normal
from lexishard.model import blocks, inference
from lexishard.model.network import EMBEDDING_INIT_STD, POSITION_BASE, Network, Tensors
from lexishard.operators.joins import lookup_join
from lexishard.operators.scoring import apply_network

# Attention over a long sequence is computed in spans of this many positions. Spans are distributed
# to tasks in multi-span parts, so the token ids are shuffled once per part, not once per span.
SPAN_POSITIONS = 256
SPANS_PER_PART = 16
SPANS_PER_BLOCK = 512


def with_embeddings(vocabulary: DataFrame, size: int, seed: int = 42) -> DataFrame:
    """Add a normally distributed ``embedding`` that depends only on the seed and ``token_id``."""

    def init_weight(dim: Column) -> Column:
        return EMBEDDING_INIT_STD * normal("embedding", seed, "token_id", dim)

    return vocabulary.withColumn(
        "embedding", F.transform(index_range(F.lit(size)), init_weight)
    )


def sinusoidal_encoding(
    pos: Column, dim: Column, size: int, paired: bool = False
) -> Column:
    """Return the sine (even ``dim``) or cosine (odd ``dim``) of ``pos / 10000^(2 * dim / size)``.

    With ``paired``, the exponent uses the index of the dimension pair, so each pair shares an
    angle, as in Vaswani et al. (2017). The networks in this library use the unpaired variant.
    """
    angle = pos / F.pow(POSITION_BASE, (dim - dim % 2 if paired else 2 * dim) / size)
    return F.when(dim % 2 == 0, F.sin(angle)).otherwise(F.cos(angle))


def positional_encoding(
    sequences: DataFrame, size: int, paired: bool = False
) -> DataFrame:
    """Return ``pos``, ``dim`` and ``encoding`` for each position of the longest ``token_ids``."""
    max_length = sequences.agg(F.max(F.array_size("token_ids")).alias("length"))
    positions = spread(
        max_length.select(F.explode(index_range(F.col("length"))).alias("pos"))
    )
    grid = positions.withColumn("dim", F.explode(index_range(F.lit(size))))
    return grid.withColumn(
        "encoding", sinusoidal_encoding(F.col("pos"), F.col("dim"), size, paired)
    )


def embed_contexts(
    samples: DataFrame, embeddings: DataFrame, window_size: int
) -> DataFrame:
    """Explode each context into ``pos``, ``token_id`` and its embedding plus positional encoding.

    ``embeddings`` has an ``embedding`` for each ``token_id`` from 0; any other id maps to 0. The
    sums are computed once per id and position rather than per sample, then joined to the tokens.
    """
    pos = F.col("pos")
    size = F.array_size("embedding")
    keys = ["pos", "token_id"]
    embedded = F.transform(
        "embedding", lambda value, dim: value + sinusoidal_encoding(pos, dim, size)
    )
    with_positions = embeddings.withColumn(
        "pos", F.explode(index_range(F.lit(window_size)))
    )
    lookup = with_positions.select(*keys, embedded.alias("embedded"))
    other_cols = samples.drop("context").columns
    tokens = samples.select(*other_cols, F.posexplode("context").alias(*keys))
    tokens = tokens.withColumn(
        "token_id", valid_id_or_zero(F.col("token_id"), embeddings.count())
    )
    joined = lookup_join(
        tokens, lookup, keys, 8 * F.array_size("embedded"), salt=F.struct(*other_cols)
    )
    return joined.select(*other_cols, *lookup.columns)


def self_attention(sequences: DataFrame, tensors: Tensors) -> DataFrame:
    """Compute unmasked single-head self-attention over each full ``token_ids`` sequence.

    ``tensors`` contains the ``embedding`` and, optionally, the ``query``, ``key`` and ``value``
    matrices. Returns ``sequence_id``, ``pos``, the ``attended`` vector and its ``self_weight``.
    The cost is quadratic in sequence length, so long sequences are split across tasks.
    """
    broadcast_tensors = sequences.sparkSession.sparkContext.broadcast(tensors)
    vocab_size = len(tensors["embedding"])

    def compute_attention(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        weights = broadcast_tensors.value
        for block in blocks.rebatch(batches, SPANS_PER_BLOCK):
            starts, ends = block["start"].to_numpy(), block["end"].to_numpy()
            results = [
                inference.compute_span_attention(
                    weights, blocks.to_ids(ids.values, vocab_size), start, end
                )
                for ids, start, end in zip(block["token_ids"], starts, ends)
            ]
            attended, self_weights = map(np.concatenate, zip(*results))
            yield pa.record_batch(
                {
                    "sequence_id": np.repeat(
                        block["sequence_id"].to_numpy(), ends - starts
                    ),
                    "pos": np.concatenate(
                        list(map(np.arange, starts, ends)), dtype=np.int32
                    ),
                    "attended": blocks.to_list_array(attended),
                    "self_weight": self_weights,
                }
            )

    length = F.array_size("token_ids")
    full_ranges = sequences.filter(length > 0).withColumns(
        {"start": F.lit(0), "end": length}
    )
    parts = spread(_split_ranges(full_ranges, SPAN_POSITIONS * SPANS_PER_PART))
    schema = "sequence_id bigint, pos int, attended array<double>, self_weight double"
    return _split_ranges(parts, SPAN_POSITIONS).mapInArrow(compute_attention, schema)


def _split_ranges(ranges: DataFrame, max_length: int) -> DataFrame:
    """Split each ``[start, end)`` range into chunks of at most ``max_length`` positions."""
    starts = F.explode(F.sequence("start", F.col("end") - 1, F.lit(max_length)))
    chunks = ranges.select("sequence_id", "token_ids", starts.alias("start"), "end")
    return chunks.withColumn("end", F.least(F.col("start") + max_length, "end"))


def training_examples(
    samples: DataFrame, network: Network, one_hot_label: bool = False
) -> DataFrame:
    """Replace each sample's context with ``features``, the input to the first dense layer.

    With ``one_hot_label``, also add the one-hot encoded target as ``label``.
    """

    def compute(
        local_network: Network, contexts: np.ndarray, _: pa.RecordBatch
    ) -> Sequence:
        return [blocks.to_list_array(local_network.features(contexts))]

    vocab_size = network.architecture.vocab_size
    target = valid_id_or_zero(F.col("target"), vocab_size).alias("target")
    examples = apply_network(samples, network, compute, "features array<double>")
    examples = examples.select(*examples.drop("context", "target").columns, target)
    if one_hot_label:
        examples = examples.withColumn("label", one_hot(F.col("target"), vocab_size))
    return examples
