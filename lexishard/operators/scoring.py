"""Double-precision batch inference on DataFrames with a ``context`` column.

Contexts longer than the network's window are left-truncated, shorter ones are padded, and
out-of-range ids map to 0. Only token ids are sent to the tasks, which materialize features and
logits for a few contexts at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexishard.cluster import estimate_task_count
from lexishard.model import blocks, inference
from lexishard.model.network import Network, softmax
from lexishard.operators.windows import SAMPLE_KEY

# Duplicate contexts within a block are scored once, so narrow rows are batched into large blocks.
NARROW_BLOCK_ROWS = 1 << 19
WIDE_BLOCK_ROWS = 1 << 12

# Samples do not need large blocks: each task caches results for one-word contexts, and longer
# contexts are already colocated.
SAMPLE_BLOCK_ROWS = 1 << 15


class BroadcastNetwork:
    """A broadcast network, bounded in size by its architecture. Tasks call it to get the network.

    As a context manager it destroys the broadcast on exit, so materialize all results before then.
    """

    def __init__(self, spark: SparkSession, network: Network):
        self.architecture = network.architecture
        self._tensors = spark.sparkContext.broadcast(network.tensors)

    def __call__(self) -> Network:
        return Network(self.architecture, self._tensors.value)

    def __enter__(self) -> BroadcastNetwork:
        return self

    def __exit__(self, *_: object) -> None:
        self._tensors.destroy()


def share(spark: SparkSession, network: Network | BroadcastNetwork) -> BroadcastNetwork:
    """Broadcast a network, or return it unchanged if it is already broadcast."""
    return (
        network
        if isinstance(network, BroadcastNetwork)
        else BroadcastNetwork(spark, network)
    )


def apply_network(
    df: DataFrame,
    network: Network | BroadcastNetwork,
    compute: Callable[[Network, np.ndarray, pa.RecordBatch], Sequence],
    output_ddl: str,
    block_rows: int = WIDE_BLOCK_ROWS,
) -> DataFrame:
    """Append the columns that ``compute(network, contexts, block)`` returns for each block.

    ``output_ddl`` is the schema of the appended columns, as a DDL string.
    """
    broadcast_network = share(df.sparkSession, network)
    schema = StructType([*df.schema, *StructType.fromDDL(output_ddl)])
    names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_network = broadcast_network().astype(np.float64)
        for block in blocks.rebatch(batches, block_rows):
            contexts = blocks.to_contexts(block["context"], local_network.architecture)
            yield pa.record_batch(
                [*block.columns, *compute(local_network, contexts, block)], names=names
            )

    return df.mapInArrow(process_batches, schema)


def colocate_contexts(samples: DataFrame) -> DataFrame:
    """Repartition and sort samples so that identical contexts are adjacent and scored once.

    Scoring a context costs far more than shuffling it, and larger corpora have more duplicate
    contexts. Range partitioning avoids skew by splitting a frequent context across partitions.
    Computing the range bounds takes an extra pass, so build the samples from checkpointed lines.
    """
    context_hash = F.xxhash64("context")
    salt = F.xxhash64(*SAMPLE_KEY)
    partitioned = samples.repartitionByRange(
        estimate_task_count(samples), context_hash, salt
    )
    return partitioned.sortWithinPartitions(context_hash)


def score_samples(samples: DataFrame, network: Network | BroadcastNetwork) -> DataFrame:
    """Add the ``prediction``, its ``probability``, the ``target_probability`` and the ``loss``."""
    scorer_cache = {}

    def compute(
        local_network: Network, contexts: np.ndarray, block: pa.RecordBatch
    ) -> Sequence:
        if local_network not in scorer_cache:
            scorer_cache[local_network] = inference.make_target_scorer(local_network)
        targets = blocks.to_ids(block["target"], local_network.architecture.vocab_size)
        predictions, pred_log_probs, target_log_probs = scorer_cache[local_network](
            contexts, targets
        )
        return (
            predictions,
            np.exp(pred_log_probs),
            np.exp(target_log_probs),
            -target_log_probs,
        )

    output_ddl = (
        "prediction bigint, probability double, target_probability double, loss double"
    )
    return apply_network(samples, network, compute, output_ddl, SAMPLE_BLOCK_ROWS)


def score_lines(encoded: DataFrame, network: Network) -> DataFrame:
    """Replace ``token_ids`` with each sample's ``window_no``, ``target``, ``prediction``, ``loss``.

    The results match :func:`score_samples`, but whole lines are passed to the task. With a window
    size of 1 nearly every context repeats, so serializing individual samples would cost more than
    scoring them.
    """
    broadcast_network = share(encoded.sparkSession, network)
    score_schema = StructType.fromDDL(
        "window_no int, target bigint, prediction bigint, loss double"
    )
    schema = StructType([*encoded.drop("token_ids").schema, *score_schema])
    names = schema.names

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_network = broadcast_network().astype(np.float64)
        scorer = inference.make_target_scorer(local_network)
        for block in blocks.split_by_value_count(
            batches, "token_ids", SAMPLE_BLOCK_ROWS
        ):
            samples = blocks.to_samples(block["token_ids"], local_network.architecture)
            line_indices, window_no, contexts, targets = samples
            predictions, _, target_log_probs = scorer(contexts, targets)
            other_cols = [
                col.take(line_indices)
                for col in block.drop_columns("token_ids").columns
            ]
            score_cols = [
                window_no.astype(np.int32),
                targets,
                predictions,
                -target_log_probs,
            ]
            yield pa.record_batch([*other_cols, *score_cols], names=names)

    return encoded.mapInArrow(score_batches, schema)


def with_probabilities(df: DataFrame, network: Network) -> DataFrame:
    """Add a ``probabilities`` array with one entry per token id. This makes rows very wide."""

    def compute(
        local_network: Network, contexts: np.ndarray, _: pa.RecordBatch
    ) -> Sequence:
        return [blocks.to_list_array(softmax(local_network.scores(contexts)))]

    block_rows = max(1, NARROW_BLOCK_ROWS // network.architecture.vocab_size)
    return apply_network(
        df, network, compute, "probabilities array<double>", block_rows
    )


def predict_top_k_tokens(df: DataFrame, network: Network, k: int) -> DataFrame:
    """Explode each row into its top ``k`` tokens: 1-based ``rank``, ``token_id``, ``probability``."""
    k = min(k, network.architecture.vocab_size)

    def compute(
        local_network: Network, contexts: np.ndarray, _: pa.RecordBatch
    ) -> Sequence:
        return [
            blocks.to_list_array(arr)
            for arr in inference.predict_top_k(local_network, contexts, k)
        ]

    output_ddl = "token_id array<bigint>, probability array<double>"
    top_k = apply_network(df, network, compute, output_ddl)
    candidates = F.posexplode(F.arrays_zip("token_id", "probability")).alias(
        "place", "pick"
    )
    rank = (F.col("place") + 1).alias("rank")
    return top_k.select(*df.columns, candidates).select(*df.columns, rank, "pick.*")
