"""Score each shard's samples with that shard's model replica, before model averaging."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexishard.cluster import create_local_df
from lexishard.functions.arrays import index_range
from lexishard.model import blocks, inference
from lexishard.model.network import Network
from lexishard.operators.corpus import LINE_KEY
from lexishard.operators.scoring import NARROW_BLOCK_ROWS, share
from lexishard.training.data import Shards


def compute_line_losses(
    shards: Shards, base_network: Network, shard_weights: DataFrame
) -> DataFrame:
    """Return each line's shard, sample count, and mean loss before and after a training pass.

    The shard models are too large to broadcast together, so each is cogrouped with its samples.
    Large shards are split into parts of bounded size, and the model is replicated to each part.
    """
    spark = shard_weights.sparkSession
    get_base_network = share(spark, base_network)

    def score_group(samples: pa.Table, weights: pa.Table) -> pa.Table:
        network_before = get_base_network()
        architecture = network_before.architecture
        trained_tensors = blocks.rows_to_tensors(weights, architecture.trained_shapes)
        network_after = Network(architecture, network_before.tensors | trained_tensors)
        contexts = blocks.to_contexts(samples["context"].combine_chunks(), architecture)
        targets = blocks.to_ids(
            samples["target"].combine_chunks(), architecture.vocab_size
        )
        scored = samples.select([*LINE_KEY, "shard"])
        for name, network in (
            ("loss_before", network_before),
            ("loss_after", network_after),
        ):
            *_, log_probs = inference.score_targets(
                network.astype(np.float64), contexts, targets
            )
            scored = scored.append_column(name, pa.array(-log_probs))
        return scored

    # One row per shard, so at most MAX_SHARDS rows are broadcast.
    part_counts = [
        {"shard": shard, "parts": math.ceil(size / NARROW_BLOCK_ROWS)}
        for shard, size in shards.sizes.items()
    ]
    part_counts = F.broadcast(
        create_local_df(spark, part_counts, "shard int, parts int")
    )
    salt = F.pmod(F.hash(*LINE_KEY), F.col("parts"))
    samples = shards.samples.join(part_counts, "shard").withColumn("part", salt)
    all_salts = F.explode(index_range(F.col("parts")))
    replicated_weights = shard_weights.join(part_counts, "shard").withColumn(
        "part", all_salts
    )
    schema = "file_id bigint, line_no bigint, shard int, loss_before double, loss_after double"
    grouped_samples = samples.drop("parts").groupBy("shard", "part")
    grouped_weights = replicated_weights.drop("parts").groupBy("shard", "part")
    scored = grouped_samples.cogroup(grouped_weights).applyInArrow(score_group, schema)
    return scored.groupBy(*LINE_KEY, "shard").agg(
        F.count("*").alias("samples"),
        F.avg("loss_before").alias("loss_before"),
        F.avg("loss_after").alias("loss_after"),
    )
