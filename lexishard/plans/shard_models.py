"""Parameter averaging and drift analysis for the shard models of previous training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexishard.operators import parameters
from lexishard.operators.step_logs import EPOCH_KEY
from lexishard.sources.tables import read_table

CHUNK_KEY = [*EPOCH_KEY, "chunk_no"]

SHARD_VALUES_SQL = """shard_values AS (
    SELECT run_id, epoch, shard, chunk_no, samples,
           generate_subscripts(weights, 1) AS pos, unnest(weights)::DOUBLE AS value
    FROM (SELECT DISTINCT ON (run_id, epoch, shard, chunk_no) * FROM shard_weights)
)"""


def _read_weight_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shard_weights").dropDuplicates(
        [*CHUNK_KEY, "shard"]
    )


def average_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each epoch's shard models using the unweighted mean of their parameters."""
    return parameters.average(_read_weight_chunks(spark, data_dir), CHUNK_KEY)


AVERAGE_PARAMETERS_SQL = f"""
WITH {SHARD_VALUES_SQL},
means AS (
    SELECT run_id, epoch, chunk_no, pos, count(*)::INT AS shards, avg(value) AS mean
    FROM shard_values GROUP BY ALL
)
SELECT run_id, epoch, chunk_no, shards, list(mean ORDER BY pos) AS weights FROM means GROUP BY ALL
"""


def average_parameters_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average shard models weighted by sample count, to account for uneven shard sizes."""
    return parameters.weighted_average(_read_weight_chunks(spark, data_dir), CHUNK_KEY)


AVERAGE_PARAMETERS_WEIGHTED_SQL = f"""
WITH {SHARD_VALUES_SQL},
means AS (
    SELECT run_id, epoch, chunk_no, pos, sum(samples)::BIGINT AS n,
           sum(samples * value) / sum(samples) AS mean
    FROM shard_values WHERE samples > 0 GROUP BY ALL
)
SELECT run_id, epoch, chunk_no, n AS samples, list(mean ORDER BY pos) AS weights
FROM means GROUP BY ALL
"""


def shard_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shard model's distance from the averaged model, to detect outlier shards."""
    return parameters.shard_drift(
        _read_weight_chunks(spark, data_dir), EPOCH_KEY, ["chunk_no"]
    )


SHARD_DRIFT_SQL = f"""
WITH {SHARD_VALUES_SQL},
gaps AS (
    SELECT *, abs(value - avg(value) OVER (PARTITION BY run_id, epoch, chunk_no, pos)) AS gap
    FROM shard_values
)
SELECT run_id, epoch, shard, count(*) AS n_weights, sqrt(sum(gap * gap)) AS distance,
       max(gap) AS max_gap
FROM gaps GROUP BY ALL
"""
