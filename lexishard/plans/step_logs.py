"""Training metrics from the step logs of previous runs, using each step's latest attempt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexishard.operators import step_logs
from lexishard.plans import inputs
from lexishard.sources.stores import StepStore
from lexishard.sources.tables import read_table


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the step log into one metrics record per run and epoch."""
    steps_df = read_table(spark, data_dir, "train_steps")
    runs_df = read_table(spark, data_dir, "train_runs")
    return step_logs.epoch_metrics(steps_df, runs_df)


EPOCH_TOTALS_SQL = f"""{inputs.LATEST_STEPS_SQL},
totals AS (
    SELECT run_id, epoch, avg(loss) AS loss,
           coalesce(100 * sum(correct) / nullif(sum(samples), 0), 0) AS accuracy_pct,
           count(*) AS batches, sum(samples)::BIGINT AS predictions,
           (max(epoch_us(logged_at)) - min(epoch_us(logged_at))) // 1000 AS duration_ms
    FROM steps GROUP BY run_id, epoch
)"""

EPOCH_METRICS_SQL = f"""
WITH {EPOCH_TOTALS_SQL}
SELECT run_id, epoch, learning_rate * pow(decay_rate, epoch - 1) AS learning_rate, loss,
       accuracy_pct, batches, predictions, duration_ms, shards AS num_partitions,
       n_lines AS num_lines
FROM totals LEFT JOIN train_runs USING (run_id)
"""


def score_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shard's loss at every tenth iteration."""
    return step_logs.score_trace(read_table(spark, data_dir, "train_steps"))


SCORE_TRACE_SQL = f"""
WITH {inputs.LATEST_STEPS_SQL}
SELECT run_id, shard, iteration, epoch, loss FROM steps WHERE iteration % 10 = 0
"""


def last_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest loss for each run and shard, or 0 if none has been logged."""
    steps_df = read_table(spark, data_dir, "train_steps")
    runs_df = read_table(spark, data_dir, "train_runs")
    return step_logs.last_score(steps_df, runs_df)


LAST_SCORE_SQL = f"""
WITH {inputs.LATEST_STEPS_SQL},
slices AS (SELECT run_id, unnest(range(shards))::INT AS shard FROM train_runs),
latest AS (
    SELECT DISTINCT ON (run_id, shard) * FROM steps WHERE loss IS NOT NULL ORDER BY iteration DESC
)
SELECT run_id, shard, iteration, coalesce(loss, 0) AS last_loss
FROM slices LEFT JOIN latest USING (run_id, shard)
"""


def gradient_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, maximum and minimum of the gradient at every tenth iteration."""
    return step_logs.gradient_stats(read_table(spark, data_dir, "train_steps"))


GRADIENT_VALUES_SQL = f"""{inputs.LATEST_STEPS_SQL},
slopes AS (SELECT run_id, shard, iteration, epoch, unnest(gradient)::DOUBLE AS g FROM steps)"""

GRADIENT_STATS_SQL = f"""
WITH {GRADIENT_VALUES_SQL}
SELECT run_id, shard, iteration, epoch, avg(g) AS grad_mean, max(g) AS grad_max,
       if(bool_or(isnan(g)), 'NaN'::DOUBLE, min(g)) AS grad_min
FROM slopes WHERE iteration % 10 = 0 GROUP BY ALL
"""


def gradient_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise gradients per epoch to detect vanishing, exploding or non-finite values."""
    return step_logs.gradient_health(read_table(spark, data_dir, "train_steps"))


GRADIENT_HEALTH_SQL = f"""
WITH {GRADIENT_VALUES_SQL},
norms AS (
    SELECT run_id, shard, iteration, epoch, bool_and(isfinite(g)) AS finite,
           bool_and(g = 0) AS zero, sqrt(sum(g * g)) AS norm
    FROM slopes GROUP BY ALL
)
SELECT run_id, epoch, count(*) AS gradients, count(*) FILTER (NOT finite) AS not_finite,
       count(*) FILTER (zero) AS all_zero, avg(norm) FILTER (finite) AS mean_norm,
       max(norm) FILTER (finite) AS max_norm
FROM norms GROUP BY ALL
"""


def merge_step_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the step log into a stored table over several loads, without double counting.

    The loads are the first attempts, the retries, and a redelivery of the first attempts.
    """
    steps_df = read_table(spark, data_dir, "train_steps")
    is_first_attempt = F.col("attempt") == 0
    store = StepStore(spark, inputs.resolve_output_folder(spark, output))
    for load_filter in (is_first_attempt, ~is_first_attempt, is_first_attempt):
        store.merge(steps_df.filter(load_filter))
    return store.read().drop("gradient", "logged_at")


MERGE_STEP_LOGS_SQL = f"""
WITH {inputs.LATEST_STEPS_SQL}
SELECT run_id, shard, iteration, attempt, epoch, samples, correct, loss FROM steps
"""
