"""Reports on the training step log, which has one row per batch and task attempt.

A retried task logs its steps again with different values, so only each step's latest attempt is
used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexishard.functions.arrays import index_range, is_finite, sum_of_squares, total

STEP_KEY = ["run_id", "shard", "iteration"]
EPOCH_KEY = ["run_id", "epoch"]
REPORT_INTERVAL = 10


def get_latest_attempts(step_log: DataFrame) -> DataFrame:
    """Return the latest attempt of each step. Unused columns are pruned before the shuffle."""
    value_cols = [column for column in step_log.columns if column not in STEP_KEY]
    return step_log.groupBy(STEP_KEY).agg(
        *[F.max_by(name, "attempt").alias(name) for name in value_cols]
    )


def batch_aggregates() -> Sequence[Column]:
    """Return aggregate expressions over steps. The mean ``loss`` is not weighted by batch size."""
    predictions = F.sum("samples")
    return [
        F.avg("loss").alias("loss"),
        F.zeroifnull(F.try_divide(100.0 * F.sum("correct"), predictions)).alias(
            "accuracy_pct"
        ),
        F.count("*").alias("batches"),
        F.zeroifnull(predictions).alias("predictions"),
    ]


def epoch_metrics(step_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute metrics for each run and epoch with logged steps, including incomplete epochs."""
    duration_micros = F.unix_micros(F.max("logged_at")) - F.unix_micros(
        F.min("logged_at")
    )
    duration_ms = F.call_function("div", duration_micros, F.lit(1000)).alias(
        "duration_ms"
    )
    epochs = (
        get_latest_attempts(step_log)
        .groupBy(EPOCH_KEY)
        .agg(*batch_aggregates(), duration_ms)
    )
    decayed_rate = F.col("learning_rate") * F.pow("decay_rate", F.col("epoch") - 1.0)
    return epochs.join(runs, "run_id", "left").select(
        *EPOCH_KEY,
        decayed_rate.alias("learning_rate"),
        *epochs.drop(*EPOCH_KEY).columns,
        F.col("shards").alias("num_partitions"),
        F.col("n_lines").alias("num_lines"),
    )


def score_trace(step_log: DataFrame, interval: int = REPORT_INTERVAL) -> DataFrame:
    """Return the loss of each step whose iteration is a multiple of ``interval``."""
    sampled_steps = step_log.filter(F.col("iteration") % interval == 0)
    return get_latest_attempts(sampled_steps).select(*STEP_KEY, "epoch", "loss")


def last_score(step_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the latest non-null loss and its iteration per run and shard; loss defaults to 0."""
    shards = runs.select(
        "run_id", F.explode(index_range(F.col("shards"))).alias("shard")
    )
    latest_losses = (
        get_latest_attempts(step_log)
        .filter(F.col("loss").isNotNull())
        .groupBy("run_id", "shard")
        .agg(
            F.max("iteration").alias("iteration"),
            F.max_by("loss", "iteration").alias("loss"),
        )
    )
    joined = shards.join(latest_losses, ["run_id", "shard"], "left")
    return joined.select(*STEP_KEY, F.zeroifnull("loss").alias("last_loss"))


def _compute_gradient_metrics(step_log: DataFrame, **metrics: Column) -> DataFrame:
    """Compute ``metrics`` for the steps whose latest attempt logged a gradient.

    Gradients are reduced to scalars before the shuffle.
    """
    has_gradient = F.array_size("gradient") > 0
    step_metrics = step_log.select(
        *STEP_KEY,
        "attempt",
        "epoch",
        has_gradient.alias("kept"),
        *[F.when(has_gradient, metric).alias(name) for name, metric in metrics.items()],
    )
    return get_latest_attempts(step_metrics).filter("kept").drop("attempt", "kept")


def gradient_stats(step_log: DataFrame, interval: int = REPORT_INTERVAL) -> DataFrame:
    """Compute the gradient's mean, max and min every ``interval`` iterations, propagating NaN."""
    grad_max = F.array_max("gradient").cast("double")
    return _compute_gradient_metrics(
        step_log.filter(F.col("iteration") % interval == 0),
        grad_mean=total("gradient") / F.array_size("gradient"),
        grad_max=grad_max,
        grad_min=F.when(F.isnan(grad_max), grad_max).otherwise(F.array_min("gradient")),
    )


def gradient_health(step_log: DataFrame) -> DataFrame:
    """Count non-finite and all-zero gradients and summarize finite L2 norms, per run and epoch."""
    norm = F.col("norm")
    norms = _compute_gradient_metrics(step_log, norm=F.sqrt(sum_of_squares("gradient")))
    return norms.groupBy(EPOCH_KEY).agg(
        F.count("*").alias("gradients"),
        F.count_if(~is_finite(norm)).alias("not_finite"),
        F.count_if(norm == 0).alias("all_zero"),
        F.avg(F.when(is_finite(norm), norm)).alias("mean_norm"),
        F.max(F.when(is_finite(norm), norm)).alias("max_norm"),
    )
