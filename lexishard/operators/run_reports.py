"""Reports that compare training runs using their metrics files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexishard.cluster import checkpoint
from lexishard.operators.joins import salted_join
from lexishard.operators.numbering import with_offsets
from lexishard.settings import DEFAULT_PROFILE


def rank_runs(epochs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's best epoch and its ``rank`` by loss within its profile; ties share a rank.

    There are only a few profiles, so a window partitioned by profile would limit parallelism.
    Ranks are computed from range-partitioned offsets instead.
    """
    best_epochs = (
        epochs.filter(~F.isnan("loss"))
        .withColumnsRenamed({"loss": "best_loss", "epoch": "best_epoch"})
        .groupBy("run_id")
        .agg(F.min(F.struct("best_loss", "best_epoch", "accuracy_pct")).alias("best"))
        .join(runs.select("run_id", "profile"), "run_id", "left")
        .select(
            "run_id",
            F.coalesce("profile", F.lit(DEFAULT_PROFILE)).alias("profile"),
            "best.*",
        )
    )
    best_epochs = checkpoint(best_epochs)
    loss_counts = best_epochs.groupBy("profile", "best_loss").count()
    loss_counts = with_offsets(loss_counts, ["best_loss"], F.col("count"), ["profile"])
    ranked = salted_join(
        best_epochs, loss_counts, ["profile", "best_loss"], F.col("run_id")
    )
    rank = (F.col("offset") + 1).alias("rank")
    return ranked.select(
        "run_id", "profile", "best_epoch", "best_loss", "accuracy_pct", rank
    )


def summarize_memory_usage(memory_records: DataFrame) -> DataFrame:
    """Compute record count, capacity, and peak and mean usage in bytes per run and executor."""
    used_bytes = F.col("max_memory") - F.col("remaining_memory")
    return memory_records.groupBy("run_id", "executor").agg(
        F.count("*").alias("notes"),
        F.max("max_memory").alias("max_memory"),
        F.max(used_bytes).alias("peak_used"),
        F.avg(used_bytes).alias("mean_used"),
    )
