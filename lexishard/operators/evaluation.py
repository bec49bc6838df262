"""Evaluation metrics for next-word prediction."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexishard.cluster import checkpoint, spread
from lexishard.functions.arrays import index_range
from lexishard.functions.draws import uniform
from lexishard.model.network import Network
from lexishard.operators.batches import lines_with_offsets, assign_batches
from lexishard.operators.corpus import LINE_KEY, deduplicate_lines, compute_line_lengths
from lexishard.operators.language_model import LanguageModel
from lexishard.operators.scoring import (
    BroadcastNetwork,
    score_lines,
    score_samples,
    share,
)
from lexishard.operators.summaries import summary_rows, weighted_mean
from lexishard.operators.windows import SAMPLE_KEY, sample_count


class EvaluationMetrics(NamedTuple):
    """Sample count, mean loss and accuracy. Loss and accuracy are None if there are no samples."""

    samples: int
    loss: float | None
    accuracy: float | None


def is_correct() -> Column:
    """Return whether a scored sample's prediction matches its target."""
    return F.col("prediction") == F.col("target")


def accuracy() -> Column:
    """Return an aggregate expression for the fraction of correct predictions."""
    return F.avg(is_correct().cast("double"))


def _correct_sample_count() -> Column:
    return F.when(is_correct(), F.col("samples")).otherwise(0)


def measure(sample_counts: DataFrame, network: Network) -> EvaluationMetrics:
    """Compute loss and accuracy for samples aggregated by ``count_samples``."""
    with share(sample_counts.sparkSession, network) as broadcast_network:
        totals = score_samples(sample_counts, broadcast_network).agg(
            F.zeroifnull(F.sum("samples")),
            weighted_mean(F.col("loss"), "samples"),
            F.sum(_correct_sample_count()) / F.sum("samples"),
        )
        return EvaluationMetrics(*totals.first())


def confusion_matrix(
    sample_counts: DataFrame, network: Network | BroadcastNetwork
) -> DataFrame:
    """Aggregate ``samples`` and ``summed_loss`` by ``target`` and ``prediction``."""
    return (
        score_samples(sample_counts, network)
        .groupBy("target", "prediction")
        .agg(
            F.sum("samples").alias("samples"),
            F.sum(F.col("loss") * F.col("samples")).alias("summed_loss"),
        )
    )


def compute_token_metrics(confusion: DataFrame, *group_cols: str) -> DataFrame:
    """Compute counts, precision, recall, F1 and total loss per token id from a confusion matrix."""
    roles = F.posexplode(F.array("target", "prediction")).alias("role", "token_id")
    is_target = F.col("role") == 0
    token_counts = (
        confusion.select("*", roles)
        .groupBy(*group_cols, "token_id")
        .agg(
            F.sum(F.when(is_target, F.col("samples")).otherwise(0)).alias("as_target"),
            F.sum(F.when(~is_target, F.col("samples")).otherwise(0)).alias(
                "as_prediction"
            ),
            F.sum(F.when(is_target, _correct_sample_count()).otherwise(0)).alias(
                "correct"
            ),
            F.sum(F.when(is_target, F.col("summed_loss"))).alias("summed_loss"),
        )
    )
    return token_counts.withColumns(
        {
            "token_precision": F.try_divide("correct", "as_prediction"),
            "token_recall": F.try_divide("correct", "as_target"),
            "f1": 2 * F.col("correct") / (F.col("as_target") + F.col("as_prediction")),
        }
    )


def collect_counts_by_id(
    confusion: DataFrame, groups: DataFrame, vocab_size: int
) -> DataFrame:
    """Collect each group's :func:`compute_token_metrics` counts into arrays indexed by token id."""
    all_ids = groups.withColumn("token_id", F.explode(index_range(F.lit(vocab_size))))
    counts = all_ids.join(
        compute_token_metrics(confusion, *groups.columns), all_ids.columns, "left"
    )

    def collect_sorted(col_name: str) -> Column:
        entry = F.struct("token_id", F.zeroifnull(col_name).alias("count"))
        return F.sort_array(F.collect_list(entry))["count"].alias(col_name)

    return counts.groupBy(groups.columns).agg(
        collect_sorted("as_target"),
        collect_sorted("as_prediction"),
        collect_sorted("correct"),
    )


def compute_overall_metrics(sample_counts: DataFrame, network: Network) -> DataFrame:
    """Score aggregated samples and return the :func:`summarize_confusion_matrix` metrics."""
    return summarize_confusion_matrix(confusion_matrix(sample_counts, network))


def summarize_confusion_matrix(confusion: DataFrame) -> DataFrame:
    """Return one row with accuracy, mean loss, and macro-averaged precision, recall and F1."""
    total_samples = F.sum("as_target")
    return compute_token_metrics(confusion).agg(
        F.zeroifnull(total_samples).alias("samples"),
        F.zeroifnull(F.sum("correct")).alias("correct"),
        (F.sum("correct") / total_samples).alias("accuracy"),
        (F.sum("summed_loss") / total_samples).alias("loss"),
        F.avg("token_precision").alias("macro_precision"),
        F.avg("token_recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
    )


def compute_file_metrics(raw_lines: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute ``samples``, ``accuracy``, ``loss`` and ``perplexity`` per file.

    Files without samples get a count of 0 and null metrics.
    """
    encoded = model.vocabulary.encode(
        deduplicate_lines(raw_lines.select(*LINE_KEY, "text"))
    )
    by_file = score_lines(encoded.drop("line_no"), model.network).groupBy("file_id")
    metrics = by_file.agg(
        F.count("*").alias("samples"),
        accuracy().alias("accuracy"),
        F.avg("loss").alias("loss"),
        F.exp(F.avg("loss")).alias("perplexity"),
    )
    files = raw_lines.select("file_id").distinct()
    return files.join(metrics, "file_id", "left").fillna(0, "samples")


def compute_batch_metrics(
    raw_lines: DataFrame, model: LanguageModel, batch_size: int
) -> DataFrame:
    """Compute ``samples``, ``correct`` predictions and mean ``loss`` per file and batch."""
    encoded = model.vocabulary.encode(lines_with_offsets(raw_lines, model.window_size))
    scored = assign_batches(
        score_lines(encoded.drop("line_no"), model.network), batch_size
    )
    return scored.groupBy("file_id", "batch_no").agg(
        F.count("*").cast("int").alias("samples"),
        F.count_if(is_correct()).cast("int").alias("correct"),
        F.avg("loss").alias("loss"),
    )


def compare_networks(
    samples: DataFrame, networks: dict[str, Network], by: str
) -> DataFrame:
    """Compare the mean loss and correct predictions of two named networks on the same targets.

    Contexts must be as long as the larger window; the other network uses only their last tokens.
    """
    first, second = networks
    scored = samples.select(by, "context", "target")
    for name, network in networks.items():
        scored = score_samples(scored, network).select(
            *scored.columns,
            F.col("loss").alias(f"{name}_loss"),
            is_correct().alias(f"{name}_right"),
        )
    first_correct = F.col(f"{first}_right")
    second_correct = F.col(f"{second}_right")
    return scored.groupBy(by).agg(
        F.count("*").alias("samples"),
        *[F.avg(f"{name}_loss").alias(f"{name}_loss") for name in networks],
        F.count_if(first_correct & second_correct).alias("both_right"),
        F.count_if(first_correct & ~second_correct).alias(f"only_{first}"),
        F.count_if(second_correct & ~first_correct).alias(f"only_{second}"),
    )


def estimate_metrics(
    raw_lines: DataFrame, model: LanguageModel, size: int, seed: int = 42
) -> DataFrame:
    """Estimate ``loss`` and ``accuracy`` from a uniform random subset of ``size`` samples.

    Returns one row, in which ``samples`` is the total count before sampling.

    The subset is the samples with the lowest deterministic random draws, so selecting it requires
    only line lengths. A threshold with a margin of ten standard deviations filters out nearly all
    other samples before the shuffle. Only the selected lines, at most ``size``, are then encoded.
    """
    window = model.window_size
    lengths = compute_line_lengths(raw_lines.select(*LINE_KEY, "text"))
    lengths = checkpoint(lengths)
    samples_per_line = sample_count(F.col("length"), window)
    total_samples = lengths.agg(F.zeroifnull(F.sum(samples_per_line))).first()[0]
    threshold = (size + 10 * math.sqrt(size) + 50) / max(total_samples, 1)
    starts = (
        lengths.withColumn("window_no", F.explode(index_range(samples_per_line)))
        .withColumn("draw", uniform("estimate", seed, *SAMPLE_KEY))
        .filter(F.col("draw") < threshold)
        .orderBy("draw", *SAMPLE_KEY)
        .limit(size)
        .groupBy(LINE_KEY)
        .agg(F.collect_list("window_no").alias("starts"))
    )
    lines = deduplicate_lines(
        raw_lines.select(*LINE_KEY, "text").join(F.broadcast(starts), LINE_KEY)
    )
    ids, start = F.col("token_ids"), F.col("start")
    sampled = (
        model.vocabulary.encode(lines)
        .withColumn("start", F.explode("starts"))
        .withColumns(
            {"context": F.slice(ids, start + 1, window), "target": ids[start + window]}
        )
        .select("context", "target")
    )
    return score_samples(spread(sampled), model.network).agg(
        F.lit(total_samples).cast("bigint").alias("samples"),
        F.count("*").alias("scored"),
        F.avg("loss").alias("loss"),
        accuracy().alias("accuracy"),
    )


def frequency_baselines(
    training_counts: DataFrame, test_counts: DataFrame
) -> DataFrame:
    """Compute the accuracy of predicting the most frequent target, overall and per context.

    Both inputs are samples aggregated by ``count_samples``. Ties are broken by the lowest id.
    """
    training_counts = checkpoint(training_counts)
    target_mode = F.min_by("target", F.struct(-F.col("samples"), "target"))
    target_counts = training_counts.groupBy("target").agg(
        F.sum("samples").alias("samples")
    )
    global_mode = F.lit(target_counts.agg(F.zeroifnull(target_mode)).first()[0])
    context_modes = training_counts.groupBy("context").agg(target_mode.alias("guess"))
    baselines = {
        "most_frequent": global_mode,
        "previous_word": F.coalesce("guess", global_mode),
    }

    def build_summary(baseline: str, prediction: Column) -> dict[str, Column]:
        correct = F.sum(
            F.when(F.col("target") == prediction, F.col("samples")).otherwise(0)
        )
        return {
            "baseline": F.lit(baseline),
            "samples": F.zeroifnull(F.sum("samples")),
            "correct": F.zeroifnull(correct),
            "accuracy": correct / F.sum("samples"),
        }

    joined = test_counts.join(context_modes, "context", "left")
    return summary_rows(
        joined, [build_summary(name, pred) for name, pred in baselines.items()]
    )
