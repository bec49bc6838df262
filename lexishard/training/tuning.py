"""Grid search over embedding size and window size, ranked by validation loss."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from lexishard.cluster import run_concurrently
from lexishard.operators.corpus import TRAIN, VALIDATION
from lexishard.operators.evaluation import EvaluationMetrics, measure
from lexishard.operators.language_model import LanguageModel
from lexishard.settings import TrainingSettings
from lexishard.training.data import EncodedCorpus, Shards, total_samples
from lexishard.training.epochs import train_network


@dataclass(frozen=True)
class Trial:
    """Result of one grid search trial. ``samples`` counts both splits at its window size."""

    settings: TrainingSettings
    model: LanguageModel
    samples: int
    quality: EvaluationMetrics


def tune(
    lines: DataFrame,
    settings: TrainingSettings,
    embedding_sizes: Sequence[int],
    window_sizes: Sequence[int],
) -> list[Trial]:
    """Train every combination concurrently and return the trials, lowest validation loss first.

    All trials use the same vocabulary, split, shard count and batch size. They are all evaluated on
    the validation targets of the largest window, since losses on different targets are not
    comparable. Ties are broken by the smaller window, then the smaller embedding.
    """
    spark = lines.sparkSession
    corpus = EncodedCorpus.prepare(lines, settings)
    settings = settings.sized_for(total_samples(corpus.part(TRAIN), min(window_sizes)))
    validation_samples = corpus.sample_counts(VALIDATION, max(window_sizes))

    def run_window_trials(window_size: int) -> list[Trial]:
        shards, n_samples = run_concurrently(
            spark,
            partial(Shards.at_random, corpus.part(TRAIN), window_size, settings),
            partial(total_samples, corpus.lines, window_size),
        )

        def run_trial(embedding_size: int) -> Trial:
            candidate = replace(
                settings, window_size=window_size, embedding_size=embedding_size
            )
            network = train_network(shards, candidate)
            model = LanguageModel(network, corpus.vocabulary)
            return Trial(
                candidate, model, n_samples, measure(validation_samples, network)
            )

        return run_concurrently(
            spark, *[partial(run_trial, size) for size in embedding_sizes]
        )

    results = run_concurrently(
        spark, *[partial(run_window_trials, size) for size in window_sizes]
    )
    return sorted(
        (trial for trials in results for trial in trials), key=_trial_sort_key
    )


def _trial_sort_key(trial: Trial) -> tuple:
    loss = trial.quality.loss
    sortable_loss = math.inf if loss is None or math.isnan(loss) else loss
    return sortable_loss, trial.settings.window_size, trial.settings.embedding_size
