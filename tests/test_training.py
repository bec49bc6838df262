from __future__ import annotations

import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline
from lexishard.operators.corpus import with_split
from lexishard.operators.generation import generate_greedy
from lexishard.operators.windows import sliding_windows
from lexishard.settings import MAX_SHARDS, PROFILES, TrainingSettings
from lexishard.training.estimator import NextWordEstimator
from lexishard.training.tuning import tune
from tests.by_hand import mean
from tests.helpers import make_df, make_lines_df
from tests.odd_tables import TEXTS

TINY_SETTINGS = TrainingSettings(
    vocab_size=12,
    embedding_size=8,
    hidden_size=16,
    batch_size=8,
    shards=3,
    epochs=3,
    keep_prob=0.8,
)


@pytest.fixture(scope="module")
def lines(spark):
    return make_lines_df(spark, TEXTS + ["a b c d a b c d"] * 60)


def test_estimator_learns_repeating_sequence(spark):
    lines_df = make_lines_df(spark, ["a b c d a b c d"] * 300)
    estimator = NextWordEstimator(replace(PROFILES["test"], keep_prob=1.0))
    (model,) = Pipeline(stages=[estimator]).fit(lines_df).stages
    assert model.transform(lines_df).filter("prediction = target").count() == 2100
    prompts_df = make_df(
        spark, [(1, "a", 4)], "prompt_id bigint, prompt string, n_tokens int"
    )
    assert generate_greedy(prompts_df, model.language_model).first().text == "b c d a"


def test_profiles():
    hyperparams = {
        name: (
            profile.vocab_size,
            profile.embedding_size,
            profile.window_size,
            profile.batch_size,
            profile.epochs,
        )
        for name, profile in PROFILES.items()
    }
    assert hyperparams == {
        "local": (3000, 32, 1, 16, 10),
        "emr": (3000, 32, 1, 32, 20),
        "test": (1000, 16, 1, 8, 5),
    }


def test_shard_count_scales_with_corpus_and_batch_size_stays_fixed():
    configs = [
        TrainingSettings().sized_for(num_samples)
        for num_samples in (0, 50_000, 10**9, 10**13)
    ]
    assert [config.shards for config in configs] == [2, 8, 10_000, MAX_SHARDS]
    assert {config.batch_size for config in configs} == {16}


def test_trials_use_same_shard_count_and_batch_size(spark):
    lines_df = make_lines_df(spark, ["a b c d e"] * 4000)
    trials = tune(
        lines_df,
        replace(TINY_SETTINGS, shards=None, batch_size=32, epochs=1),
        [4],
        [1, 4],
    )
    assert sorted(trial.samples for trial in trials) == [4000, 16_000]
    assert {(t.settings.shards, t.settings.batch_size) for t in trials} == {(8, 32)}


@pytest.mark.parametrize(
    "wrong",
    [{"keep_prob": 0}, {"shards": 0}, {"window_size": 0}, {"learning_rate": math.nan}],
)
def test_invalid_settings_raise_value_error(wrong):
    with pytest.raises(ValueError):
        TrainingSettings(**wrong)
