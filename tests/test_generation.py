from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pytest

from lexishard.operators.generation import generate, sample_with_temperature
from lexishard.plans import generation, inputs
from lexishard.sources.versions import VersionedOutput
from tests.by_hand import mean, replay_sampling
from tests.helpers import assert_same_rows, make_df


def test_generate_text_is_reproducible_from_recorded_draws(spark, tables):
    completions = generation.generate_text(spark, tables.folder).collect()
    draws = {row.prompt_id: row.draws for row in completions}
    assert_same_rows(completions, replay_sampling(tables, "wide", draws))


def test_temperature_can_be_applied_to_probabilities(spark, odd):
    completions = generation.generate_text(
        spark, odd.folder, temper_probabilities=True
    ).collect()
    draws = {row.prompt_id: row.draws for row in completions}
    assert_same_rows(
        completions, replay_sampling(odd, "wide", draws, temper_probabilities=True)
    )


def test_generate_text_from_probabilities(spark, tables):
    completions = generation.generate_text_from_probabilities(
        spark, tables.folder
    ).collect()
    draws = {row.prompt_id: row.draws for row in completions}
    expected = replay_sampling(tables, "base", draws, temper_probabilities=True)
    assert_same_rows(
        completions, [(*row[:2], row[2] and row[2][0], *row[3:]) for row in expected]
    )


def test_draws_are_uniform_independent_and_invariant_to_partitioning(
    spark, medium, configure
):
    model = inputs.load_saved_model(spark, medium.folder, "base")
    prompts_df = inputs.prompts(spark, medium.folder)
    completions = generate(prompts_df, model).collect()
    draws = np.array([draw for row in completions for draw in row.draws or []])
    assert len(set(draws)) == len(draws) > 10_000
    assert np.abs(np.sort(draws) - np.linspace(0, 1, len(draws))).max() < 0.02
    assert abs(np.corrcoef(draws[1:], draws[:-1])[0, 1]) < 0.04
    configure("spark.sql.shuffle.partitions", "11")
    assert_same_rows(generate(prompts_df, model), completions)


def test_rerun_replaces_stored_completions(spark, odd, tmp_path):
    generation.generate_text(
        spark, odd.folder, str(tmp_path), temper_probabilities=True
    )
    result_df = generation.generate_text(spark, odd.folder, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(VersionedOutput(spark, str(tmp_path)).current()), result_df
    )
    assert result_df.count() == len(odd.prompts)


def test_generate_greedy(spark, tables):
    expected = []
    for prompt_id, prompt in tables.prompts.items():
        context = tables.context_of(prompt, 4)
        generated_ids = []
        log_probability = 0.0
        for _ in range(50 if prompt.n_tokens is None else prompt.n_tokens):
            probs = tables.model("wide").probabilities(context + generated_ids)
            generated_ids.append(int(probs.argmax()))
            log_probability += math.log(probs.max())
        expected.append(
            (prompt_id, generated_ids, tables.text_of(generated_ids), log_probability)
        )
    assert_same_rows(generation.generate_greedy(spark, tables.folder), expected)


def test_top_next_words(spark, tables):
    expected = []
    for prompt_id, prompt in tables.prompts.items():
        probs = tables.model("wide").probabilities(tables.context_of(prompt, 4))
        for rank, i in enumerate(
            np.argsort(-probs, kind="stable")[:5].tolist(), start=1
        ):
            expected.append((prompt_id, rank, i, tables.word_of[i], probs[i]))
    assert_same_rows(generation.top_next_words(spark, tables.folder), expected)


def test_temperature_sweep(spark, tables):
    contexts = [tables.context_of(prompt, 4) for prompt in tables.prompts.values()]
    expected = []
    for temperature in ("0.2", "0.5", "0.7", "1.0", "1.5"):
        probs = [
            tables.model("wide").probabilities(ids, float(temperature))
            for ids in contexts
        ]
        entropy = mean(-(q[q > 0] * np.log(q[q > 0])).sum() for q in probs)
        oov_mass = mean(q[len(tables.id_of) :].sum() for q in probs)
        expected.append(
            (Decimal(temperature), entropy, mean(q.max() for q in probs), oov_mass)
        )
    assert_same_rows(generation.temperature_sweep(spark, tables.folder), expected)


def test_save_load_model(spark, tables):
    expected = []
    for name in ("base", "wide"):
        for prompt_id, prompt in tables.prompts.items():
            probs = tables.model(name).probabilities(tables.context_of(prompt, 4))
            top_id = int(probs.argmax())
            expected.append(
                (name, prompt_id, top_id, tables.word_of[top_id], probs[top_id])
            )
    assert_same_rows(generation.save_load_model(spark, tables.folder), expected)


@pytest.mark.parametrize(("draw", "token_id"), [(0.5, 0), (0.6, 1), (0.9, 2), (1.1, 0)])
def test_samples_first_token_whose_cumulative_probability_reaches_draw(
    spark, draw, token_id
):
    # At the default temperature the cumulative probabilities are 0.522489, 0.778270 and 1.
    requests_df = make_df(
        spark, [([0.7, 0.2, 0.1], draw)], "scores array<double>, draw double"
    )
    assert sample_with_temperature(requests_df).first().token_id == token_id
