from __future__ import annotations

import numpy as np
import pytest

from lexishard.model.network import Architecture, Network
from lexishard.operators import features as operators
from lexishard.plans import features, vocabulary
from tests.by_hand import ReferenceModel
from tests.helpers import assert_same_rows, make_df


def test_self_attention(spark, tables):
    expected = []
    for sequence in tables.rows("token_sequences"):
        if sequence.token_ids:
            weights, attended = tables.model("wide").attend(sequence.token_ids)
            for pos, vector in enumerate(attended):
                expected.append((sequence.sequence_id, pos, vector, weights[pos, pos]))
    assert_same_rows(features.self_attention(spark, tables.folder), expected)


def test_attention_of_two_unit_vectors(spark):
    # The embedding cancels out the positional encoding, leaving [1, 0] and [0, 1].
    embedding = np.eye(2) - [[0, 1], [np.sin(1), np.cos(1e-4)]]
    sequences_df = make_df(
        spark, [(1, [0, 1])], "sequence_id bigint, token_ids array<bigint>"
    )
    rows = operators.self_attention(sequences_df, {"embedding": embedding}).collect()
    attended = [row.attended for row in rows]
    np.testing.assert_allclose(
        attended, [[0.669762, 0.330238], [0.330238, 0.669762]], atol=1e-6
    )


def test_attention_with_learned_projections(spark):
    tensors = Network.draw(
        Architecture(9, 4, 2, learned_attention=True), seed=0
    ).tensors
    sequences_df = make_df(
        spark, [(1, [3, 8, 3, 0])], "sequence_id bigint, token_ids array<bigint>"
    )
    weights, attended = ReferenceModel(tensors).attend([3, 8, 3, 0])
    expected = [
        (1, pos, vector, weights[pos, pos]) for pos, vector in enumerate(attended)
    ]
    assert_same_rows(operators.self_attention(sequences_df, tensors), expected)


def test_attention_of_sequences_split_into_multiple_chunks(spark, monkeypatch):
    monkeypatch.setattr(operators, "SPAN_POSITIONS", 2)
    monkeypatch.setattr(operators, "SPANS_PER_PART", 3)
    tensors = Network.draw(Architecture(9, 4, 2), seed=0).tensors
    rows = [(length, [pos % 9 for pos in range(length)]) for length in (1, 5, 6, 7, 20)]
    expected = []
    for sequence_id, token_ids in rows:
        weights, attended = ReferenceModel(tensors).attend(token_ids)
        expected += [
            (sequence_id, pos, row, weights[pos, pos])
            for pos, row in enumerate(attended)
        ]
    sequences_df = make_df(spark, rows, "sequence_id bigint, token_ids array<bigint>")
    assert_same_rows(operators.self_attention(sequences_df, tensors), expected)


def test_embed_windows_gives_same_rows_without_broadcast(spark, odd, monkeypatch):
    broadcast_df = features.embed_windows(spark, odd.folder)
    monkeypatch.setattr("lexishard.operators.joins.fits_broadcast", lambda *_: False)
    assert_same_rows(features.embed_windows(spark, odd.folder), broadcast_df)


def test_validation_examples(spark, tables):
    expected = [
        (
            *sample.key,
            i // 16,
            tables.model("base").features(sample.context),
            sample.target,
        )
        for i, sample in enumerate(tables.samples(tables.file_lines, 1))
    ]
    assert_same_rows(features.validation_examples(spark, tables.folder), expected)


def test_training_examples_with_one_hot_labels(spark, odd):
    examples = features.training_examples(
        spark, odd.folder, one_hot_label=True
    ).toArrow()
    labels = np.array(examples["label"].combine_chunks().flatten()).reshape(-1, 3000)
    np.testing.assert_array_equal(labels, np.eye(3000)[examples["target"].to_numpy()])


@pytest.mark.parametrize(
    ("paired", "second_position"),
    [
        (False, [0.841471, 0.99995, 0.0001, 1.0]),
        (True, [0.841471, 0.540302, 0.01, 0.99995]),
    ],
)
def test_positional_encoding(spark, paired, second_position):
    sequences_df = make_df(spark, [([5, 6],)], "token_ids array<bigint>")
    rows = sorted(operators.positional_encoding(sequences_df, 4, paired).collect())
    values = [row.encoding for row in rows]
    assert values == pytest.approx([0, 1, 0, 1, *second_position], abs=1e-6)


def test_token_embeddings_are_independent_and_normally_distributed(spark, given):
    embeddings_df = features.token_embeddings(spark, given.folder)
    vocab_df = vocabulary.fit_vocabulary(spark, given.folder)
    assert_same_rows(embeddings_df.drop("embedding"), vocab_df.drop("freq"))
    vectors = np.array([row.embedding for row in embeddings_df.collect()])
    assert vectors.shape[1] == 32
    assert len(np.unique(vectors)) == vectors.size
    for values in (vectors, *vectors.T):
        tolerance = 0.6 / np.sqrt(values.size)
        assert (values.mean(), values.std()) == pytest.approx((0, 0.1), abs=tolerance)
    assert np.mean(np.abs(vectors) < 0.1) == pytest.approx(0.6827, abs=0.01)
    assert np.abs(np.corrcoef(vectors.T) - np.eye(32)).max() < 5 / np.sqrt(len(vectors))


def test_embedding_depends_only_on_seed_and_token_id(spark):
    def get_embedding(word, seed):
        vocab_df = make_df(spark, [(word, 3)], "word string, token_id bigint")
        return operators.with_embeddings(vocab_df, 4, seed).first().embedding

    assert (
        get_embedding("one", 42)
        == get_embedding("other", 42)
        != get_embedding("one", 43)
    )
