from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from lexishard.functions.text import words as words_column
from lexishard.operators import encoding
from lexishard.operators.corpus import LINE_KEY, with_split
from lexishard.operators.encoding import MAX_BROADCAST_BYTES, UNKNOWN, Vocabulary
from lexishard.operators.vocabulary import fit_capped_vocabulary, fit_vocabulary
from lexishard.plans import inputs, samples, text, vocabulary
from lexishard.sources.tables import read_table
from lexishard.sources.versions import VersionedOutput
from tests.by_hand import group_by_key, words
from tests.helpers import as_tuples, assert_same_rows, make_df, make_lines_df

parametrize_lookup_strategy = pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_BYTES, 0], ids=["broadcast", "join"]
)
edge_case_text = st.text(
    " \t\n\x0b\x0c\r\x00\x1c\x1f\x85\xa0\N{EM SPACE}aAb.\N{GRINNING FACE}"
)


@parametrize_lookup_strategy
def test_encode_and_decode(spark, limit):
    vocab = Vocabulary(
        fit_vocabulary(make_lines_df(spark, ["hello world", "hello test"])), limit
    )
    encoded_df = vocab.encode(
        make_lines_df(spark, ["hello world", " test\tunseen ", "", None])
    )
    assert_same_rows(
        vocab.decode(encoded_df, LINE_KEY).drop("file_id"),
        [
            (0, [0, 1], "hello world"),
            (1, [2, 0], "test hello"),
            (2, [], ""),
            (3, None, None),
        ],
    )


@parametrize_lookup_strategy
def test_decode_preserves_separators_for_unknown_ids(spark, limit):
    vocab = Vocabulary(fit_vocabulary(make_lines_df(spark, ["b a", "a c b"])), limit)
    sequences_df = make_df(
        spark, [(1, [9, 0, 9, 1])], "key int, token_ids array<bigint>"
    )
    assert vocab.decode(sequences_df, ["key"]).first().text == " b  a"
    decoded_df = vocab.with_words(make_df(spark, [(2,), (9,)], "guess bigint"), "guess")
    assert_same_rows(decoded_df, [(2, "c"), (9, "")])


def test_join_lookup_matches_broadcast_lookup(spark, tables, monkeypatch):
    monkeypatch.setattr(encoding, "HOT_SAMPLE_SHARE", 0.5)
    monkeypatch.setattr(encoding, "HOT_ENTRIES", 20)
    vocab_df = read_table(spark, tables.folder, "saved_vocab")
    broadcast_vocab = Vocabulary(vocab_df)
    join_vocab = Vocabulary(vocab_df, max_broadcast_bytes=1000)
    assert broadcast_vocab.is_small and not join_vocab.is_small
    lines_df = inputs.corpus_lines(spark, tables.folder)
    sequences_df = read_table(spark, tables.folder, "token_sequences")
    assert_same_rows(
        *(
            vocab.encode(lines_df, unknown_id=UNKNOWN)
            for vocab in (broadcast_vocab, join_vocab)
        )
    )
    assert_same_rows(
        *(
            vocab.decode(sequences_df, ["sequence_id"])
            for vocab in (broadcast_vocab, join_vocab)
        )
    )


@settings(max_examples=8, deadline=None, database=None)
@for_all(st.lists(st.none() | edge_case_text, min_size=30, max_size=60))
def test_ids_follow_first_occurrence_order_and_round_trip(spark, texts):
    lines_df = make_lines_df(spark, texts).repartition(3)
    vocab_df = fit_vocabulary(lines_df)
    ordered_words = dict.fromkeys(word for line in texts for word in words(line))
    assert_same_rows(vocab_df.select("token_id", "word"), enumerate(ordered_words))
    encoded_df = Vocabulary(vocab_df).encode(
        lines_df.withColumn("words", words_column("text"))
    )
    assert_same_rows(
        Vocabulary(vocab_df)
        .decode(encoded_df, LINE_KEY)
        .select("line_no", "words", "text"),
        [
            (
                (line_no, None, None)
                if line is None
                else (line_no, words(line), " ".join(words(line)))
            )
            for line_no, line in enumerate(texts)
        ],
    )


@pytest.mark.parametrize(
    ("size", "expected"),
    [
        (4, [("a", 0, 1), ("b", 1, 1), ("c", 2, 3), ("d", 3, 1)]),
        (3, [("", 0, 2), ("a", 1, 1), ("c", 2, 3)]),
        (1, [("", 0, 6)]),
    ],
)
def test_capped_vocabulary_reserves_id_zero_only_when_truncated(spark, size, expected):
    assert_same_rows(
        fit_capped_vocabulary(make_lines_df(spark, ["a b c", "c d c"]), size), expected
    )


def test_extend_vocabulary_is_idempotent(spark, odd, tmp_path):
    first_rows = as_tuples(
        vocabulary.extend_vocabulary(spark, odd.folder, str(tmp_path))
    )
    assert_same_rows(
        vocabulary.extend_vocabulary(spark, odd.folder, str(tmp_path)), first_rows
    )
    assert not list(
        Path(VersionedOutput(spark, str(tmp_path)).current()).rglob("*.parquet")
    )


def test_second_corpus_preserves_ids_and_overwrites_all_counts(
    spark, given, odd, tmp_path
):
    first_rows = vocabulary.extend_vocabulary(
        spark, given.folder, str(tmp_path)
    ).collect()
    second_rows = vocabulary.extend_vocabulary(
        spark, odd.folder, str(tmp_path)
    ).collect()
    word_counts = Counter(word for line in odd.corpus for word in words(line.text))
    assert {row[:3] for row in first_rows} < {row[:3] for row in second_rows}
    assert sorted(row.token_id for row in second_rows) == list(range(len(second_rows)))
    assert {row.word: row.freq for row in second_rows if row.freq} == word_counts


def test_split_train_validation(spark, tables):
    split_df = text.split_train_validation(spark, tables.folder)
    rows = sorted(split_df.collect())
    non_blank_keys = [
        (line.file_id, line.line_no) for line in tables.corpus if words(line.text)
    ]
    assert [row[:2] for row in rows] == non_blank_keys
    for group in (rows, *group_by_key(rows, lambda row: row.file_id).values()):
        train_count = sum(row.split == "train" for row in group)
        assert abs(train_count - 0.8 * len(group)) <= 2.5 * math.sqrt(len(group)) + 3
    assert_same_rows(with_split(split_df.drop("split").repartition(5)), rows)


def test_prepare_training_set_is_idempotent(spark, tables, tmp_path):
    samples.prepare_training_set(spark, tables.folder, str(tmp_path))
    check_training_set(spark, tables, tmp_path)


def test_prepare_training_set_with_large_vocabulary(
    spark, given, tmp_path, joined_vocabulary
):
    check_training_set(spark, given, tmp_path)


def check_training_set(spark, tables, tmp_path):
    stored_df = samples.prepare_training_set(spark, tables.folder, str(tmp_path))
    ordered_words = dict.fromkeys(
        word for line in tables.corpus for word in words(line.text)
    )
    word_to_id = {word: token_id for token_id, word in enumerate(ordered_words)}
    split_rows = text.split_train_validation(spark, tables.folder).collect()
    split_by_line = {row[:2]: row.split for row in split_rows}
    expected = [
        (*sample.key, *sample.context, sample.target, split_by_line[sample.key[:2]])
        for sample in tables.samples(tables.corpus, 1, word_to_id)
    ]
    assert_same_rows(stored_df, expected)
    version_dir = VersionedOutput(spark, str(tmp_path)).current()
    assert_same_rows(
        spark.read.parquet(f"{version_dir}/vocabulary").drop("freq"), word_to_id.items()
    )
    expected_validation = [row[:-1] for row in expected if row[-1] == "validation"]
    assert_same_rows(
        spark.read.parquet(f"{version_dir}/samples/split=validation"),
        expected_validation,
    )
