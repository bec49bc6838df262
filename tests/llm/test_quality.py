from __future__ import annotations

import random
import string
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from lexishard.llm import gram_counts, jobs, kneser_ney, packing, tables
from lexishard.llm.frames import stage
from lexishard.llm.quality import classify_quality, drop_low_quality
from lexishard.llm.word_classes import END, N_WORD_SHAPES, START, word_tokens
from tests.helpers import make_df
from tests.llm import by_hand
from tests.llm.corpora import (
    assert_columns_passed_through,
    make_documents_df,
    random_words,
    read_table_rows,
)


def tokens_of(*texts):
    return word_tokens(pa.array(texts, pa.string()))[0].tolist()


def gibberish(seed, length=200):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(length)
    )


def prose(seed, length=60):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(["the cat sat", "a dog ran", "on the mat."]) for _ in range(length)
    )


def test_word_shapes_distinguish_rare_words():
    tokens = tokens_of("one two Two TWO TWO!! t2o 42 | end. end, " + "x" * 40)
    shapes = [token % N_WORD_SHAPES for token in tokens]
    assert shapes[0] == shapes[1] and len(set(shapes)) == len(shapes) - 1
    assert len(set(tokens)) == len(tokens)
    first_token, repeated_token = tokens_of("word word")
    assert first_token % N_WORD_SHAPES != repeated_token % N_WORD_SHAPES
    assert tokens_of("word", "word") == [first_token, first_token]


def test_tokens_do_not_depend_on_neighbouring_texts():
    texts = ["a b a c " * 4, "a b a c " * 4, None, "a", "a", "a a a", "", "a b a b"]
    assert tokens_of(*texts) == [token for text in texts for token in tokens_of(text)]


def test_training_words_have_lower_perplexity_than_unseen_word(spark):
    words = gibberish(0, 5001).split()
    model = kneser_ney.train(make_documents_df(spark, [" ".join(words[:-1])]))
    *seen_rows, unseen_row = sorted(
        kneser_ney.score(make_documents_df(spark, words), model).collect()
    )
    assert max(row.perplexity for row in seen_rows) < unseen_row.perplexity


def test_rejects_gibberish_and_repeated_spam(spark, medium):
    # The gibberish and spam are synthetic test data.
    spam_phrases = ["buy cheap pills now ", "the ", "of the and ", "the of the and to "]
    low_quality_texts = [gibberish(1), *(phrase * 50 for phrase in spam_phrases)]
    rows = [
        (None, text, lang)
        for text in low_quality_texts
        for lang in ("en", "de", "fr", "es")
    ]
    documents_df = spark.read.parquet(f"{medium.folder}/documents.parquet")
    low_quality_df = make_df(spark, rows, "doc_id bigint, text string, lang string")
    trusted_df = tables.load_trusted_ids(spark, medium.folder)
    classified_df = classify_quality(
        documents_df.select(low_quality_df.columns).union(low_quality_df), trusted_df
    )
    actual = [
        (row.keep, row.bucket)
        for row in classified_df.filter("doc_id IS NULL").collect()
    ]
    assert actual == [(False, "tail")] * len(rows)


def test_discounts_are_estimated_from_counts_of_counts():
    assert kneser_ney.discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert kneser_ney.discounts(100, 0, 20, 10) == kneser_ney.FALLBACK_DISCOUNTS
    assert kneser_ney.discounts(100, 1, 90, 10) == kneser_ney.FALLBACK_DISCOUNTS


@pytest.mark.parametrize("order", [1, 3])
def test_perplexities_match_reference_model_regardless_of_sharding(spark, given, order):
    texts = [
        text for _, text in read_table_rows(given.folder, "documents", "doc_id", "text")
    ][:50]
    train_texts = [*texts[:40], None, " "]
    test_texts = [*texts[35:], "one", "", None]
    model = kneser_ney.train(make_documents_df(spark, train_texts), order)
    sequences = [tokens_of(text) for text in train_texts]
    reference = by_hand.KneserNey(
        sequences, order, lambda token: model.base[token % N_WORD_SHAPES], START, END
    )
    context = reference.grams(sequences[0])[5][:-1]
    vocabulary = {END}.union(*sequences)
    shape_counts = Counter(token % N_WORD_SHAPES for token in vocabulary)
    tokens_per_shape = kneser_ney.POSSIBLE_PER_SEEN * (len(vocabulary) + N_WORD_SHAPES)
    total_prob = sum(reference.probability((*context, token)) for token in vocabulary)
    for shape in range(N_WORD_SHAPES):
        total_prob += (tokens_per_shape - shape_counts[shape]) * reference.probability(
            (*context, N_WORD_SHAPES + shape)
        )
    assert total_prob == pytest.approx(1)

    expected = [reference.perplexity(tokens_of(text)) for text in test_texts[:-2]]
    test_df = make_documents_df(spark, test_texts)
    local_scores, joined_scores = (
        [
            row.perplexity
            for row in sorted(kneser_ney.score(test_df, model, limit).collect())
        ]
        for limit in (kneser_ney.MAX_LOCAL_GRAMS, 20)
    )
    assert local_scores == joined_scores and local_scores[-2:] == [None, None]
    assert local_scores[:-2] == pytest.approx(expected, rel=1e-6)


def test_multiple_passes_and_model_replication_preserve_perplexity(spark, monkeypatch):
    texts = [*map(prose, range(60)), *map(gibberish, range(10))]
    monkeypatch.setattr(kneser_ney, "TURN_BYTES", 100)
    monkeypatch.setattr(kneser_ney, "BUCKET_BYTES", 1000)
    monkeypatch.setattr(kneser_ney, "MAX_COUNTING_TURNS", 2)
    monkeypatch.setattr(kneser_ney, "MAX_SCORING_TURNS", 2)
    model = kneser_ney.train(make_documents_df(spark, texts[55:61]))
    sequences = map(tokens_of, texts[55:61])
    reference = by_hand.KneserNey(
        sequences, 3, lambda token: model.base[token % N_WORD_SHAPES], START, END
    )
    scored_rows = sorted(
        kneser_ney.score(make_documents_df(spark, texts), model).collect()
    )
    expected = [reference.perplexity(tokens_of(text)) for text in texts]
    assert [row.perplexity for row in scored_rows] == pytest.approx(expected, rel=1e-6)


def test_training_checkpoints_use_few_bytes_per_word(spark):
    texts_df = make_documents_df(
        spark, [" ".join(random_words(n, 1000, 200)) for n in range(200)]
    )
    texts_df = stage(texts_df.select("text"))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_dirs = set(checkpoint_dir.iterdir())
    model = kneser_ney.train(texts_df)
    files = [
        file
        for new_dir in set(checkpoint_dir.iterdir()) - existing_dirs
        for file in new_dir.iterdir()
    ]
    assert (
        model.base.all()
        and 0 < sum(file.stat().st_size for file in files) < 12 * 200_000
    )


def test_later_counting_passes_shuffle_less_data(spark):
    texts_df = (
        make_documents_df(spark, [*map(gibberish, range(50))])
        .select("text")
        .coalesce(1)
    )
    first_pass, last_pass = (
        kneser_ney._count_highest_order_ngrams(texts_df, 3, 1, i, 4).first()
        for i in (0, 3)
    )
    assert len(last_pass.grams) < len(first_pass.grams) / 2


def test_lookup_requests_are_less_than_half_the_size_of_raw_keys():
    keys = np.random.default_rng(0).integers(0, 2**64, 500_000, np.uint64)
    assert gram_counts.build_lookup_requests(0, keys, 50).nbytes < 3 * len(keys)


@pytest.mark.parametrize("n_buckets", [3, 100_000])
def test_keys_differing_only_in_low_bits_do_not_collide(spark, n_buckets):
    base_key = 5 << 40
    partial_counts = [
        {base_key + 1: 7, base_key + 2: 200},
        {base_key + 2: 200, base_key + 2**31: 1, 2 * base_key: 9},
    ]
    rows = []
    for key_counts in partial_counts:
        keys = np.array([*key_counts], np.uint64)
        offsets = np.array([0, len(key_counts)])
        counts = packing.pack_counts(
            np.array([[*key_counts.values()]], np.uint8), offsets
        )
        rows.append(
            (0, packing.pack_sorted(keys, offsets)[0].as_py(), counts[0].as_py())
        )
    keys = np.array(
        [3, base_key, base_key + 2, base_key + 2**31, 2 * base_key + 1, 2**64 - 1],
        np.uint64,
    )
    grouped_requests = spark.createDataFrame(
        gram_counts.build_lookup_requests(0, keys, n_buckets)
    ).groupBy("bucket")
    grouped_counts = make_df(spark, rows, gram_counts.PARTIAL_COUNTS_SCHEMA).groupBy(
        "bucket"
    )
    responses = gram_counts.lookup_counts(
        grouped_requests, grouped_counts, n_buckets
    ).toArrow()
    counts = gram_counts.counts_from_responses(keys, responses, n_buckets)
    assert counts[0].tolist() == [0, 0, 400, 1, 0, 0] and not counts[1:].any()


@pytest.mark.parametrize("height", [1, 5])
@pytest.mark.parametrize("largest", [2, 255, 256, 70_000, 2**40])
def test_packed_counts_round_trip(height, largest):
    values = np.minimum([0, 0, 1, 1, 2, 2, 3, 254, 255, largest], largest)
    counts = packing.downcast_counts(
        np.random.default_rng(0).choice(values, (height, 500))
    )
    chunks = packing.unpack_counts(
        packing.pack_counts(counts, np.array([0, 0, 1, 200, 500]))
    )
    assert [chunk.shape[1] for chunk in chunks] == [0, 1, 199, 300]
    np.testing.assert_array_equal(np.hstack(chunks), counts, strict=True)


def test_held_out_predictions_match_labels(spark, medium):
    labels = dict(read_table_rows(medium.folder, "labels", "doc_id", "quality"))
    trusted_rows = [
        (doc_id,)
        for doc_id, is_high_quality in labels.items()
        if is_high_quality and doc_id % 3
    ]
    documents_df = spark.read.parquet(f"{medium.folder}/documents.parquet")
    rows = classify_quality(
        documents_df, make_df(spark, trusted_rows, "doc_id bigint")
    ).collect()
    keep_by_id = {row.doc_id: row.keep for row in rows}
    high_quality_kept = [
        keep_by_id[doc_id] for doc_id in labels if labels[doc_id] and not doc_id % 3
    ]
    low_quality_kept = [keep_by_id[doc_id] for doc_id in labels if not labels[doc_id]]
    assert sum(high_quality_kept) >= 0.98 * len(high_quality_kept) and sum(
        low_quality_kept
    ) <= 0.05 * len(low_quality_kept)
    assert (
        len({(row.lang, row.cutoff) for row in rows})
        == len({row.cutoff for row in rows})
        == 4
    )
    english_scores = sorted(
        (row.perplexity, row.bucket) for row in rows if row.lang == "en"
    )
    buckets = [bucket for _, bucket in english_scores]
    assert buckets == sorted(buckets)
    assert buckets.count("middle") == pytest.approx(len(buckets) / 3, rel=0.1)


def test_spam_does_not_affect_cutoff_of_sparsely_labelled_language(spark):
    # The spam is synthetic, as is the language "xx", which is reversed prose.
    spam_text = "BUY!! NOW!! | ### " * 10
    clean_texts = [
        *map(prose, range(20)),
        *(prose(seed)[::-1] for seed in range(8)),
        prose(20),
    ]
    langs = [*["en"] * 20, *["xx"] * 8, "unlabelled", *["xx", "unlabelled"] * 30]
    documents_df = make_documents_df(
        spark, [*clean_texts, *[spam_text] * 60], langs=langs
    )
    trusted_df = make_df(spark, [(n,) for n in range(24)], "doc_id bigint")
    without_spam, with_spam = (
        sorted(classify_quality(df, trusted_df).collect())
        for df in (documents_df.filter(documents_df.text != spam_text), documents_df)
    )
    assert [row.keep for row in with_spam] == [True] * len(clean_texts) + [False] * 60
    assert {(row.lang, row.cutoff) for row in with_spam} == {
        (row.lang, row.cutoff) for row in without_spam
    }


def test_job_returns_one_row_per_document(spark, given):
    ids = sorted((row.doc_id,) for row in jobs.quality(spark, given.folder).collect())
    assert ids == read_table_rows(given.folder, "documents", "doc_id")


def test_handles_edge_case_rows(spark):
    spam_text = "BUY!! NOW!! | ### " * 10
    edge_cases = [
        None,
        "",
        " \n",
        spam_text,
        spam_text,
        prose(1),
        prose(2),
        prose(2),
        prose(3, 100_000),
        spam_text,
    ]
    documents_df = make_documents_df(
        spark,
        [*map(prose, range(20)), *edge_cases],
        ids=[*range(20), 20, 21, 22, 23, None, None, 24, 24, 25, 25],
        langs=[*["en"] * 20, "xx", "en", None, "en", "en", None, "", "", "en", "en"],
    )
    trusted_df = make_df(
        spark, [(n % 15,) for n in range(30)] + [(None,)], "doc_id bigint"
    )
    filtered_df = drop_low_quality(documents_df, trusted_df)
    assert_columns_passed_through(filtered_df, documents_df)
    rows = filtered_df.collect()
    assert sorted(row.doc_id or 0 for row in rows) == [0, *range(20), 24, 24, 25]
    assert spam_text not in {row.text for row in rows}


@pytest.mark.parametrize("texts", [[], ["any words", "| | |", None]])
def test_keeps_all_non_empty_documents_when_trusted_set_is_empty(spark, texts):
    classified_df = classify_quality(
        make_documents_df(spark, texts), make_df(spark, [], "doc_id bigint")
    )
    assert [row.keep for row in sorted(classified_df.collect())] == [
        bool(text) for text in texts
    ]
