from __future__ import annotations

import pytest
import sentencepiece

import corpus_pipeline
from lexishard.llm import tables
from tests.helpers import assert_same_rows
from tests.llm import by_hand
from tests.llm.corpora import (
    DOCUMENT_COLUMNS,
    assert_columns_passed_through,
    make_documents_df,
    random_words,
    read_table_rows,
)


def test_each_stage_consumes_previous_stage_output(spark, given, tmp_path):
    encoded = corpus_pipeline.run(spark, given.folder, str(tmp_path))
    outputs = [
        spark.read.parquet(str(folder)) for folder in sorted(tmp_path.iterdir())[:-1]
    ]
    assert all(df.dtypes == outputs[0].dtypes for df in outputs)
    assert outputs[0].columns == DOCUMENT_COLUMNS
    filtered, trimmed, deduped, clean = (
        {r.doc_id: r.text for r in df.collect()} for df in outputs
    )

    labels = dict(read_table_rows(given.folder, "labels", "doc_id", "quality"))
    assert sum((doc_id in filtered) != labels[doc_id] for doc_id in labels) <= 2
    assert trimmed.keys() < filtered.keys()
    assert outputs[1].filter("n_chars != length(text)").isEmpty()
    assert deduped.keys() == {
        row[2] for row in by_hand.jaccard_components(trimmed.items())
    }
    items = read_table_rows(given.folder, "benchmark", "item_id", "text")
    counts = {
        doc_id: by_hand.contamination(text, items) for doc_id, text in deduped.items()
    }
    assert clean.keys() == {
        i for i, (n_words, n_hit, _) in counts.items() if 20 * n_hit < n_words
    }
    tokenizer = sentencepiece.SentencePieceProcessor(
        tables.resolve_tokenizer_path(tables.SENTENCEPIECE_MODEL_FILE)
    )
    expected = [
        (doc_id, tokenizer.encode(text), True) for doc_id, text in clean.items()
    ]
    assert_same_rows(encoded.select("doc_id", "token_ids", "lossless"), expected)


@pytest.mark.parametrize("filled", [True, False], ids=["odd rows", "no rows"])
@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality_classifier", [3, 3, 4, 5, None]),
        ("line_dedup", [1, 2, 3, 3, 5, None]),
        ("jaccard_join", [1, 2, 3, 5, None]),
        ("decontamination", [1, 2, 3, 3, 4, 5, None]),
        ("sentencepiece", [1, 2, 3, 3, 4, 5, None]),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, given, stage, kept, filled):
    texts = [
        None,
        "",
        "a\nb\nc",
        "a\nb\nc",
        "a\nb\nc",
        " ".join(random_words(0, 100_000)),
        "the",
    ]
    ids = [1, 2, 3, 3, 4, 5, None]
    langs = ["a", "a", "a", "a", "a", "b", None]
    documents = make_documents_df(spark, texts if filled else [], ids, langs)
    result = dict(corpus_pipeline.STAGES)[stage](spark, documents, given.folder)
    if stage != "sentencepiece":
        assert_columns_passed_through(result, documents)
    assert_same_rows(
        [row[:1] for row in result.collect()], [(i,) for i in kept if filled]
    )
