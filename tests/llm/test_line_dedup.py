from __future__ import annotations

import random

from lexishard.llm import jobs
from lexishard.llm.line_dedup import remove_repeated_lines
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    assert_columns_passed_through,
    make_documents_df,
    run_duckdb_query,
)


def run_line_dedup(documents_df, **options):
    return remove_repeated_lines(documents_df, **options).select(
        "doc_id", "deduplicated.*"
    )


def test_job_matches_reference_sql(spark, medium):
    expected = run_duckdb_query(medium.folder, jobs.REPEATED_LINES_SQL)
    assert any(row[-1] for row in expected)
    assert_same_rows(jobs.deduplicate_corpus_lines(spark, medium.folder), expected)


def test_overlapping_windows_match_sequential_deduplication(spark):
    rng = random.Random(0)
    documents = [rng.choices("abcde", k=rng.randrange(1, 12)) for _ in range(60)]
    seen, expected = set(), []
    for doc_id, lines in enumerate(documents):
        removed_indices = set()
        for i, window in enumerate(zip(lines, lines[1:], lines[2:])):
            removed_indices |= {i, i + 1, i + 2} if window in seen else set()
            seen.add(window)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        expected.append((doc_id, deduplicated_text, len(lines), len(removed_indices)))
    assert_same_rows(
        run_line_dedup(make_documents_df(spark, list(map("\n".join, documents)))),
        expected,
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a\nb\nc\nnull id", "null id", 4, 3),
        (1, "a\nb\nc", "a\nb\nc", 3, 0),
        (1, "a\nb\nc", "a\nb\nc", 3, 0),
        (2, "x\n a\r\nb\t\nc\n", "x\n", 5, 3),
        (2, "a\nb", "a\nb", 2, 0),
        (3, None, None, 0, 0),
        (4, "", "", 0, 0),
        (5, "\n\n\n\n\n", "\n\n\n\n\n", 6, 0),
        (6, "\n".join(["same"] * 100_000), "same", 100_000, 99_999),
    ]
    documents_df = make_documents_df(
        spark, [row[1] for row in rows], [row[0] for row in rows]
    )
    assert_same_rows(run_line_dedup(documents_df), [(row[0], *row[2:]) for row in rows])
    assert_columns_passed_through(
        remove_repeated_lines(documents_df), documents_df, "deduplicated"
    )


def test_handles_empty_input(spark):
    assert run_line_dedup(make_documents_df(spark, [])).collect() == []
