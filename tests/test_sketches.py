from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexishard.operators import sketches
from lexishard.plans import profiling
from tests.by_hand import group_by_key, words
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def many_words(spark):
    """Return a corpus with a few hundred heavy hitters and cardinality far above sketch capacity."""
    frequent_id = F.floor(F.pow(3000, F.col("id") % 9973 / 9973))
    text = F.format_string("\xe9%d rare%d", frequent_id, "id")
    return spark.range(0, 200_000, 1, 5).select(
        F.lit("one").alias("folder"), text.alias("text")
    )


def assert_frequent_words(rows, counts):
    total = counts.total()
    assert len({row.word for row in rows}) == len(rows)
    assert {row.word for row in rows} >= {
        word for word, n in counts.items() if n > total / 3000
    }
    for row in rows:
        assert row.tokens == total
        assert counts[row.word] >= total / 6000 >= abs(row.est_freq - counts[row.word])


def test_approx_frequent_words(spark, tables):
    counts = Counter(word for line in tables.corpus for word in words(line.text))
    assert_frequent_words(
        profiling.approx_frequent_words(spark, tables.folder).collect(), counts
    )


def test_frequent_words_above_sketch_capacity(many_words):
    counts = Counter(" ".join(many_words.toArrow()["text"].to_pylist()).split())
    assert_frequent_words(
        sketches.approx_frequent_words(many_words, 3000).collect(), counts
    )


def test_approx_vocabulary_size(spark, tables):
    groups = group_by_key(tables.corpus, lambda line: ("folder", line.folder))
    groups["all", None] = tables.corpus
    rows = profiling.approx_vocabulary_size(spark, tables.folder).collect()
    assert Counter(row[:2] for row in rows) == Counter(groups.keys())
    for row in rows:
        exact_count = len(
            {word for line in groups[row[:2]] for word in words(line.text)}
        )
        assert row.distinct_words == pytest.approx(exact_count, rel=0.05)


def test_vocabulary_size_above_sketch_capacity_ignores_duplicates_and_partitioning(
    many_words,
):
    baseline = sketches.approx_vocabulary_size(many_words, "folder").collect()
    duplicated_df = many_words.union(many_words).repartition(3)
    assert_same_rows(sketches.approx_vocabulary_size(duplicated_df, "folder"), baseline)
    assert baseline[0].distinct_words == pytest.approx(202_300, rel=0.03)


def test_approx_line_length_quantiles(spark, tables):
    nonblank_lines = [line for line in tables.corpus if words(line.text)]
    by_folder = group_by_key(nonblank_lines, lambda line: line.folder)
    rows = profiling.approx_line_length_quantiles(spark, tables.folder).collect()
    assert {row.folder: row.num_lines for row in rows} == {
        f: len(lines) for f, lines in by_folder.items()
    }
    for row in rows:
        lengths = np.array([len(words(line.text)) for line in by_folder[row.folder]])
        for quantile, value in zip((0.1, 0.5, 0.9, 0.99), row[2:]):
            assert value in lengths
            assert (
                np.mean(lengths < value) - 0.005
                <= quantile
                <= np.mean(lengths <= value) + 0.005
            )
