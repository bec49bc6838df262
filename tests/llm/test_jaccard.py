from __future__ import annotations

import random

import pytest

from lexishard.llm import jaccard, jobs
from lexishard.llm.components import connected_components
from lexishard.llm.jaccard import (
    choose_size_boundary,
    drop_near_duplicates,
    jaccard_components,
)
from tests.helpers import assert_same_rows, make_df
from tests.llm import by_hand
from tests.llm.corpora import (
    assert_columns_passed_through,
    make_documents_df,
    random_words,
    read_table_rows,
)


def apply_random_edits(words, seed, n_edits):
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[pos : pos + rng.randrange(2)] = [f"e{rng.randrange(3)}"] * rng.randrange(
            2
        )
    return words


def make_near_duplicates():
    """Build successively edited texts of varying length, so many pairs are near the similarity threshold."""
    texts = []
    for length in (1, 2, 4, 5, 6, 8, 9, 10, 12, 14, 17, 20, 24, 30, 36, 45, 60, 90):
        words = random_words(length, length)
        for step in range(12):
            texts.append(
                " ".join(words := apply_random_edits(words, f"{length} {step}", 1))
            )
    random.Random(0).shuffle(texts)
    return texts


def collect_components(documents_df, **options):
    return sorted(
        row[:3] for row in jaccard_components(documents_df, **options).collect()
    )


@pytest.mark.parametrize(
    ("width", "percent", "boundary"),
    [(5, 80, 1), (5, 80, 16), (5, 80, 1000), (1, 45, None)],
)
def test_components_match_brute_force_for_any_size_boundary(
    spark, width, percent, boundary
):
    texts = make_near_duplicates()
    options = {"shingle_words": width, "min_percent": percent, "boundary": boundary}
    expected = by_hand.jaccard_components(enumerate(texts), width, percent)
    assert collect_components(make_documents_df(spark, texts), **options) == expected


def test_emits_each_edge_between_distinct_texts_once(spark):
    texts = make_near_duplicates()
    nodes_df, edges_df = jaccard.jaccard_links(
        make_documents_df(spark, texts), boundary=16
    )
    shingle_sets = {
        node: by_hand.shingle_set(texts[doc_id]) for doc_id, node in nodes_df.collect()
    }
    expected = [
        (left_node, right_node, len(left_set & right_set) / len(left_set | right_set))
        for left_node, left_set in shingle_sets.items()
        for right_node, right_set in shingle_sets.items()
        if right_node < left_node
        and left_set
        and 5 * len(left_set & right_set) >= 4 * len(left_set | right_set)
    ]
    assert len(shingle_sets) == len(set(texts))
    assert_same_rows(edges_df, expected)


def test_job_matches_brute_force(spark, medium):
    actual = sorted(
        row[:3] for row in jobs.find_near_duplicates(spark, medium.folder).collect()
    )
    documents = read_table_rows(medium.folder, "documents", "doc_id", "text")
    assert actual == by_hand.jaccard_components(documents)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    base_words, pair_counts = random_words(0, 150), []
    texts = [
        " ".join(apply_random_edits(base_words, seed, 1 + seed % 3))
        for seed in range(600)
    ]
    original_verify = jaccard._SimilarityJoin._verified

    def verify_spy(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verify(join, pairs_df)

    monkeypatch.setattr(jaccard._SimilarityJoin, "_verified", verify_spy)
    assert collect_components(
        make_documents_df(spark, texts)
    ) == by_hand.jaccard_components(enumerate(texts))
    assert sum(pair_counts) < 5 * len(texts)


def test_near_duplicates_with_many_variants_skip_subset_enumeration(spark):
    base_words = random_words(0, 60)
    suffixes = [[*random_words(n // 2 + 1, 5), f"own{n}"] for n in range(3000)]
    documents_df = make_documents_df(
        spark, [" ".join(base_words + suffix) for suffix in suffixes]
    )
    _, sets_df = jaccard._build_members_and_sets(documents_df, 5, 80)
    assert jaccard._SimilarityJoin(sets_df, 80, None)._entries().count() < 15 * len(
        suffixes
    )


def test_small_sets_sharing_single_shingles_use_subset_enumeration(spark):
    texts = [" ".join(random_words(seed, 20, choices=300)) for seed in range(1000)]
    _, sets_df = jaccard._build_members_and_sets(make_documents_df(spark, texts), 1, 80)
    assert jaccard._SimilarityJoin(sets_df, 80, None)._boundary == 32


def test_size_boundary_is_where_subsets_cost_more_than_inverted_lists():
    assert (
        choose_size_boundary({2: (1, 50), 3: (9, 8), 4: (20, 90), 5: (400, 90)}) == 32
    )
    assert choose_size_boundary({4: (9, 1)}) == choose_size_boundary({}) == 1


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(500, 600)), (7, 7)]
    roots_df = connected_components(make_df(spark, edges, "node bigint, other bigint"))
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 500) for n in (*range(501, 600), 999)
    ]
    assert_same_rows(roots_df, expected)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(random_words(0, 200_000))
    rows = [
        (1, None, 0, 1, True),
        (2, None, 0, 2, True),
        (3, " \t", 0, 3, True),
        (4, "One two", 1, 4, True),
        (4, "One two", 1, 4, True),
        (5, "one\x0bTWO ", 1, 4, False),
        (None, "one two", 1, 4, False),
        (None, "\xc9", 1, None, True),
        (6, "\xe9", 1, 6, True),
        (6, "a b c d e f g h", 4, 6, True),
        (7, "a b c d e f g h i", 5, 6, False),
        (9, long_text, 199_996, 8, False),
        (8, long_text + " more", 199_997, 8, True),
    ]
    documents_df = make_documents_df(
        spark, [row[1] for row in rows], [row[0] for row in rows]
    )
    assert_same_rows(
        jaccard_components(documents_df).drop("key"), [(r[0], *r[2:]) for r in rows]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert_columns_passed_through(deduplicated_df, documents_df)
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), {row[:2] for row in rows if row[-1]}
    )


def test_handles_empty_input(spark):
    assert collect_components(make_documents_df(spark, [])) == []
