"""Tests for behavior at cluster scale: data skew, query plans and shared storage."""

from __future__ import annotations

import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lexishard import cluster
from lexishard.operators import contexts, profiling
from lexishard.operators.encoding import Vocabulary
from lexishard.operators.evaluation import estimate_metrics
from lexishard.operators.joins import salted_join
from lexishard.operators.numbering import with_offsets
from lexishard.operators.scoring import colocate_contexts
from lexishard.plans import all_jobs, inputs
from lexishard.sources.tables import read_table
from tests.helpers import assert_same_rows, make_lines_df

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame in which half of the rows have key 0.

    Automatic broadcast joins and AQE coalescing are disabled so they cannot mask the skew.
    """
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1001 - 500)
    return spark.range(0, NUM_ROWS, 1, 8).withColumn("key", key)


def max_partition_fraction(df):
    stats = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash("*")))
        .collect()
    )
    assert sum(row[1] for row in stats) == NUM_ROWS
    return max(row[1] for row in stats) / NUM_ROWS


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("group", [[], ["key"]])
def test_offsets_match_window_function_without_partition_skew(skewed, group):
    df = skewed.withColumn("key", F.nullifzero("key"))
    weight = F.col("id") % 5
    running_total = F.sum(weight).over(Window.partitionBy(*group).orderBy("id"))
    offsets_df = with_offsets(df, ["id"], weight, group)
    assert_same_rows(offsets_df, df.withColumn("offset", running_total - weight))
    assert max_partition_fraction(offsets_df) < 0.2


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(-500, 600).selectExpr("id AS key", "2 * id AS twice")
    joined_df = salted_join(skewed, lookup_df, ["key"], F.col("id"))
    assert_same_rows(joined_df, skewed.join(lookup_df, "key"))
    assert max_partition_fraction(joined_df) < 0.35


def test_large_vocabulary_lookup_does_not_shuffle_hot_key(spark, skewed):
    vocab_df = spark.range(1, 400).select(
        F.col("id").alias("token_id"), F.hex("id").alias("word")
    )
    tokens_df = skewed.select("id", F.hex("key").alias("word"))
    result_df = Vocabulary(vocab_df, max_broadcast_bytes=0).with_ids(tokens_df)
    assert_same_rows(result_df, tokens_df.join(vocab_df, "word", "left"))
    assert max_partition_fraction(result_df) < 0.2


@pytest.mark.parametrize(
    ("job", "shuffles"),
    {
        "read_lines": 0,
        "decode": 0,
        "embed_windows": 0,
        "training_examples": 0,
        "sample_with_temperature": 0,
        "tokenize": 1,
        "encode": 1,
        "sliding_windows": 1,
        "self_attention": 1,
        "score_trace": 1,
        "gradient_stats": 1,
        "memory_usage_report": 1,
    }.items(),
)
def test_jobs_avoid_unnecessary_shuffles(spark, given, capsys, job, shuffles):
    plan = get_query_plan(all_jobs()[job](spark, given.folder), capsys)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == shuffles
    assert len(re.findall(r"\(\d+\) (?:ArrowEvalPython|MapInArrow)", plan)) <= 1


@pytest.mark.parametrize(
    ("job", "unused"),
    [
        ("epoch_metrics", "gradient"),
        ("last_score", "gradient"),
        ("corpus_stats", "folder"),
    ],
)
def test_jobs_prune_unused_columns(spark, given, capsys, job, unused):
    schemas = re.findall(
        "ReadSchema: .*", get_query_plan(all_jobs()[job](spark, given.folder), capsys)
    )
    assert schemas and not any(unused in schema for schema in schemas)


@pytest.mark.parametrize(
    "job",
    [
        "predict_next_token",
        "compare_models",
        "top_training_pairs",
        "prepare_training_set",
    ],
)
def test_jobs_scan_corpus_once(spark, given, monkeypatch, job):
    rows_read = spark.sparkContext.accumulator(0)
    read_corpus = inputs.corpus_lines

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_and_count(*args):
        lines_df = read_corpus(*args)
        return lines_df.mapInArrow(count_rows, lines_df.schema)

    monkeypatch.setattr(inputs, "corpus_lines", read_and_count)
    all_jobs()[job](spark, given.folder).collect()
    assert rows_read.value == len(given.corpus)


def test_estimate_metrics_encodes_only_sampled_lines(spark, given, monkeypatch):
    model = inputs.load_saved_model(spark, given.folder, "wide")
    row_counts = []
    encode = model.vocabulary.encode
    monkeypatch.setattr(
        model.vocabulary,
        "encode",
        lambda df: row_counts.append(df.count()) or encode(df),
    )
    raw_lines_df = read_table(spark, given.folder, "corpus_lines")
    assert estimate_metrics(raw_lines_df, model, size=30).first().scored == 30
    assert 0 < sum(row_counts) <= 30


def test_task_count_scales_with_input_between_parallelism_and_shuffle_partitions(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", "5000")
    huge_df = spark.range(10**15)
    assert (
        cluster.estimate_task_count(spark.range(10))
        == spark.sparkContext.defaultParallelism
    )
    assert 750 < cluster.estimate_task_count(spark.range(10**8)) < 1000
    assert cluster.estimate_task_count(huge_df.join(huge_df, "id")) == 5000


def test_colocate_contexts_spreads_hot_context_across_partitions(skewed):
    key_cols = {"file_id": F.lit(1), "line_no": F.col("id"), "window_no": F.lit(0)}
    colocated_df = colocate_contexts(
        skewed.withColumns({**key_cols, "context": F.array("key")})
    )
    assert max_partition_fraction(colocated_df) < 0.2
    assert (
        colocated_df.select("context", F.spark_partition_id()).distinct().count() < 1100
    )


def test_context_counts_are_exact_without_exploding_rows(spark, monkeypatch):
    rng = np.random.default_rng(0)
    choices = ["a", "b", "ab", "A", "\xe9", "a\x00b", "a\xa0b"]
    lines = [
        rng.choice(choices, length).tolist() for length in rng.integers(0, 30, 3000)
    ]
    expected = []
    for size in (1, 2, 8, 40):
        windows = [
            tuple(line[i : i + size]) for line in lines for i in range(len(line) - size)
        ]
        short_lines = sum(0 < len(line) <= size for line in lines)
        expected.append((size, len(windows), short_lines, len(set(windows))))
    corpus_df = make_lines_df(
        spark, [None, *(" \t".join(line) + "\n" for line in lines)]
    ).repartition(3)
    group_by = type(corpus_df).groupBy
    grouped_dfs = []
    monkeypatch.setattr(
        type(corpus_df),
        "groupBy",
        lambda df, *cols: grouped_dfs.append(df) or group_by(df, *cols),
    )
    monkeypatch.setattr(contexts, "BUCKET_BYTES", 50_000)
    monkeypatch.setattr(contexts, "BLOCK_WORDS", 5000)
    assert_same_rows(profiling.profile_window_sizes(corpus_df, [1, 2, 8, 40]), expected)
    assert max(df.count() for df in grouped_dfs) <= len(lines) + 1


def make_mock_session(master, settings):
    conf = SimpleNamespace(get=settings.get, set=settings.__setitem__)
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_temp_path_is_under_configured_checkpoint_dir():
    session = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert cluster.new_temp_path(session, "output").startswith("hdfs:///shared/output-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cluster.get_shared_dir(make_mock_session(master, {}))
