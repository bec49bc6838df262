"""Tests for file, table and model I/O. All file contents, including corrupt ones, are synthetic."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lexishard.model.network import InvalidModelError
from lexishard.operators.corpus import with_split
from lexishard.plans import inputs, metrics_files, text, vocabulary
from lexishard.sources.keyed_table import KeyedTable
from lexishard.sources.models import load_model, network_from_tables, save_model
from lexishard.sources.stores import StepStore
from lexishard.sources.tables import read_table
from lexishard.sources.versions import VersionedOutput
from tests.helpers import as_tuples, assert_same_rows, assert_same_tensors, make_df
from tests.odd_tables import METRICS_HEADER


def list_current_files(spark, output_dir, pattern):
    return sorted(
        Path(VersionedOutput(spark, str(output_dir)).current()).rglob(pattern)
    )


def test_read_lines(spark, tables):
    expected = [(line.file_id, line.line_no, line.text) for line in tables.file_lines]
    assert_same_rows(text.read_lines(spark, tables.folder), expected)


def test_generated_text_is_written_in_order_and_replaced_on_rerun(
    spark, given, tmp_path
):
    def write_and_verify(single_file):
        lines_df = vocabulary.write_generated_text(
            spark, given.folder, str(tmp_path), single_file
        )
        files = list_current_files(spark, tmp_path, "part-*")
        content = b"".join(file.read_bytes() for file in files).decode()
        assert content == "".join(f"{line}\n" for _, line in sorted(lines_df.collect()))
        return len(files), content

    (multi_count, multi_text), (single_count, single_text) = write_and_verify(
        False
    ), write_and_verify(True)
    assert multi_count > single_count == 1
    assert multi_text == single_text


def test_metrics_partitioned_by_run_have_ten_columns(spark, odd, tmp_path):
    expected = as_tuples(metrics_files.write_metrics(spark, odd.folder, str(tmp_path)))
    per_run_df = metrics_files.write_metrics(
        spark, odd.folder, str(tmp_path), folder_per_run=True
    )
    assert_same_rows(per_run_df, expected)
    files = list_current_files(spark, tmp_path, "*.csv")
    assert len(files) == len({row[0] for row in expected})
    for file in files:
        with file.open(encoding="utf-8", newline="") as stream:
            header, *rows = csv.reader(stream)
        epochs = [int(row[0]) for row in rows]
        assert (",".join(header), epochs) == (METRICS_HEADER, sorted(epochs))
        assert {len(row) for row in rows} == {10}


def test_malformed_metrics_lines_are_quarantined(spark, odd, tmp_path):
    parsed_df = metrics_files.read_metrics(spark, odd.folder, str(tmp_path))
    bad_rows = spark.read.parquet(
        f"{VersionedOutput(spark, str(tmp_path)).current()}/status=bad"
    ).collect()
    content_by_run = {file.run_id: file.content for file in odd.rows("metrics_files")}
    assert len(bad_rows) == parsed_df.filter("status = 'bad'").count() > 0
    assert all(
        content_by_run[row.run_id].split("\n")[row.line_no] == row.raw_text
        for row in bad_rows
    )


def test_only_committed_versions_are_visible(spark, tmp_path):
    versions = VersionedOutput(spark, f"{tmp_path}/with, comma \xe9")
    with pytest.raises(FileNotFoundError):
        versions.current()
    with versions.publish() as first_path:
        assert versions.published() == {}
    with pytest.raises(OSError, match="stopped"), versions.publish():
        raise OSError("stopped")
    assert versions.current() == first_path
    with versions.publish(10) as second_path:
        pass
    assert versions.published() == {0: first_path, 10: second_path}
    with pytest.raises(FileExistsError), versions.publish(10):
        pass
    with versions.publish(12_000) as last_path:
        pass
    assert [versions.latest(), versions.latest(11_999)] == [
        (12_000, last_path),
        (10, second_path),
    ]
    assert [versions.find(10), versions.find(11)] == [second_path, None]


def test_keyed_table_upserts_compacts_and_skips_replays(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], 2, 1)
    expected = {}
    history = []
    assert table.read().isEmpty()
    for version, key in enumerate(["a", None, "b", None, "a", None]):
        table.upsert(make_df(spark, [(key, version)], schema), version)
        table.upsert(make_df(spark, [(key, -1)], schema), version)
        expected[key] = version
        history.append(list(expected.items()))
        assert_same_rows(table.read(), history[-1])
    assert sorted(int(path.parent.name[:10]) for path in tmp_path.glob("*/whole")) == [
        2,
        4,
    ]
    assert_same_rows(table.read(as_of=3), history[3])


def test_merge_does_not_read_or_rewrite_unaffected_buckets(spark, given, tmp_path):
    steps_df = read_table(spark, given.folder, "train_steps")
    store = StepStore(spark, str(tmp_path))
    store.merge(steps_df)
    retried_df = steps_df.filter(F.col("run_id") == steps_df.first().run_id).withColumn(
        "attempt", F.lit(9)
    )
    (affected_bucket,) = store.buckets_of(retried_df)
    other_files = set(tmp_path.rglob("*.parquet")) - set(
        tmp_path.rglob(f"bucket={affected_bucket}/*")
    )
    for file in other_files:
        file.write_text("unreadable")
    store.merge(retried_df)
    assert other_files
    assert {
        file.parent.name for file in list_current_files(spark, tmp_path, "*.parquet")
    } == {f"bucket={affected_bucket}"}
    stored_df = store.read(buckets=[affected_bucket]).join(
        retried_df, "run_id", "left_semi"
    )
    assert {row.attempt for row in stored_df.collect()} == {9}


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value bigint", ["id"])
    df = spark.range(20).withColumn("value", F.lit(1))
    table.upsert(df)
    failing_expr = F.when(F.col("id") < 19, 2).otherwise(
        F.raise_error(F.lit("stopped"))
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(df.withColumn("value", failing_expr))
    assert_same_rows(table.read(), df)
    table.upsert(df.withColumn("value", F.lit(2)))
    assert_same_rows(table.read(), [(n, 2) for n in range(20)])


def test_step_merge_is_order_independent(spark, odd, tmp_path):
    steps_df = read_table(spark, odd.folder, "train_steps")
    stores = []
    for attempts in ([0, 1, 2], [2, 0, 1]):
        stores.append(StepStore(spark, f"{tmp_path}/{len(stores)}"))
        for attempt in attempts:
            stores[-1].merge(steps_df.filter(F.col("attempt") == attempt))
    assert stores[0].read().columns == steps_df.columns
    assert_same_rows(*(store.read() for store in stores))


def test_model_save_load_round_trip(spark, given, tmp_path):
    model = inputs.load_saved_model(spark, given.folder, "wide")
    save_model(model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert_same_tensors(loaded.network, model.network)
    assert_same_rows(
        loaded.vocabulary.table, read_table(spark, given.folder, "saved_vocab")
    )


@pytest.mark.parametrize(
    "change", [{"hidden_size": 64}, {"vocab_size": 100}, {"window_size": 2}]
)
def test_rejects_model_with_mismatched_settings(spark, given, tmp_path, change):
    save_model(inputs.load_saved_model(spark, given.folder, "base"), str(tmp_path))
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps(json.loads(settings_path.read_text()) | change))
    (tmp_path / ".settings.json.crc").unlink()
    with pytest.raises(InvalidModelError):
        load_model(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("column", "damage"),
    [
        ("row_no", "0"),
        ("tensor", "'other'"),
        ("weights", "slice(weights, 1, 5)"),
        ("weights", "null"),
    ],
)
def test_rejects_model_with_one_corrupt_weight_row(spark, given, column, damage):
    is_target = F.expr("tensor = 'dense2' AND row_no = 7")
    weights_df = read_table(spark, given.folder, "saved_weights")
    weights_df = weights_df.withColumn(
        column, F.when(is_target, F.expr(damage)).otherwise(F.col(column))
    )
    with pytest.raises(InvalidModelError, match="dense2"):
        network_from_tables(
            read_table(spark, given.folder, "saved_models"), weights_df, "base"
        )


def test_loading_missing_model_raises(spark, given, tmp_path):
    with pytest.raises(InvalidModelError, match="no model"):
        inputs.load_saved_model(spark, given.folder, "unheard of")
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
