"""End-to-end tests for the training jobs: row counts, persisted outputs and model quality."""

from __future__ import annotations

import json
import math
from pathlib import Path

import numpy as np
import pytest

from lexishard import cli
from lexishard.operators.corpus import with_split
from lexishard.plans import inputs
from lexishard.sources.models import load_model
from lexishard.sources.versions import VersionedOutput
from tests.by_hand import ReferenceModel, mean


def load_reference_model(spark, output_dir, subpath=""):
    model = load_model(
        spark, VersionedOutput(spark, str(output_dir)).current() + subpath
    )
    word_to_id = {row.word: row.token_id for row in model.vocabulary.table.collect()}
    return ReferenceModel(model.network.tensors), word_to_id


def held_out(samples, lines_df):
    validation_keys = {
        row[:2] for row in with_split(lines_df).filter("split = 'validation'").collect()
    }
    return [sample for sample in samples if sample.key[:2] in validation_keys]


def test_cli_trains_on_text_file_and_reuses_model(spark, tmp_path):
    def read_generated_text():
        text_dir = (
            Path(VersionedOutput(spark, f"{tmp_path}/out/texts").current()) / "text"
        )
        (part_file,) = text_dir.glob("part-*")
        return part_file.read_text()

    (tmp_path / "corpus.txt").write_text("Hello b c Hello b c\n" * 300)
    common_args = [
        "--prompts",
        f"{tmp_path}/prompt.txt",
        "--output",
        f"{tmp_path}/out",
        "--single-file",
    ]
    common_args += ["--length", "4", "--temperature", "0.01"]
    train_args = [
        "--profile",
        "test",
        "--epochs",
        "3",
        "--vocab-size",
        "5",
        "--keep-prob",
        "1",
    ]
    cli.main(
        [
            "train",
            "--corpus",
            f"{tmp_path}/corpus.txt",
            "--run-name",
            "a",
            *train_args,
            *common_args,
        ]
    )
    assert read_generated_text() == "b c Hello b\n"

    (tmp_path / "prompt.txt").write_text("Hello\nb\n")
    model_path = (
        VersionedOutput(spark, f"{tmp_path}/out/runs/a/epochs").current() + "/model"
    )
    cli.main(["generate", "--model", model_path, *common_args])
    assert read_generated_text() == "c Hello b c\n"

    cli.main(
        [
            "generate",
            "--model",
            model_path,
            *common_args,
            "--length",
            "99",
            "--temperature",
            "0.5",
        ]
    )
    assert read_generated_text() == " ".join(["c Hello b"] * 33) + "\n"
    tempered_args = ["--length", "99", "--temperature", "0.5", "--temper-probabilities"]
    cli.main(["generate", "--model", model_path, *common_args, *tempered_args])
    assert "b b" in read_generated_text() or "c c" in read_generated_text()


def test_cli_trains_attention_and_saves_validation_report(spark, tmp_path):
    (tmp_path / "corpus.txt").write_text("a b c a b c\n" * 100)
    path_args = [
        "--corpus",
        f"{tmp_path}/corpus.txt",
        "--prompts",
        "none",
        "--output",
        str(tmp_path),
    ]
    train_args = [
        "--profile",
        "test",
        "--epochs",
        "1",
        "--window-size",
        "2",
        "--run-name",
        "a",
    ]
    cli.main(
        [
            "train",
            *path_args,
            *train_args,
            "--learned-attention",
            "--temper-probabilities",
        ]
    )
    epoch_dir = VersionedOutput(spark, f"{tmp_path}/runs/a/epochs").current()
    assert {"query", "key", "value"} < set(
        load_model(spark, f"{epoch_dir}/model").network.tensors
    )
    record = json.loads(Path(epoch_dir, "record.json").read_text())
    assert record["settings"]["batch_size"] == 8
    assert all(
        0 < record[f"macro_{metric}"] <= 1 for metric in ("precision", "recall", "f1")
    )


def test_cli_rejects_empty_corpus(spark, tmp_path):
    path_args = [
        "--corpus",
        str(tmp_path),
        "--prompts",
        "missing",
        "--output",
        f"{tmp_path}/out",
    ]
    with pytest.raises(SystemExit, match="no lines"):
        cli.main(["train", *path_args])


def test_cli_runs_job_by_name(spark, odd, tmp_path):
    output_args = [
        "--output",
        f"{tmp_path}/stored",
        "--save-result",
        f"{tmp_path}/result",
    ]
    cli.main(["run", "read_metrics", odd.folder, *output_args])
    stored_df = spark.read.parquet(
        VersionedOutput(spark, f"{tmp_path}/stored").current()
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == stored_df.count() > 0
