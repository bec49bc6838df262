"""Test that streaming jobs match batch results regardless of arrival order or restarts."""

from __future__ import annotations

import shutil
from collections import Counter
from datetime import timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lexishard.plans import step_logs, streams, vocabulary
from lexishard.sources.models import load_model
from lexishard.sources.stores import StepStore
from lexishard.sources.versions import VersionedOutput
from lexishard.streaming.job import STATE_DEFAULTS
from tests.by_hand import ReferenceModel, group_by_key, mean, replay_sampling, words
from tests.helpers import as_tuples, assert_same_rows


def run_incremental_loads(spark, job, source_dir, table_name, work_dir):
    """Run the job after each of three incremental loads; the last duplicates all earlier rows.

    After the second run, the batch's checkpoint commit file is deleted to simulate a crash
    just after the sink write. The third run must then replay that micro-batch.
    """
    data_dir = work_dir / "data"
    output_dir = work_dir / "output"
    shutil.copytree(
        source_dir, data_dir, ignore=shutil.ignore_patterns(f"{table_name}.parquet")
    )
    (data_dir / f"{table_name}.parquet").mkdir()
    rows = pq.read_table(f"{source_dir}/{table_name}.parquet")
    batches = [rows.take(list(range(start, len(rows), 3))) for start in (0, 1)]
    results = []
    for batch_id, batch in enumerate([*batches, pa.concat_tables([rows, rows])]):
        pq.write_table(
            batch, data_dir / f"{table_name}.parquet" / f"{batch_id}.parquet"
        )
        results.append(as_tuples(job(spark, str(data_dir), str(output_dir))))
        if batch_id == 1:
            for filename in ("1", ".1.crc"):
                Path(output_dir, "progress", "commits", filename).unlink()
    return results


def expected_daily_metrics(tables):
    samples_by_day = group_by_key(
        tables.scored_corpus("base"),
        lambda sample: sample.read_at
        and sample.read_at.astimezone(timezone.utc).date(),
    )
    return [
        (
            day,
            len(samples),
            sum(sample.unknown for sample in samples),
            mean(sample.right for sample in samples),
            mean(sample.loss for sample in samples),
        )
        for day, samples in samples_by_day.items()
    ]


def test_stream_vocabulary(spark, tables):
    streamed_df = streams.stream_vocabulary(spark, tables.folder)
    assert_same_rows(streamed_df, vocabulary.extend_vocabulary(spark, tables.folder))
    assert all(spark.conf.get(key, None) is None for key in STATE_DEFAULTS)


def test_stream_vocabulary_preserves_ids_across_restarts(spark, odd, tmp_path):
    job = streams.stream_vocabulary
    *earlier, final = run_incremental_loads(
        spark, job, odd.folder, "corpus_lines", tmp_path
    )
    word_counts = Counter(word for line in odd.corpus for word in words(line.text))
    assert {word: (is_new, freq) for word, _, is_new, freq in final} == {
        word: (word not in odd.id_of, word_counts[word])
        for word in {*word_counts, *odd.id_of}
    }
    assert sorted(row[1] for row in final) == list(range(len(final)))
    first_ids, second_ids, final_ids = (
        {row[:2] for row in rows} for rows in (*earlier, final)
    )
    assert set(odd.id_of.items()) < first_ids < second_ids < final_ids


def test_stream_training_samples_across_restarts(
    spark, odd, tmp_path, either_vocabulary
):
    job = streams.stream_training_samples
    *_, final = run_incremental_loads(spark, job, odd.folder, "corpus_lines", tmp_path)
    assert_same_rows(
        final, [(*s.key, *s.context, s.target) for s in odd.samples(odd.corpus, 1)]
    )


def test_stream_generate_text(spark, tables):
    rows = streams.stream_generate_text(spark, tables.folder).collect()
    expected = replay_sampling(
        tables, "base", {row.prompt_id: row.draws for row in rows}
    )
    assert_same_rows(
        rows, [(*row[:2], row[2] and row[2][0], *row[3:]) for row in expected]
    )


def test_stream_generate_text_across_restarts(spark, odd, tmp_path, either_vocabulary):
    job = streams.stream_generate_text
    *_, final = run_incremental_loads(spark, job, odd.folder, "prompts", tmp_path)
    assert_same_rows(final, job(spark, odd.folder))


def test_stream_epoch_metrics_across_restarts(spark, odd, tmp_path):
    job = streams.stream_epoch_metrics
    _, second, final = run_incremental_loads(
        spark, job, odd.folder, "train_steps", tmp_path
    )
    columns = ["run_id", "epoch", "loss", "accuracy_pct", "batches", "predictions"]
    assert_same_rows(final, step_logs.epoch_metrics(spark, odd.folder).select(columns))
    # This epoch's only step is superseded by a retry with a different epoch number.
    assert (1, 3) in {row[:2] for row in second} - {row[:2] for row in final}


def test_backlog_in_many_micro_batches_matches_batch_result(spark, given, tmp_path):
    steps = pq.read_table(f"{given.folder}/train_steps.parquet")
    data_dir = tmp_path / "data"
    (data_dir / "train_steps.parquet").mkdir(parents=True)
    for batch_id in range(18):
        batch = steps.take(list(range(batch_id, len(steps), 18)))
        pq.write_table(batch, data_dir / "train_steps.parquet" / f"{batch_id}.parquet")
    metrics_df = streams.stream_epoch_metrics(
        spark, str(data_dir), f"{tmp_path}/out", bytes_per_trigger=1
    )
    assert_same_rows(
        metrics_df,
        step_logs.epoch_metrics(spark, given.folder).select(metrics_df.columns),
    )
    assert StepStore(spark, f"{tmp_path}/out/steps").version == 17


def test_stream_daily_evaluation(spark, tables):
    assert_same_rows(
        streams.stream_daily_evaluation(spark, tables.folder),
        expected_daily_metrics(tables),
    )


def test_stream_daily_evaluation_across_restarts(
    spark, odd, tmp_path, either_vocabulary
):
    job = streams.stream_daily_evaluation
    *_, final = run_incremental_loads(spark, job, odd.folder, "corpus_lines", tmp_path)
    assert_same_rows(final, expected_daily_metrics(odd))


def test_stream_train_model_improves_on_unseen_text(spark, medium, tmp_path):
    (summary,) = streams.stream_train_model(
        spark, medium.folder, str(tmp_path)
    ).collect()
    test_samples = medium.samples(medium.file_lines, 1)
    trained_model = load_model(
        spark, VersionedOutput(spark, f"{tmp_path}/models").current()
    )
    models = medium.model("base"), ReferenceModel(trained_model.network.tensors)
    losses = [
        mean(sample.loss for sample in model.score(test_samples)) for model in models
    ]
    assert summary == pytest.approx(
        (len(medium.samples(medium.corpus, 1)), len(test_samples), *losses)
    )
    assert summary.final_loss < summary.saved_loss


def test_stream_train_model_trains_on_each_sample_once(
    spark, odd, tmp_path, either_vocabulary
):
    job = streams.stream_train_model
    *_, (summary,) = run_incremental_loads(
        spark, job, odd.folder, "corpus_lines", tmp_path
    )
    assert summary[0] == len(odd.samples(odd.corpus, 1))
    assert list(VersionedOutput(spark, f"{tmp_path}/output/models").published()) == [
        0,
        1,
        2,
    ]


def test_stream_train_model_with_empty_input(spark, empty):
    assert_same_rows(
        streams.stream_train_model(spark, empty.folder), [(0, 0, None, None)]
    )
