"""Assign samples to consecutive mini-batches in corpus order.

Batches can span lines, and the last batch may be partial. A sample's index is its line's ``offset``
plus its ``window_no``. Computing the offsets sorts only one count per line, never the text or the
samples. With ``per_file``, each file is a separately batched shard; otherwise batches can also
span files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexishard.functions.arrays import index_range
from lexishard.operators.corpus import LINE_KEY, deduplicate_lines, compute_line_lengths
from lexishard.operators.numbering import with_offsets
from lexishard.operators.windows import sample_count


def compute_line_offsets(
    raw_lines: DataFrame, window_size: int, per_file: bool = True
) -> DataFrame:
    """Return each line's key, ``samples`` count and ``offset`` (number of preceding samples)."""
    num_samples = sample_count(F.col("length"), window_size).alias("samples")
    counts = compute_line_lengths(raw_lines).select(*LINE_KEY, num_samples)
    partition_cols, order_cols = (
        (["file_id"], ["line_no"]) if per_file else ([], LINE_KEY)
    )
    return with_offsets(counts, order_cols, F.col("samples"), partition_cols)


def lines_with_offsets(
    raw_lines: DataFrame, window_size: int, per_file: bool = True
) -> DataFrame:
    """Return deduplicated lines with their ``text`` and ``offset``."""
    offsets = compute_line_offsets(raw_lines, window_size, per_file).drop("samples")
    return deduplicate_lines(raw_lines.select(*LINE_KEY, "text")).join(
        offsets, LINE_KEY
    )


def assign_batches(samples: DataFrame, batch_size: int) -> DataFrame:
    """Replace each sample's ``offset`` with its ``batch_no`` and its ``slot`` in that batch."""
    sample_idx = F.col("offset") + F.col("window_no")
    batch_no = F.call_function("div", sample_idx, F.lit(batch_size))
    slot = (sample_idx % batch_size).cast("int")
    return samples.withColumns({"batch_no": batch_no, "slot": slot}).drop("offset")


def compute_batch_slots(
    raw_lines: DataFrame, window_size: int, batch_size: int, per_file: bool = True
) -> DataFrame:
    """Return only the key, ``batch_no`` and ``slot`` of each sample. No vocabulary is required."""
    lines = compute_line_offsets(raw_lines, window_size, per_file)
    samples = lines.withColumn(
        "window_no", F.explode(index_range(F.col("samples")))
    ).drop("samples")
    return assign_batches(samples, batch_size)
