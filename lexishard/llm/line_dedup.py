"""Corpus-wide deduplication of multi-line windows, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexishard.llm.frames import join_lookup, document_key, unique_column_name, stage

WINDOW_LINES = 3

_TRIM_CHARACTERS = " \t\r"


def remove_repeated_lines(
    documents: DataFrame, window_lines: int = WINDOW_LINES, output: str = "deduplicated"
) -> DataFrame:
    """Add ``output``, a struct of the deduplicated ``text``, ``n_lines`` and ``n_removed``.

    Text is split on line feeds, and lines are compared after trimming spaces, tabs and carriage
    returns. Every ``window_lines`` consecutive lines of a document form a window, unless all are
    blank. Among duplicate windows, the first by ``doc_id`` and position is kept, and every line
    covered by a later one is removed, even within the same document. Duplicates are detected on
    the original input, before any lines are removed.

    Only 128-bit hashes and positions are shuffled to find duplicates. Window counts use map-side
    partial aggregation, and the join back to the windows supports Spark's skew join optimisation.

    Null text stays null and, like empty text, has no lines. Text shorter than one window is
    unchanged. A null ``doc_id`` sorts last. Rows that share a ``doc_id`` are ordered by text hash;
    if the hashes also match, they are treated as one document and get the same result. Empty input
    gives empty output. Other columns pass through; an existing ``output`` column is replaced.
    """
    if window_lines < 1:
        raise ValueError("window_lines must be positive")
    windows = stage(_hash_line_windows(documents, window_lines))
    position = F.struct("unnumbered", "key", "start")
    duplicate_hashes = stage(
        windows.groupBy("high", "low")
        .agg(F.min(position).alias("first"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    duplicate_starts = (
        windows.join(duplicate_hashes, ["high", "low"])
        .filter(position != F.col("first"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("start")).alias("value"))
    )

    starts_col, lines_col, retained_col = (
        unique_column_name(documents, name) for name in ("starts", "lines", "kept")
    )
    result = F.struct(
        F.when(F.col("text").isNotNull(), F.array_join(retained_col, "\n")).alias(
            "text"
        ),
        F.size(lines_col).cast("bigint").alias("n_lines"),
        (F.size(lines_col) - F.size(retained_col)).cast("bigint").alias("n_removed"),
    )
    return (
        join_lookup(documents, document_key("text"), duplicate_starts, starts_col)
        .withColumn(lines_col, _split_text_lines())
        .withColumn(
            retained_col,
            _lines_outside_windows(F.col(lines_col), F.col(starts_col), window_lines),
        )
        .withColumn(output, result)
        .drop(starts_col, lines_col, retained_col)
    )


def _split_text_lines() -> Column:
    return F.when(F.col("text") != "", F.split("text", "\n")).otherwise(F.array())


def _hash_line_windows(documents: DataFrame, window_lines: int) -> DataFrame:
    """Return one row per window: document key, zero-based start line, and two 64-bit hashes."""
    trimmed = documents.select(
        F.col("doc_id").isNull().alias("unnumbered"),
        document_key("text").alias("key"),
        F.transform(
            _split_text_lines(), lambda line: F.btrim(line, F.lit(_TRIM_CHARACTERS))
        ).alias("lines"),
    )
    n_windows = F.greatest(F.size("lines") - window_lines + 1, F.lit(0))
    field_names = [f"line_{offset}" for offset in range(window_lines)]
    shifted_lines = [
        F.slice("lines", offset + 1, n_windows).alias(name)
        for offset, name in enumerate(field_names)
    ]
    content = F.concat_ws("\n", *(F.col("window")[name] for name in field_names))
    return (
        trimmed.select(
            "unnumbered",
            "key",
            F.posexplode(F.arrays_zip(*shifted_lines)).alias("start", "window"),
        )
        .withColumn("content", content)
        .filter(F.octet_length("content") >= window_lines)
        .select(
            "unnumbered",
            "key",
            "start",
            F.xxhash64("content").alias("high"),
            F.xxhash64(F.lit(1), "content").alias("low"),
        )
    )


def _lines_outside_windows(lines: Column, starts: Column, window_lines: int) -> Column:
    """Return the lines not covered by any window. ``starts`` must be sorted; windows may overlap."""
    gap_starts = F.array_prepend(
        F.transform(starts, lambda start: start + window_lines), 0
    )
    gap_ends = F.array_append(starts, F.size(lines))
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.slice(lines, start + 1, F.greatest(end - start, F.lit(0))),
    )
    return F.when(starts.isNull(), lines).otherwise(F.flatten(gaps))
