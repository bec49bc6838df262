"""Quality filtering by perplexity under a language model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexishard.llm import kneser_ney
from lexishard.llm.frames import document_key, unique_column_name, stage
from lexishard.operators.joins import fits_broadcast, lookup_join

CUTOFF_QUANTILE = 0.9
CUTOFF_MARGIN = 4.0
HELD_OUT_PERCENT = 10
MIN_HELD_OUT = 10
BINS_PER_NAT = 1000

_ID_BYTES = 32


def classify_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = CUTOFF_QUANTILE,
    margin: float = CUTOFF_MARGIN,
    order: int = kneser_ney.ORDER,
) -> DataFrame:
    """Score each document by perplexity and flag whether to keep it.

    Returns ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``bucket``, ``cutoff``, ``keep`` and
    ``key``, which is the row's ``document_key("text", "lang")``.

    A Kneser-Ney model is trained on the documents whose ``doc_id`` is in ``trusted_ids``, except
    for 10% held out by text hash. Each language's held-out set is topped up to ten texts, or to
    half of its trusted texts if that is fewer. Its ``cutoff`` is ``margin`` times the ``quantile``
    of its held-out perplexities, so the filter drops documents that are unlike trusted text rather
    than a fixed fraction, and untrusted documents cannot affect the cutoff. A language with no
    held-out documents falls back to those of all languages, and so drops whatever is unlike them.
    If no language has any, the cutoff is infinite.

    ``keep`` is true if the perplexity does not exceed the cutoff. ``bucket`` is the document's
    tercile within its language (head, middle or tail), for data mixing. Quantiles are computed
    from a histogram of all rows, with bins 0.1% wide.

    A null or blank text has no perplexity or bucket, and is not kept. Null and empty ``lang`` are
    treated as one language. A null ``doc_id`` is never trusted. Ties get the same bucket and
    outcome, and duplicate rows are preserved. Texts are scored whole; without trusted text, every
    text that has words is kept. An empty input produces no rows, and other columns are ignored.
    """
    if not 0 < quantile <= 1 or margin <= 0:
        raise ValueError("quantile must be in (0, 1] and margin must be positive")
    ids = stage(trusted_ids.select("doc_id").distinct())
    if fits_broadcast(ids, F.lit(_ID_BYTES)):
        ids = F.broadcast(ids)
    df = documents.select(
        "doc_id", "lang", "text", F.coalesce("lang", F.lit("")).alias("language")
    )
    df = _mark_held_out(df, ids)
    training = df.filter(~F.col("held_out")).join(ids, "doc_id", "left_semi")
    model = kneser_ney.train(training, order)

    df = df.withColumn("key", document_key("text", "lang"))
    scored = kneser_ney.score(df, model)
    scored = scored.withColumn("bin", F.ceil(F.log("perplexity") * BINS_PER_NAT))
    flagged = scored.join(ids.withColumn("trusted", F.lit(True)), "doc_id", "left")
    thresholds = stage(_compute_thresholds(flagged, quantile))

    cutoff = margin * F.exp(F.col("usual") / BINS_PER_NAT)
    bucket = (
        F.when(F.col("bin") <= F.col("head"), "head")
        .when(F.col("bin") <= F.col("middle"), "middle")
        .when(F.col("bin").isNotNull(), "tail")
    )
    row_bytes = F.octet_length("language") + 4 * _ID_BYTES
    return lookup_join(
        scored, thresholds, ["language"], row_bytes, F.col("key")
    ).select(
        "doc_id",
        "lang",
        "n_words",
        "perplexity",
        bucket.alias("bucket"),
        cutoff.alias("cutoff"),
        F.coalesce(F.col("perplexity") <= cutoff, F.lit(False)).alias("keep"),
        "key",
    )


def drop_low_quality(
    documents: DataFrame, trusted_ids: DataFrame, **options
) -> DataFrame:
    """Return the rows that :func:`classify_quality` keeps, with their columns unchanged."""
    key_col = unique_column_name(documents, "key")
    rejected = classify_quality(documents, trusted_ids, **options).filter(
        ~F.col("keep")
    )
    rejected = stage(rejected.select(F.col("key").alias(key_col)))
    return documents.join(
        rejected, document_key("text", "lang") == F.col(key_col), "left_anti"
    )


def _mark_held_out(df: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Add a ``held_out`` flag. Duplicates share it, so held-out text never leaks into training."""
    trusted = df.join(trusted_ids, "doc_id", "left_semi").filter(
        F.col("text").rlike(r"\S")
    )
    hashes = trusted.select("language", F.xxhash64("text").alias("hash")).distinct()
    window = Window.partitionBy("language")
    reserved_hashes = stage(
        hashes.withColumn(
            "rank", F.row_number().over(window.orderBy(_percent_bucket("hash"), "hash"))
        )
        .filter(F.col("rank") <= 2 * MIN_HELD_OUT)
        .withColumn("half", F.count("*").over(window) / 2)
        .filter(F.col("rank") <= F.col("half"))
        .select("hash")
        .distinct()
    )
    if fits_broadcast(reserved_hashes, F.lit(_ID_BYTES)):
        reserved_hashes = F.broadcast(reserved_hashes)
    is_held_out = (_percent_bucket(F.xxhash64("text")) < HELD_OUT_PERCENT) | F.col(
        "hash"
    ).isNotNull()
    joined = df.join(reserved_hashes, F.xxhash64("text") == F.col("hash"), "left")
    return joined.withColumn("held_out", is_held_out).drop("hash")


def _percent_bucket(text_hash: Column | str) -> Column:
    return F.pmod(text_hash, F.lit(100))


def _compute_thresholds(scored: DataFrame, quantile: float) -> DataFrame:
    """Compute each language's tercile boundaries and the baseline for its cutoff, as bins."""
    # An exact percentile stores one count per distinct value; binning bounds how many there are.
    baseline = F.percentile(
        F.when(F.col("trusted") & F.col("held_out"), F.col("bin")), quantile
    )
    global_baseline = scored.agg(F.coalesce(baseline, F.lit(float("inf")))).first()[0]
    return scored.groupBy("language").agg(
        F.percentile("bin", 1 / 3).alias("head"),
        F.percentile("bin", 2 / 3).alias("middle"),
        F.coalesce(baseline, F.lit(global_baseline)).alias("usual"),
    )
