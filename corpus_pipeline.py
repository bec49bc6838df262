"""Corpus pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every
stage but the last returns the retained rows with the input columns, regardless of their names, and
all stages accept an empty table. See the operators in ``lexishard.llm`` for how null ids, ties and
very long texts are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexishard.cluster import new_temp_path
from lexishard.llm import sentence_pieces, tables
from lexishard.llm.decontamination import drop_contaminated
from lexishard.llm.frames import unique_column_name
from lexishard.llm.jaccard import drop_near_duplicates
from lexishard.llm.line_dedup import remove_repeated_lines
from lexishard.llm.quality import drop_low_quality


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or differ too much from the trusted documents."""
    return drop_low_quality(docs, tables.load_trusted_ids(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans and recompute ``n_chars``.

    Documents that lose all their lines are dropped. Documents with no lines removed, including
    null and empty ones, are unchanged.
    """
    result_name = unique_column_name(docs, "deduplicated")
    result = F.col(result_name)
    changed = result["n_removed"] > 0
    n_chars = F.when(changed, F.length(result["text"])).otherwise(F.col("n_chars"))
    return (
        remove_repeated_lines(docs, output=result_name)
        .filter(~changed | (result["n_removed"] < result["n_lines"]))
        .withColumns({"text": result["text"], "n_chars": n_chars})
        .drop(result_name)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, tables.read(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece.

    Returns ``doc_id``, ``lang``, ``source``, ``token_ids``, ``n_tokens`` and ``lossless``, which
    is true if decoding the ids reproduces the text. Null text is treated as empty.
    """
    model = sentence_pieces.SentencePieceModel(
        tables.resolve_tokenizer_path(tables.SENTENCEPIECE_MODEL_FILE)
    )
    return sentence_pieces.round_trip(docs, model).select(
        "doc_id",
        "lang",
        "source",
        "pieces.token_ids",
        F.size("pieces.token_ids").cast("bigint").alias("n_tokens"),
        (F.col("pieces.decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    Results are written to numbered directories under ``output``, which defaults to a new directory
    in the cluster's shared scratch space. Each stage reads the previous stage's output, so losing
    an executor recomputes at most one stage.
    """
    output_dir = output or new_temp_path(spark, "corpus")
    docs = tables.read(spark, sf_dir, "documents")
    for stage_number, (stage_name, stage_fn) in enumerate(STAGES, 1):
        path = f"{output_dir}/{stage_number}-{stage_name}"
        stage_fn(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
