"""Writes a corpus as token sequences for training, and reads it back.

A dataset is a directory containing :mod:`lexishard.llm.sequence_files` files under ``data`` and a
Parquet ``manifest`` that lists them. Each task attempt writes to unique file names, and only files
from successful attempts are added to the manifest, so executor loss and speculative execution
cannot corrupt or duplicate data. Files are never renamed or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexishard.cluster import arrow_schema, get_shuffle_partitions, estimate_task_count
from lexishard.llm import flat
from lexishard.llm.frames import stage
from lexishard.llm.sequence_files import SequenceFile, SequenceWriter
from lexishard.llm.word_cache import CachingTokenizer
from lexishard.operators.numbering import with_offsets
from lexishard.sources import filesystem

SEQUENCE_LENGTH = 2048
TOKENS_PER_FILE = 1 << 27
ENCODE_BLOCK_BYTES = 2 << 20

_FILES_SCHEMA = "part int, file_no int, file string, n_tokens bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_bytes binary"


def write_token_dataset(
    documents: DataFrame,
    dataset_dir: str,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each full text, append ``eos_id``, and write the tokens in ``doc_id`` order.

    Text is shuffled once, range-partitioned by ``doc_id``, and each task encodes its partition
    directly into files of about ``tokens_per_file`` tokens. Ids are stored as uint16 if the
    vocabulary fits. For each ``file``, the manifest records ``n_tokens``, ``n_sequences`` and
    ``first_token``, the number of tokens in preceding files. Raises ``FileExistsError`` if
    ``dataset_dir`` already contains a dataset.

    Null or empty text is encoded as just ``eos_id``, and malformed UTF-8 is replaced with U+FFFD.
    A null ``doc_id`` sorts last, ties are broken by a hash of the text, and duplicate rows are
    preserved. Empty input produces an empty manifest. Other columns are ignored.
    """
    if sequence_length < 1 or eos_id < 0:
        raise ValueError(
            "sequence_length must be positive and end_id must not be negative"
        )
    spark = documents.sparkSession
    dataset_dir = filesystem.qualify_path(spark, dataset_dir)
    if filesystem.exists(spark, f"{dataset_dir}/manifest"):
        raise FileExistsError(f"{dataset_dir} already holds a dataset")
    hf_tokenizer = Tokenizer.from_file(tokenizer_path)
    id_dtype = (
        "uint16"
        if max(eos_id, *hf_tokenizer.get_vocab().values()) < 1 << 16
        else "uint32"
    )
    tokenizer_broadcast = spark.sparkContext.broadcast(hf_tokenizer.to_str())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tokenizer = None
        for block in flat.iter_row_blocks(batches, "text", ENCODE_BLOCK_BYTES):
            tokenizer = tokenizer or CachingTokenizer(tokenizer_broadcast.value)
            ids, offsets = tokenizer.encode(block["text"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_id)
            yield block["doc_id"], ids_with_eos, offsets + np.arange(len(offsets))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        blocks = encode_batches(batches)
        for file_no, first_block in enumerate(blocks):
            file_name = (
                f"data/{partition_id:06d}-{file_no:04d}-{uuid.uuid4().hex}.arrow"
            )
            writer = SequenceWriter(
                f"{dataset_dir}/{file_name}", sequence_length, id_dtype
            )
            for block in chain([first_block], blocks):
                writer.add(*block)
                if writer.n_tokens >= tokens_per_file:
                    break
            writer.close()
            manifest_entry = [[partition_id], [file_no], [file_name], [writer.n_tokens]]
            yield pa.record_batch(manifest_entry, schema=file_schema)

    file_schema = arrow_schema(_FILES_SCHEMA)
    input_df = documents.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64("text").alias("tie"),
        F.make_valid_utf8("text").alias("text"),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "tie"]
    sorted_df = input_df.repartitionByRange(
        estimate_task_count(input_df), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    files_df = stage(sorted_df.mapInArrow(write_partition, _FILES_SCHEMA))
    with_offsets(files_df, ["part", "file_no"], F.col("n_tokens")).select(
        "file",
        F.col("offset").alias("first_token"),
        "n_tokens",
        F.ceil(F.col("n_tokens") / sequence_length).alias("n_sequences"),
    ).write.parquet(f"{dataset_dir}/manifest")


def read_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read a dataset's manifest. File paths are relative to ``dataset_dir``."""
    return spark.read.parquet(f"{dataset_dir}/manifest")


def read_token_documents(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read a dataset's documents as ``doc_id``, ``start``, ``n_tokens`` and ``token_bytes``.

    ``start`` is the number of tokens in all preceding documents, excluding padding. ``token_bytes``
    holds the ids as little-endian unsigned 32-bit integers, suitable for ``numpy.frombuffer``.
    """
    dataset_dir, schema = filesystem.qualify_path(spark, dataset_dir), arrow_schema(
        _DOCUMENTS_SCHEMA
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["first_token"]
            for doc_ids, ids, offsets in SequenceFile(
                f"{dataset_dir}/{entry['file']}"
            ).documents():
                token_bytes = flat.pack(
                    ids.astype("<u4").view(np.uint8), 4 * offsets
                ).cast(pa.binary())
                columns = [doc_ids, start + offsets[:-1], np.diff(offsets), token_bytes]
                yield pa.record_batch(columns, schema=schema)
                start += len(ids)

    manifest = read_manifest(spark, dataset_dir)
    n_partitions = max(min(manifest.count(), get_shuffle_partitions(spark)), 1)
    return manifest.repartitionByRange(n_partitions, "first_token").mapInArrow(
        read_partition, _DOCUMENTS_SCHEMA
    )
