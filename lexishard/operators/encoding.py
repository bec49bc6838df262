"""Encode words as token ids and decode token ids back to words."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexishard.cluster import checkpoint
from lexishard.functions.text import TRIM_CHARACTERS, words
from lexishard.operators.corpus import LINE_KEY
from lexishard.operators.joins import fits_broadcast

# Sentinel for out-of-vocabulary words when they must be distinguished from token id 0.
UNKNOWN = -1

MAX_BROADCAST_BYTES = 16 << 20
ENTRY_OVERHEAD_BYTES = 16

# Large vocabularies broadcast only hot keys: fewer than 65,536 words of up to 256 bytes each.
HOT_ENTRIES = 1 << 16
HOT_WORD_BYTES = 256
HOT_SAMPLE_SHARE = 0.01

_TYPES = {"word": "string", "token_id": "bigint"}


class Vocabulary:
    """Lookup table that maps each unique ``word`` to its ``token_id`` and back.

    The table size is measured once. If it fits in ``max_broadcast_bytes``, lookups run map-side,
    with no explode or shuffle. For larger tables, hot keys are still looked up map-side and only
    rare keys are joined. Both strategies return the same results.
    """

    def __init__(self, table: DataFrame, max_broadcast_bytes: int | None = None):
        entries = table.select(F.col("token_id").cast("bigint"), "word")
        self.table = entries.filter(F.col("word") != "")
        self._limit = (
            MAX_BROADCAST_BYTES if max_broadcast_bytes is None else max_broadcast_bytes
        )

    @cached_property
    def is_small(self) -> bool:
        """Whether the entire vocabulary is small enough to broadcast."""
        entry_bytes = F.octet_length("word") + ENTRY_OVERHEAD_BYTES
        return fits_broadcast(self.table, entry_bytes, self._limit)

    @cached_property
    def _shared(self) -> Broadcast:
        return _broadcast_as_arrow(self.table)

    def encode(
        self,
        texts: DataFrame,
        key: Sequence[str] = tuple(LINE_KEY),
        unknown_id: int = 0,
    ) -> DataFrame:
        """Replace ``text`` with ``token_ids``, one per word. ``key`` must be unique per row."""
        if self.is_small:
            encode_udf = _make_encoder(self._shared, unknown_id)
            return texts.withColumn("token_ids", encode_udf("text")).drop("text")
        passthrough_cols = texts.drop("text").columns
        encoded = self._translate(
            texts,
            passthrough_cols,
            key,
            words("text"),
            ("word", "token_id"),
            unknown_id,
        )
        return encoded.withColumnRenamed("_translated", "token_ids")

    def decode(self, sequences: DataFrame, key: Sequence[str]) -> DataFrame:
        """Decode ``token_ids`` to space-separated ``text``. Unknown ids become empty strings."""
        if self.is_small:
            return sequences.withColumn(
                "text", _make_decoder(self._shared)("token_ids")
            )
        ids = F.col("token_ids").cast("array<bigint>")
        decoded = self._translate(
            sequences, sequences.columns, key, ids, ("token_id", "word"), ""
        )
        return decoded.withColumn("text", F.array_join("_translated", " ")).drop(
            "_translated"
        )

    def with_ids(self, tokens: DataFrame) -> DataFrame:
        """Add the ``token_id`` for each row's ``word``, or null if the word is unknown."""
        return self._look_up(tokens, "word")

    def with_words(
        self, df: DataFrame, id_column: str, word_column: str = "word"
    ) -> DataFrame:
        """Add the word for each row's id, or an empty string if the id is unknown."""
        wrapped = df.select(
            F.struct("*").alias("row"), F.col(id_column).alias("token_id")
        )
        joined = self._look_up(
            wrapped if self.is_small else checkpoint(wrapped), "token_id"
        )
        return joined.select("row.*", F.coalesce("word", F.lit("")).alias(word_column))

    def _translate(
        self,
        df: DataFrame,
        kept: Sequence[str],
        key: Sequence[str],
        items: Column,
        lookup_cols: tuple[str, str],
        default: int | str,
    ) -> DataFrame:
        """Return the ``kept`` columns and ``_translated``: each item's lookup value or ``default``.

        Hot items are looked up map-side within their arrays. Rare items are replaced with indexed
        placeholders, resolved with a join, and merged back by index.
        """
        (source, target), df = lookup_cols, checkpoint(df)
        hot_entries = self._frequent(
            _sample_rows(df).select(F.explode(items).alias(source)), source
        )
        partial_lookup = _make_partial_lookup(
            _broadcast_as_arrow(hot_entries), source, target
        )
        df = checkpoint(df.select(*kept, partial_lookup(items).alias("_partly")))
        ordered_values = F.sort_array(F.collect_list(F.struct("_gap", target)))[target]
        rare_lookups = (
            df.select(*key, F.posexplode("_partly.rare").alias("_gap", source))
            .join(self.table, source, "left")
            .groupBy(*key)
            .agg(ordered_values.alias("_fillings"))
        )
        merged_values = F.zip_with(
            "_known",
            "_gaps",
            lambda hot_value, rare_idx: F.coalesce(
                hot_value, F.get("_fillings", rare_idx), F.lit(default)
            ),
        )
        partial_cols = [
            F.col(f"_partly.{name}").alias(f"_{name}") for name in ("known", "gaps")
        ]
        joined = df.select(*kept, *partial_cols).join(rare_lookups, list(key), "left")
        return joined.select(*kept, merged_values.alias("_translated"))

    def _look_up(self, df: DataFrame, join_key: str) -> DataFrame:
        """Left join to the vocabulary, broadcasting hot keys to avoid skew."""
        if self.is_small:
            return df.join(F.broadcast(self.table), join_key, "left")
        hot_entries = F.broadcast(
            checkpoint(self._frequent(_sample_rows(df), join_key))
        )
        rare_rows = df.join(hot_entries, join_key, "left_anti").join(
            self.table, join_key, "left"
        )
        return df.join(hot_entries, join_key).unionByName(rare_rows)

    def _frequent(self, sample: DataFrame, join_key: str) -> DataFrame:
        """Return entries for keys above a frequency threshold in ``sample``, even unknown keys.

        The threshold bounds the number of hot keys, which avoids ranking them in a single task.
        The sample affects performance but never the result.
        """
        counts = checkpoint(sample.groupBy(join_key).count())
        total = counts.agg(F.zeroifnull(F.sum("count"))).first()[0]
        hot_keys = counts.filter(F.col("count") > total // HOT_ENTRIES).select(join_key)
        entries = hot_keys.join(self.table, join_key, "left")
        return entries.filter(F.zeroifnull(F.octet_length("word")) <= HOT_WORD_BYTES)


class _BroadcastIndex:
    """Hash index on one column of a broadcast table, built once per task for all its batches."""

    def __init__(self, table: Broadcast, source: str, target: str):
        keys = table.value[source].to_pylist()
        self._rows = dict(zip(keys, range(len(keys))))
        self.targets = table.value[target].combine_chunks()

    def rows_of(self, values: pa.Array) -> pa.Array:
        """Return the row index of each value, or null if it is not in the table."""
        encoded = values.dictionary_encode()
        keys = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return pa.array(map(self._rows.get, keys), pa.int32()).take(encoded.indices)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Tokenize an Arrow array like ``functions.text.words``. Blank texts become null."""
    trimmed = pc.ascii_trim(texts, TRIM_CHARACTERS)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def _broadcast_as_arrow(table: DataFrame) -> Broadcast:
    return table.sparkSession.sparkContext.broadcast(table.toArrow().combine_chunks())


def _sample_rows(df: DataFrame) -> DataFrame:
    return df.sample(HOT_SAMPLE_SHARE, seed=0)


def _make_encoder(vocabulary: Broadcast, unknown_id: int) -> Callable[[str], Column]:
    """Build a UDF that tokenizes like ``functions.text.words`` and looks up ids in a hash index.

    Native Spark would either scan a map linearly or have to explode, join and regroup every line.
    """

    @F.arrow_udf("array<bigint>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _BroadcastIndex(vocabulary, "word", "token_id")
        for texts in batches:
            word_lists = split_words(texts)
            token_ids = index.targets.take(index.rows_of(word_lists.values)).fill_null(
                unknown_id
            )
            yield pa.ListArray.from_arrays(
                word_lists.offsets, token_ids, mask=texts.is_null()
            )

    return encode


def _make_decoder(vocabulary: Broadcast) -> Callable[[str], Column]:
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _BroadcastIndex(vocabulary, "token_id", "word")
        for id_lists in batches:
            tokens = (
                index.targets.take(index.rows_of(id_lists.values))
                .fill_null("")
                .cast(pa.string())
            )
            texts = pc.binary_join(
                pa.ListArray.from_arrays(id_lists.offsets, tokens), " "
            )
            yield pc.if_else(id_lists.is_null(), None, texts)

    return decode


def _make_partial_lookup(
    hot_entries: Broadcast, source: str, target: str
) -> Callable[[Column], Column]:
    """Build a UDF that looks up the items of each array in the broadcast hot entries.

    It returns a struct of ``known`` (each item's value, or null), ``rare`` (the unmatched items)
    and ``gaps`` (each item's index in ``rare``, or null if it matched).
    """

    @F.arrow_udf(
        f"known array<{_TYPES[target]}>, gaps array<int>, rare array<{_TYPES[source]}>"
    )
    def lookup_hot_items(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _BroadcastIndex(hot_entries, source, target)
        for lists in batches:
            items = lists.values
            offsets = lists.offsets.to_numpy()
            null_mask = lists.is_null()
            rows = index.rows_of(items)
            is_rare = rows.is_null().to_numpy(zero_copy_only=False)
            rare_offsets = np.append(0, is_rare.cumsum()).astype(np.int32)
            rare_idx = rare_offsets[:-1] - np.repeat(
                rare_offsets[offsets[:-1]], np.diff(offsets)
            )
            fields = [
                pa.ListArray.from_arrays(
                    offsets, index.targets.take(rows), mask=null_mask
                ),
                pa.ListArray.from_arrays(offsets, pa.array(rare_idx, mask=~is_rare)),
                pa.ListArray.from_arrays(rare_offsets[offsets], items.filter(is_rare)),
            ]
            yield pa.StructArray.from_arrays(fields, ["known", "gaps", "rare"])

    return lookup_hot_items
