"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexishard.cluster import get_shuffle_partitions

MAX_LOOKUP_BYTES = 64 << 20


def fits_broadcast(
    table: DataFrame, row_bytes: Column, limit: int = MAX_LOOKUP_BYTES
) -> bool:
    """Measure whether a table is small enough to be sent to every executor."""
    return table.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= limit


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_bytes: Column,
    salt: Column,
) -> DataFrame:
    """Inner join to a table with one row per key: broadcast if it is small, otherwise salted."""
    if fits_broadcast(lookup, row_bytes):
        return rows.join(F.broadcast(lookup), list(keys))
    return salted_join(rows, lookup, keys, salt)


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], salt: Column
) -> DataFrame:
    """Inner join to a lookup table that has one row per key and may be too large to broadcast.

    Rows of one key go to different tasks according to ``salt``. A lookup row is copied only for
    the salts that occur with its key, so rare keys cost nothing extra.
    """
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(salt), get_shuffle_partitions(rows.sparkSession))
    )
    copies = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(copies, [*keys, "_salt"]).drop("_salt")
