"""Helpers for building small test corpora. All texts, including corrupted ones, are synthetic."""

from __future__ import annotations

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Column names that the operators use internally, added to inputs to detect name collisions.
CONFLICTING_COLUMNS = (
    "key value starts lines kept found new spans data count found_key found_value host paths "
    "sequence claimed row sums root node size language bin shard dims tie pieces Block a.b"
).split()


def make_documents_df(spark, texts, ids=None, langs=None):
    ids, langs = ids or range(len(texts)), langs or ["en"] * len(texts)
    rows = [
        (i, text, lang, None, len(text or ""))
        for i, text, lang in zip(ids, texts, langs)
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return with_conflicting_columns(make_df(spark, rows, schema).repartition(2))


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_columns_passed_through(result_df, input_df, *added_cols):
    assert result_df.columns == [*input_df.columns, *added_cols]
    values = result_df.select([f"`{name}`" for name in CONFLICTING_COLUMNS]).first()
    assert values is None or list(values) == CONFLICTING_COLUMNS


def random_words(seed, count, choices=100_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(choices)}" for _ in range(count)]


def read_table_rows(folder, name, *columns):
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return sorted(tuple(row.values()) for row in table.to_pylist())


def run_duckdb_query(folder, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(query).fetchall()
