"""Merge-on-read upserts on plain Parquet."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexishard.sources import filesystem
from lexishard.sources.versions import VersionedOutput

NUM_BUCKETS = 16
COMPACTION_THRESHOLD = 16


class KeyedTable:
    """A versioned table with one row per key, hash-bucketed on the first key column.

    An upsert appends a delta layer to each affected bucket, and reads return the latest row per
    key. A bucket with more than ``compact_after`` layers is compacted into one; existing data in
    other buckets is neither read nor rewritten. Each version's manifest lists the layers of every
    bucket, so no operation depends on the length of the history. ``buckets`` only applies when
    creating a table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = COMPACTION_THRESHOLD,
        buckets: int = NUM_BUCKETS,
    ):
        self._spark = spark
        self._folder = folder
        self._stored_schema = f"{schema}, version bigint"
        self._fields = StructType.fromDDL(schema)
        self._keys = list(keys)
        self._compact_after = compact_after
        self._new_buckets = buckets
        self._versions = VersionedOutput(spark, folder)

    @property
    def version(self) -> int:
        """The latest committed version, or -1 before the first upsert."""
        return self._versions.latest()[0]

    @property
    def notes(self) -> dict:
        """The key-value metadata that upserts have stored in the manifest."""
        return self._layout()["notes"]

    def upsert(
        self, df: DataFrame, version: int | None = None, **notes: object
    ) -> None:
        """Insert or update rows. ``df`` must contain at most one row per key.

        The upsert is skipped if ``version`` is not newer than the current version, so a stream can
        pass its batch id and replay the batch idempotently after a restart.
        """
        current_version = self.version
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return
        manifest = self._layout()
        layers = manifest["layers"]
        with self._versions.publish(version) as folder:
            for bucket, layer in self._write(
                df, f"{folder}/changes", version, len(layers)
            ):
                layers[bucket].append(layer)
            if to_compact := [
                paths for paths in layers if len(paths) > self._compact_after
            ]:
                merged_df = self._merge_layers(to_compact)
                for bucket, layer in self._write(
                    merged_df, f"{folder}/whole", version, len(layers)
                ):
                    layers[bucket] = [layer]
            manifest["notes"] |= notes
            filesystem.create_file(
                self._spark, f"{folder}/layout.json", json.dumps(manifest)
            )

    def read(
        self, as_of: float = math.inf, buckets: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the snapshot at version ``as_of`` (default: latest), optionally for some buckets."""
        layers = self._layout(as_of)["layers"]
        return self._merge_layers(
            layers if buckets is None else [layers[n] for n in buckets]
        )

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the sorted ids of the buckets that the keys in ``df`` hash to."""
        bucket_col = self._bucket(len(self._layout()["layers"]))
        return sorted(
            bucket_id for (bucket_id,) in df.select(bucket_col).distinct().collect()
        )

    def _layout(self, as_of: float = math.inf) -> dict:
        _, folder = self._versions.latest(as_of)
        if folder is None:
            return {"layers": [[] for _ in range(self._new_buckets)], "notes": {}}
        return json.loads(filesystem.read_file(self._spark, f"{folder}/layout.json"))

    def _bucket(self, n_buckets: int) -> Column:
        key = self._fields[self._keys[0]]
        return F.pmod(
            F.xxhash64(F.col(key.name).cast(key.dataType)), F.lit(n_buckets)
        ).alias("bucket")

    def _merge_layers(self, layers_by_bucket: list[list[str]]) -> DataFrame:
        df = self._scan([paths[0] for paths in layers_by_bucket if paths])
        if delta_layers := [layer for paths in layers_by_bucket for layer in paths[1:]]:
            delta_df = self._scan(delta_layers)
            latest_row = F.max_by(F.struct("*"), "version").alias("row")
            latest_df = delta_df.groupBy(self._keys).agg(latest_row)
            join_cond = [df[key].eqNullSafe(delta_df[key]) for key in self._keys]
            df = df.join(delta_df, join_cond, "left_anti").unionByName(
                latest_df.select("row.*")
            )
        return df.drop("version")

    def _scan(self, layers: list[str]) -> DataFrame:
        reader = self._spark.read.schema(self._stored_schema)
        return reader.parquet(*(f"{self._folder}/{layer}" for layer in layers))

    def _write(
        self, df: DataFrame, folder: str, version: int, n_buckets: int
    ) -> list[tuple]:
        """Write one layer per non-empty bucket and return (bucket id, relative path) pairs."""
        columns = [F.col(field.name).cast(field.dataType) for field in self._fields]
        version_col = F.lit(version).cast("bigint").alias("version")
        bucketed_df = df.select(*columns, version_col, self._bucket(n_buckets)).hint(
            "rebalance", "bucket"
        )
        bucketed_df.write.partitionBy("bucket").parquet(folder)
        return [
            (
                int(name.removeprefix("bucket=")),
                f"{folder}/{name}".removeprefix(f"{self._folder}/"),
            )
            for name in filesystem.list_names(self._spark, folder)
            if name.startswith("bucket=")
        ]
