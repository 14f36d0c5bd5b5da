"""Stored tables that take in new rows by key, one set of buckets at a time.

Rows lie in buckets by the hash of their key. Merging a batch reads only the buckets that the batch
touches, writes their new content to a folder of its own, and then adds a manifest that names the
current folder of every bucket. The manifest is a single file, which Spark's writer moves into place
when it is complete. So a stop at any point leaves the old table or the new one, and readers of the
old one are not disturbed. One writer at a time; folders that no manifest needs any more stay until
they are cleaned up by the store's own means.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fairspark.sources.workspace import read_parquet_or_none, scratch_tables

#: Rows of the first batch for which a new table gets a bucket, and the fewest buckets.
BUCKET_ROWS = 1_000_000
LEAST_BUCKETS = 8

Change = Callable[[DataFrame], DataFrame]


class BucketedTable:
    """A table under `root`, keyed by `keys`.

    `merge` turns the stored and the new rows of some keys into their new rows. `summary`, if given,
    turns the rows of some buckets into a smaller table with a column `bucket`, which is stored next
    to them and read by `read_summary`: only the buckets of changed rows are summed up again.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], merge: Change, summary: Change | None = None):
        self.spark, self.root, self.keys = spark, root.rstrip("/"), list(keys)
        self.merge, self.summary = merge, summary

    def _manifest(self) -> tuple[int, int, dict[int, str]]:
        """Version, number of buckets, and the folder of each bucket that has rows."""
        found = read_parquet_or_none(self.spark, f"{self.root}/manifests")
        last = found.agg(F.max("version")).first()[0] if found is not None else None
        if last is None:
            return 0, 0, {}
        rows = found.where(F.col("version") == last).collect()
        return last, rows[0].buckets, {r.bucket: r.folder for r in rows}

    def _read(self, kind: str, folders: dict[int, str]) -> DataFrame | None:
        paths = [f"{self.root}/{folder}/{kind}/bucket={bucket}" for bucket, folder in folders.items()]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self) -> DataFrame | None:
        """All current rows, or None before the first merge."""
        return self._read("rows", self._manifest()[2])

    def read_summary(self) -> DataFrame | None:
        return self._read("summary", self._manifest()[2])

    def add(self, batch: DataFrame, buckets: int | None = None) -> None:
        """Merges a batch. `buckets` counts for a new table only."""
        with scratch_tables(self.spark) as keep:
            batch = keep(batch, "batch")
            version, stored, folders = self._manifest()
            count = stored or buckets or max(LEAST_BUCKETS, batch.count() // BUCKET_ROWS)
            bucket = F.pmod(F.xxhash64(*self.keys), F.lit(count)).cast("int")
            touched = [r.bucket for r in batch.select(bucket.alias("bucket")).distinct().collect()]
            if not touched:
                return
            old = self._read("rows", {b: folders[b] for b in touched if b in folders})
            rows = batch if old is None else old.unionByName(batch, allowMissingColumns=True)
            folder = f"versions/{version + 1}-{uuid.uuid4().hex}"
            # a bucket is one file, or several if it is large
            merged = self.merge(rows).withColumn("bucket", bucket).hint("rebalance", "bucket")
            merged.write.partitionBy("bucket").parquet(f"{self.root}/{folder}/rows")
            if self.summary:
                new = self.spark.read.schema(merged.schema).parquet(f"{self.root}/{folder}/rows")
                self.summary(new).coalesce(1).write.partitionBy("bucket").parquet(f"{self.root}/{folder}/summary")
        folders |= {b: folder for b in touched}
        manifest = self.spark.createDataFrame([(b, f, count, version + 1) for b, f in sorted(folders.items())], _MANIFEST)
        manifest.coalesce(1).write.mode("append").parquet(f"{self.root}/manifests")


_MANIFEST = T.StructType(
    [
        T.StructField("bucket", T.IntegerType()),
        T.StructField("folder", T.StringType()),
        T.StructField("buckets", T.LongType()),
        T.StructField("version", T.LongType()),
    ]
)
