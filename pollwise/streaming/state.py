"""State tables for ``foreachBatch`` sinks, versioned by micro-batch id.

State written by micro-batch ``N`` goes to ``{root}/v={N}`` and is then
recorded in a manifest.  A batch reads the newest recorded version below
its own id, so a replayed batch (same id after a restart) recomputes from
the same input state and overwrites its own version: nothing is applied
twice and nothing is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.sources import sinks


def batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's output rows as partition ``batch_id`` (replay overwrites)."""
    sinks.replace_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("long")), path, ["batch_id"])


class BucketedState:
    """Keyed state split into hash buckets; a micro-batch rewrites only the buckets it touches.

    The state of the buckets written by micro-batch ``N`` lives under
    ``{root}/v={N}`` (partitioned by ``_bucket``), and a manifest
    (partitioned by version) records which buckets each version covers.
    Reading picks each bucket's newest version below the batch id and prunes
    that version's folder to the bucket, so a replayed batch reads the same
    input and overwrites its own version, and an emptied bucket is simply a
    covered bucket without rows.  The first batch seeds every bucket from
    ``initial`` as version -1.  The manifest holds at most ``buckets`` rows
    per version; only its newest entry per bucket is collected, to list the
    versions to read.
    """

    def __init__(
        self, spark: SparkSession, root: str, key: str, schema: str, initial: Callable[[], DataFrame], buckets: int = 64
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.schema = schema
        self.initial = initial
        self.buckets = buckets

    def bucket(self, col: str | None = None) -> F.Column:
        return self.bucket_of(F.col(col or self.key))

    def bucket_of(self, key: F.Column) -> F.Column:
        """Bucket of a key expression (the same hash the state is split by)."""
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def touched(self, keys: DataFrame) -> list[int]:
        """Buckets of the keys in ``keys`` (one column named like the state key)."""
        rows = keys.select(self.bucket().alias("_b")).distinct().collect()
        return sorted(r["_b"] for r in rows)

    def _manifest(self) -> DataFrame | None:
        return sinks.read_if_present(self.spark, f"{self.root}/manifest", "version long, bucket int, v int")

    def _write(self, df: DataFrame, version: int, buckets: list[int]) -> None:
        # One writer per bucket: without the exchange every task would write a
        # small file for every bucket it holds rows of.
        keyed = df.withColumn("_bucket", self.bucket())
        keyed.repartition("_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(f"{self.root}/v={version}")
        marks = self.spark.createDataFrame([(version, b) for b in buckets], "version long, bucket int")
        sinks.replace_partitions(marks.withColumn("v", F.lit(version)), f"{self.root}/manifest", ["v"])

    def _seed(self) -> None:
        if self._manifest() is None:
            self._write(self.initial(), -1, list(range(self.buckets)))

    def read(self, batch_id: int, buckets: list[int] | None = None) -> DataFrame:
        """State of ``buckets`` (all when None) as of the batches before ``batch_id``."""
        self._seed()
        manifest = self._manifest().filter(F.col("version") < batch_id)
        if buckets is not None:
            manifest = manifest.filter(F.col("bucket").isin(buckets))
        newest = manifest.groupBy("bucket").agg(F.max("version").alias("version")).collect()
        by_version: dict[int, list[int]] = {}
        for row in newest:
            by_version.setdefault(row["version"], []).append(row["bucket"])
        frames = [
            self.spark.read.schema(f"{self.schema}, _bucket int")
            .parquet(f"{self.root}/v={version}")
            .filter(F.col("_bucket").isin(bs))
            .drop("_bucket")
            for version, bs in sorted(by_version.items())
        ]
        if not frames:
            return self.spark.createDataFrame([], self.schema)
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out

    def write(self, df: DataFrame, batch_id: int, buckets: list[int]) -> None:
        """Store the full new state of ``buckets`` (rows of other buckets must not be in ``df``)."""
        self._seed()
        self._write(df, batch_id, buckets)
