"""Logs of keyed rows that grow with each micro-batch and are never rewritten.

A small batch adds small files, whatever the log holds already. Rows are split
by a hash of their key, so reading the rows of a few keys opens only the
buckets that can have them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.sources import sinks

KEY = "_key"


class KeyedLog:
    """Rows with a text ``_key``, as every micro-batch appended them.

    A batch that runs again replaces its own rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, buckets: int = 64):
        self.spark = spark
        self.path = path
        self.schema = f"{schema}, {KEY} string, batch_id bigint, _bucket int"
        self.bucket = F.pmod(F.xxhash64(KEY), F.lit(buckets)).cast("int")

    def append(self, rows: DataFrame, batch_id: int) -> None:
        # one writer for each bucket, so that a batch adds at most one file to it
        marked = rows.withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn("_bucket", self.bucket).repartition("_bucket")
        sinks.replace_partitions(marked, self.path, ["_bucket", "batch_id"])

    def read(self) -> DataFrame:
        rows = sinks.read_if_present(self.spark, self.path, self.schema)
        return rows if rows is not None else self.spark.createDataFrame([], self.schema)

    def of_keys(self, keys: DataFrame, last_batch: int) -> DataFrame:
        """All rows of ``keys`` up to batch ``last_batch``."""
        buckets = [r["_b"] for r in keys.select(self.bucket.alias("_b")).distinct().collect()]
        rows = self.read().filter(F.col("_bucket").isin(buckets) & (F.col("batch_id") <= last_batch))
        return rows.join(keys, KEY, "left_semi").drop("batch_id", "_bucket")


class ChangeLog(KeyedLog):
    """A table kept as a log of changed rows: for each key, what its newest batch wrote counts.

    After every ``merge_every`` batches the newest rows are written together,
    so that readers need not go through the whole log.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, buckets: int = 64, merge_every: int = 50):
        super().__init__(spark, f"{path}/changes", schema, buckets)
        self.merged = f"{path}/merged"
        self.versions = f"{path}/versions"
        self.merge_every = merge_every

    def append(self, rows: DataFrame, batch_id: int) -> None:
        super().append(rows, batch_id)
        if (batch_id + 1) % self.merge_every == 0:
            sinks.write_table(self.newest(batch_id), f"{self.merged}/{batch_id}")
            # recorded only now, so an interrupted merge is never read
            sinks.replace_partitions(self.spark.range(1).select("id", F.lit(batch_id).alias("version")), self.versions, ["version"])

    def is_merged(self) -> bool:
        """Whether a merge was finished; rows appended as batch -1, to start from, are merged at once."""
        return sinks.read_if_present(self.spark, self.versions, "id bigint, version bigint") is not None

    def newest(self, last_batch: int | None = None) -> DataFrame:
        """The newest row of each key, with the batch that wrote it."""
        last = last_batch if last_batch is not None else (1 << 62)
        versions = sinks.read_if_present(self.spark, self.versions, "id bigint, version bigint")
        version = versions.filter(F.col("version") < last).agg(F.max("version")).first()[0] if versions is not None else None
        rows = self.read().drop("_bucket").filter(F.col("batch_id") <= last)
        if version is not None:
            merged = self.spark.read.schema(rows.schema).parquet(f"{self.merged}/{version}")
            rows = rows.filter(F.col("batch_id") > version).unionByName(merged)
        others = [c for c in rows.columns if c != KEY]
        return rows.groupBy(KEY).agg(F.max_by(F.struct(*others), "batch_id").alias("_row")).select(KEY, "_row.*").select(*rows.columns)
