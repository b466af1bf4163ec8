"""Hourly health of library responses, maintained as they land.

A native Structured Streaming aggregate: one-hour tumbling windows of the
fetch time per response kind.  There is no watermark, because no response
may be dropped for landing late; the state is one row per hour and kind,
so it grows with the time span, not with the data.  In update mode each
trigger emits only the windows whose counts changed (with their running
totals), which are merged into a table bucketed by window start; the
checkpoint keeps the aggregation state across restarts without double
counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pollwise.operators import responses as RS
from pollwise.streaming.state import BucketedState

QUALITY_SCHEMA = "window_start timestamp, kind string, responses bigint, errors bigint"


def hourly_quality(responses: DataFrame) -> DataFrame:
    """Responses and non-ok responses per fetch hour and kind (batch or streaming input)."""
    labelled = RS.classify("library_payloads", responses, keep=("kind", "fetched_at"))
    return labelled.groupBy(F.window("fetched_at", "1 hour").start.alias("window_start"), "kind").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("label") != "ok", True)).alias("errors"),
    )


class _MergeChanged:
    """foreachBatch sink: changed windows replace their rows in the bucketed table."""

    def __init__(self, table: BucketedState):
        self.table = table

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        try:
            buckets = self.table.touched(changed.select("window_start"))
            old = self.table.read(batch_id, buckets)
            kept = old.join(changed.select("window_start", "kind"), ["window_start", "kind"], "left_anti")
            self.table.write(kept.unionByName(changed), batch_id, buckets)
        finally:
            changed.unpersist()


def _table(spark: SparkSession, out_dir: str) -> BucketedState:
    return BucketedState(
        spark, f"{out_dir.rstrip('/')}/quality", "window_start", QUALITY_SCHEMA,
        lambda: spark.createDataFrame([], QUALITY_SCHEMA),
    )


def start_quality_stream(source: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    spark = source.sparkSession
    writer = (
        hourly_quality(source)
        .writeStream.outputMode("update")
        .foreachBatch(_MergeChanged(_table(spark, out_dir)))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_quality(spark: SparkSession, out_dir: str) -> DataFrame:
    return _table(spark, out_dir).read(1 << 62)
