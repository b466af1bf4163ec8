"""Keep the idle action plan current as instance-list pages land.

Each micro-batch parses its pages (bodies are never stored), merges them
into the state of the accounts it touches and recomputes only those
accounts' plans.  An account's plan always follows its latest poll by fetch
time. A poll whose pages are still arriving is rejected as incomplete until its
last page lands; its pages are kept, since a late one can move its time back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pollwise.functions import time as TM
from pollwise.operators import instances as I
from pollwise.session import configure
from pollwise.streaming.state import BucketedState

ACTION_SCHEMA = "account_id bigint, step int, action string, instance_uuid string, mode string, shutdown_at string"
REJECT_SCHEMA = "account_id bigint, poll_id bigint, reason string, message string"


PAGE_SCHEMA = (
    "payload_id bigint, account_id bigint, poll_id bigint, page_index int, fetched_at timestamp, status_ok boolean, "
    "obj_ok boolean, code_ok boolean, msg string, max_page bigint, _listed boolean, _time_bad boolean"
)
INSTANCE_SCHEMA = (
    "payload_id bigint, account_id bigint, poll_id bigint, page_index int, pos int, uuid string, status string, "
    "valid boolean, stop_time timestamp, time_ok boolean"
)


class IdleStream:
    """foreachBatch logic of the idle plan, with state bounded to one poll per account.

    Only an account's latest poll at or before the run time can shape its
    plan: a page of an older poll never makes that poll newer (a poll's time
    is its earliest fetch), and polls after the run time are ignored.  So
    the state keeps, per account, the page checks and instances of that poll
    alone, bucketed by account; a micro-batch merges its parsed pages into
    the buckets it touches and recomputes those accounts' plans.
    """

    def __init__(self, spark: SparkSession, out_dir: str, as_of=None, idle_days: int = 4, delay_minutes: int = 15):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.as_of = TM.as_timestamp(as_of)
        self.idle_days = idle_days
        self.delay_minutes = delay_minutes

        def state(name: str, schema: str) -> BucketedState:
            return BucketedState(
                spark, f"{self.out}/state/{name}", "account_id", schema, lambda: spark.createDataFrame([], schema)
            )

        self.pages = state("pages", PAGE_SCHEMA)
        self.instances = state("instances", INSTANCE_SCHEMA)
        self.plan = state("actions", ACTION_SCHEMA)
        self.rejects = state("rejects", REJECT_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        configure(batch.sparkSession)
        parsed = I.parse_pages(batch).persist()
        try:
            buckets = self.plan.touched(parsed.select("account_id"))
            pages = self.pages.read(batch_id, buckets).unionByName(I.page_flags(parsed))
            insts = self.instances.read(batch_id, buckets).unionByName(I.explode_instances(parsed))
            checks = I.poll_checks_from_flags(pages)
            latest = I.latest_polls(checks, self.as_of).persist()
            current = I.open_polls(checks, self.as_of)
            self.pages.write(pages.join(current, ["account_id", "poll_id"], "left_semi"), batch_id, buckets)
            self.instances.write(insts.join(current, ["account_id", "poll_id"], "left_semi"), batch_id, buckets)
            # Every account with state in the touched buckets is recomputed, so the
            # buckets' plans and rejects are replaced whole.
            accepted = I.accepted_instances(insts, latest)
            targets = I.earliest_idle(accepted, latest, self.as_of, self.idle_days)
            self.plan.write(I.plan_actions(targets, self.as_of, self.delay_minutes), batch_id, buckets)
            self.rejects.write(I.account_rejects(latest), batch_id, buckets)
            latest.unpersist()
        finally:
            parsed.unpersist()


def start_idle_stream(
    source: DataFrame, out_dir: str, checkpoint: str, as_of: dt.datetime | None = None, available_now: bool = True
) -> StreamingQuery:
    writer = source.writeStream.foreachBatch(IdleStream(source.sparkSession, out_dir, as_of)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_plan(spark: SparkSession, out_dir: str) -> DataFrame:
    return IdleStream(spark, out_dir).plan.read(1 << 62)


def current_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return IdleStream(spark, out_dir).rejects.read(1 << 62)

