"""Keep repository details, deletion marks and summaries current as responses land.

Detail responses and model replies arrive in one stream, in any order. Each
micro-batch adds what it read to a log and works out the repositories it names
anew, from everything that has landed for them. So a README may come before or
after its metadata, and a late response can change a pair that was made before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pollwise.operators import repositories as RP
from pollwise.session import configure
from pollwise.streaming.log import ChangeLog, KeyedLog

RESPONSE_SCHEMA = (
    "payload_id bigint, kind string, repo_name string, fetched_at timestamp, _status_ok boolean, _obj boolean, _message boolean, "
    "_times_ok boolean, fork_num bigint, star_num bigint, license string, last_updated bigint, created_at bigint, about string, "
    "about_link string, _has_content boolean, _readme string"
)
REPLY_SCHEMA = "reply_id bigint, repo_name string, requested_at timestamp, content string, ok boolean"
CHANGE_SCHEMA = (
    "_new struct<fork_num: bigint, star_num: bigint, license: string, last_updated: bigint, created_at: bigint, readme: string, "
    "about: string, about_link: string, last_flush_time: bigint>, _deleted_at bigint, _summary string, _has_summary boolean"
)
REJECT_SCHEMA = "payload_id bigint, repo_name string, reason string"
REQUEST_SCHEMA = "payload_id bigint, name string, system_message string, user_message string"


def landed_together(payloads: DataFrame, replies: DataFrame) -> DataFrame:
    """Detail responses and model replies (batch or streaming) as one input of the stream."""
    reply = replies.select(
        F.lit(True).alias("is_reply"), F.col("reply_id").alias("id"), F.lit(None).cast("string").alias("kind"), "repo_name",
        F.col("requested_at").alias("at"), "http_status", "body",
    )
    detail = payloads.select(
        F.lit(False).alias("is_reply"), F.col("payload_id").alias("id"), "kind", "repo_name", F.col("fetched_at").alias("at"), "http_status", "body"
    )
    return detail.unionByName(reply)


class RefreshStream:
    """foreachBatch logic: the stored repositories stay as they are, changes to them are kept in a log."""

    def __init__(self, spark: SparkSession, stored_repos: DataFrame, out_dir: str, buckets: int = 64, merge_every: int = 50):
        out = out_dir.rstrip("/")
        self.spark = spark
        self.repos = stored_repos
        self.responses = KeyedLog(spark, f"{out}/state/responses", RESPONSE_SCHEMA, buckets)
        self.replies = KeyedLog(spark, f"{out}/state/replies", REPLY_SCHEMA, buckets)
        self.changes = ChangeLog(spark, f"{out}/state/repositories", CHANGE_SCHEMA, buckets, merge_every)
        self.rejects = KeyedLog(spark, f"{out}/rejects", REJECT_SCHEMA, buckets)
        self.requests = KeyedLog(spark, f"{out}/summary_requests", REQUEST_SCHEMA, buckets)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        configure(batch.sparkSession)
        payloads = batch.filter("NOT is_reply").withColumnsRenamed({"id": "payload_id", "at": "fetched_at"})
        replies = batch.filter("is_reply").withColumnsRenamed({"id": "reply_id", "at": "requested_at"})
        self.responses.append(RP.parse_responses(payloads), batch_id)
        texts = RP.completion_texts(replies).filter("ok")
        self.replies.append(texts.withColumn("_key", RP.name_key(F.col("repo_name"))), batch_id)

        names = batch.select(RP.name_key(F.col("repo_name")).alias("_key")).distinct().persist()
        details = RP.pair_responses(self.responses.of_keys(names, batch_id)).persist()
        try:
            updates, landed = RP.detail_updates(details), self.replies.of_keys(names, batch_id)
            found = RP.refresh_updates(updates, RP.marks_of(details), landed)
            self.changes.append(names.join(found, "_key", "left"), batch_id)
            rejects = RP.detail_rejects(details)
            self.rejects.append(rejects.withColumn("_key", RP.name_key(F.col("repo_name"))), batch_id)
            answered = landed.select("_key").distinct()
            missing = RP.needs_summary(updates, self.repos).withColumn("_key", RP.name_key(F.col("name"))).join(answered, "_key", "left_anti")
            requests = RP.summary_requests(missing)
            self.requests.append(requests.withColumn("_key", RP.name_key(F.col("name"))), batch_id)
        finally:
            details.unpersist()
            names.unpersist()

    def repositories(self) -> DataFrame:
        """The stored repositories with everything applied that has landed."""
        return RP.apply_refresh(self.repos, self.changes.newest().drop("batch_id"))

    def _current(self, log: KeyedLog) -> DataFrame:
        """Rows that the newest batch naming their repository wrote."""
        newest = self.changes.newest().select("_key", "batch_id")
        return log.read().join(newest, ["_key", "batch_id"], "left_semi").drop("_key", "batch_id", "_bucket")

    def current_rejects(self) -> DataFrame:
        """Metadata responses that give no update, with the reason, judged by all that has landed."""
        return self._current(self.rejects)

    def current_requests(self) -> DataFrame:
        """Requests for repositories that still need a summary."""
        return self._current(self.requests)


def start_refresh_stream(
    payloads: DataFrame, replies: DataFrame, stored_repos: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the refresh over two streaming sources, with the schemas of landed detail responses and model replies."""
    handler = RefreshStream(stored_repos.sparkSession, stored_repos, out_dir)
    writer = landed_together(payloads, replies).writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
