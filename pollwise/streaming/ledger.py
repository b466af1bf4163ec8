"""Keep the play ledger and library snapshots current as responses land.

Both streams read library responses (any streaming source with the
``library_payloads`` schema) and apply each micro-batch in a
``foreachBatch`` sink.  State lives in versioned tables under an output
folder, so stopping, restarting or replaying a micro-batch gives the same
final rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pollwise.operators import ledger as L
from pollwise.operators import library as LIB
from pollwise.session import configure
from pollwise.streaming.state import BucketedState, batch_partition

LEDGER_STREAM_COLUMNS = ("account_id", "appid", "snapshot_at", "game_name", *L.DELTAS, "rtime_last_played")
_TOTAL_COLS = ["account_id", "appid", *L.DELTAS, "max_rtime_last_played", "rows"]


ACCOUNTS_SCHEMA = "account_id bigint, last_fetched_at timestamp"
TOTALS_SCHEMA = (
    "account_id bigint, appid string, playtime bigint, playtime_windows bigint, playtime_mac bigint, "
    "playtime_linux bigint, max_rtime_last_played bigint, rows bigint"
)
SNAPSHOT_SCHEMA = (
    "account_id bigint, appid string, snapshot_at timestamp, game_name string, img_icon_url string, "
    + ", ".join(f"{c} bigint" for c in (*LIB.COUNTERS, "rtime_last_played"))
)
CHOSEN_SCHEMA = "account_id bigint, fetched_at timestamp, payload_id bigint"


def screen_late(valid: DataFrame, applied: DataFrame) -> DataFrame:
    """Mark each valid response ``late``, ``duplicate`` or accepted (NULL).

    A response is late when an earlier-landed valid response of the same
    account (in this batch, in landing order, or already applied) was
    fetched later.  Of those fetched at the same time, the greatest
    ``payload_id`` of the batch counts, unless one is already applied; the
    others are duplicates.  The per-account windows run over response metadata only; the verdicts are joined back by id,
    so a busy account's game lists never gather in one task.
    """
    meta = valid.select("payload_id", "account_id", "fetched_at", "landed_at")
    w = Window.partitionBy("account_id").orderBy("landed_at", "payload_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = meta.join(applied, "account_id", "left").withColumn(
        "_prior", F.greatest(F.max("fetched_at").over(w), F.col("last_fetched_at"))
    )
    late = F.coalesce(F.col("fetched_at") < F.col("_prior"), F.lit(False))
    same_time = Window.partitionBy("account_id", "fetched_at").orderBy("_late", F.desc("payload_id"))
    seen = seen.withColumn("_late", late).withColumn("_place", F.row_number().over(same_time))
    verdict = (
        F.when(F.col("_late"), F.lit("late"))
        .when((F.col("fetched_at") == F.col("last_fetched_at")) | (F.col("_place") > 1), F.lit("duplicate"))
    )
    verdicts = seen.select("payload_id", verdict.alias("verdict"))
    return valid.join(verdicts, "payload_id")


class LedgerStream:
    """foreachBatch logic of the ledger stream, with its state tables.

    Ledger totals and each account's last applied fetch time are bucketed by
    account, so a micro-batch reads and rewrites only the buckets of the
    accounts it carries.
    """

    def __init__(self, spark: SparkSession, ledger: DataFrame, out_dir: str):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.totals = BucketedState(
            spark, f"{self.out}/state/totals", "account_id", TOTALS_SCHEMA, lambda: L.ledger_totals(ledger)
        )
        self.accounts = BucketedState(
            spark, f"{self.out}/state/accounts", "account_id", ACCOUNTS_SCHEMA,
            lambda: spark.createDataFrame([], ACCOUNTS_SCHEMA),
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        configure(batch.sparkSession)
        judged = LIB.judge_owned_games(batch).persist()
        try:
            buckets = self.totals.touched(judged.select("account_id"))
            applied = self.accounts.read(batch_id, buckets)
            screened = screen_late(judged.filter(F.col("reason").isNull()), applied).persist()
            rejects = judged.filter(F.col("reason").isNotNull()).select("payload_id", "account_id", "reason").unionByName(
                screened.filter(F.col("verdict").isNotNull()).select(
                    "payload_id", "account_id", F.col("verdict").alias("reason")
                )
            )
            batch_partition(rejects, f"{self.out}/rejects", batch_id)
            accepted = screened.filter(F.col("verdict").isNull()).drop("verdict")
            games = LIB.dedupe_games(
                LIB.explode_games(accepted).drop("payload_id"), ["account_id", "snapshot_at", "appid"]
            )
            totals = self.totals.read(batch_id, buckets)
            rows = L.backfill(games, totals).select(*LEDGER_STREAM_COLUMNS)
            batch_partition(rows, f"{self.out}/ledger", batch_id)
            schema = T.StructType([*rows.schema.fields, T.StructField("batch_id", T.LongType())])
            written = self.spark.read.schema(schema).parquet(f"{self.out}/ledger").filter(F.col("batch_id") == batch_id)
            self.totals.write(_merge_totals(totals, written), batch_id, buckets)
            newest = accepted.groupBy("account_id").agg(F.max("fetched_at").alias("_new"))
            merged = applied.join(newest, "account_id", "full_outer").select(
                "account_id", F.greatest("last_fetched_at", "_new").alias("last_fetched_at")
            )
            self.accounts.write(merged, batch_id, buckets)
            screened.unpersist()
        finally:
            judged.unpersist()


def _merge_totals(totals: DataFrame, appended: DataFrame) -> DataFrame:
    """Totals after appending rows: sums add, the time is a maximum, rows count."""
    as_totals = appended.select(
        "account_id", "appid", *[F.col(d).cast("bigint").alias(d) for d in L.DELTAS],
        F.col("rtime_last_played").cast("bigint").alias("max_rtime_last_played"), F.lit(1).cast("bigint").alias("rows"),
    )
    both = totals.select(*_TOTAL_COLS).unionByName(as_totals)
    return both.groupBy("account_id", "appid").agg(
        *[F.sum(d).alias(d) for d in L.DELTAS], F.max("max_rtime_last_played").alias("max_rtime_last_played"),
        F.sum("rows").alias("rows"),
    )


def start_ledger_stream(
    source: DataFrame, ledger: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the ledger stream over ``source`` (streaming library responses).

    Appended rows go to ``{out_dir}/ledger`` (partitioned by micro-batch),
    rejected responses with their reason to ``{out_dir}/rejects``.
    """
    spark = source.sparkSession
    writer = source.writeStream.foreachBatch(LedgerStream(spark, ledger, out_dir)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ledger_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/ledger").select(*LEDGER_STREAM_COLUMNS)


class SnapshotStream:
    """foreachBatch logic keeping each account's newest library snapshot (state bucketed by account)."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.snapshot = BucketedState(
            spark, f"{self.out}/state/snapshot", "account_id", SNAPSHOT_SCHEMA,
            lambda: spark.createDataFrame([], SNAPSHOT_SCHEMA),
        )
        self.chosen = BucketedState(
            spark, f"{self.out}/state/chosen", "account_id", CHOSEN_SCHEMA, lambda: spark.createDataFrame([], CHOSEN_SCHEMA)
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        configure(batch.sparkSession)
        buckets = self.chosen.touched(batch.select("account_id"))
        chosen = self.chosen.read(batch_id, buckets)
        valid = LIB.valid_owned_games(batch)
        best = valid.groupBy("account_id").agg(
            F.max_by(F.struct("payload_id", "fetched_at", "games"), F.struct("fetched_at", "payload_id")).alias("_p")
        )
        newer = best.join(chosen, "account_id", "left").filter(
            F.col("payload_id").isNull()
            | (F.struct(F.col("_p.fetched_at"), F.col("_p.payload_id")) > F.struct(F.col("fetched_at"), F.col("payload_id")))
        ).select("account_id", "_p").persist()
        try:
            exploded = newer.select(
                "account_id", F.col("_p.fetched_at").alias("snapshot_at"), F.posexplode("_p.games").alias("pos", "_g")
            ).select("account_id", "snapshot_at", "pos", *LIB.game_fields(F.col("_g")))
            fresh = LIB.dedupe_games(exploded, ["account_id", "appid"]).select(*LIB.SNAPSHOT_COLUMNS)
            old = self.snapshot.read(batch_id, buckets)
            self.snapshot.write(LIB.replace_snapshot(old, fresh, newer.select("account_id")), batch_id, buckets)
            picks = newer.select("account_id", F.col("_p.fetched_at").alias("fetched_at"), F.col("_p.payload_id").alias("payload_id"))
            self.chosen.write(chosen.join(picks, "account_id", "left_anti").unionByName(picks), batch_id, buckets)
        finally:
            newer.unpersist()


def start_snapshot_stream(source: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    spark = source.sparkSession
    writer = source.writeStream.foreachBatch(SnapshotStream(spark, out_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    return SnapshotStream(spark, out_dir).snapshot.read(1 << 62).select(*LIB.SNAPSHOT_COLUMNS)
