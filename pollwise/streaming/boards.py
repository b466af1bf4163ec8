"""Keep board-day ranks and repository statistics current as pages land.

Each micro-batch of landed pages is parsed; a slice is rewritten only when
the batch holds a newer accepted page for it (by fetch time, then page id)
than the one already applied, and per-repository card statistics are merged
as min / max aggregates.  Neither depends on arrival order, so late or
replayed pages cannot move stars, forks or the last day backward, and a day
is counted once however many pages list it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pollwise.operators import boards as B
from pollwise.operators.repositories import REPOSITORY_COLUMNS
from pollwise.session import configure
from pollwise.sources.tables import SCHEMAS
from pollwise.streaming.log import KEY, ChangeLog
from pollwise.streaming.state import BucketedState, batch_partition

RANK_COLUMNS = tuple(SCHEMAS["daily_ranks"].names)
_STATS_SCHEMA = (
    "_key string, _first struct<fetched_at: timestamp, page_id: bigint, sort_index: int, repository_name: string, "
    "repo_language: string>, _latest struct<fetched_at: timestamp, page_id: bigint, sort_index: int, star_num: bigint, "
    "fork_num: bigint>, _best int, _min_date date, _max_date date, _dates array<date>"
)

_SLICE_SCHEMA = "spoken_language string, language string, date date, fetched_at timestamp, page_id bigint, _slice string"


_RANKS_SCHEMA = (
    "spoken_language string, language string, date date, "
    "_ranks array<struct<repository_name: string, sort_index: int, repo_star: int, repo_star_today: int>>"
)


def _slice_key() -> F.Column:
    """One text key per board-day slice, for bucketing the applied-page state."""
    return F.to_json(F.struct(*B.SLICE))


def _by_slice(ranks: DataFrame) -> DataFrame:
    """One row per slice with all its ranks."""
    rows = F.collect_list(F.struct(*[c for c in RANK_COLUMNS if c not in B.SLICE]))
    return ranks.groupBy(*B.SLICE).agg(rows.alias("_ranks")).withColumn(KEY, _slice_key())


class TrendingStream:
    """foreachBatch logic of the board stream, seeded from the stored tables."""

    def __init__(self, spark: SparkSession, stored_ranks: DataFrame, stored_repos: DataFrame, out_dir: str):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.stored_ranks = stored_ranks
        self.ranks = ranks_log(spark, self.out)
        self.stored_repos = stored_repos
        self.stats = BucketedState(
            spark, f"{self.out}/state/card_stats", "_key", _STATS_SCHEMA, lambda: spark.createDataFrame([], _STATS_SCHEMA)
        )
        self.slices = BucketedState(
            spark, f"{self.out}/state/slices", "_slice", _SLICE_SCHEMA, lambda: spark.createDataFrame([], _SLICE_SCHEMA)
        )
        self.repos = repositories_state(spark, stored_repos, self.out)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        configure(batch.sparkSession)
        parsed = B.parse_pages(batch).persist()
        try:
            batch_partition(B.page_rejects(parsed), f"{self.out}/rejects", batch_id)
            card_rows = B.cards(parsed)
            self._replace_newer_slices(card_rows, batch_id)
            batch_stats = B.card_stats(card_rows).persist()
            buckets = self.stats.touched(batch_stats.select("_key"))
            stats = B.merge_card_stats(self.stats.read(batch_id, buckets), batch_stats)
            self.stats.write(stats, batch_id, buckets)
            stored = self.stored_repos.filter(self.stats.bucket_of(F.lower("name")).isin(buckets))
            merged = B.merge_stats(stored, self.stats.read(batch_id + 1, buckets))
            self.repos.write(merged.withColumn("_key", F.lower("name")), batch_id, buckets)
            batch_stats.unpersist()
        finally:
            parsed.unpersist()

    def _replace_newer_slices(self, card_rows: DataFrame, batch_id: int) -> None:
        newest = B.newest_slice_cards(card_rows).withColumn("_slice", _slice_key())
        picks = newest.select("_slice", *B.SLICE, "fetched_at", "page_id").distinct().persist()
        buckets = self.slices.touched(picks.select("_slice"))
        applied = self.slices.read(batch_id, buckets).drop("_slice")
        newer = picks.join(
            applied.withColumnRenamed("fetched_at", "_at").withColumnRenamed("page_id", "_pid"), B.SLICE, "left"
        ).filter(F.col("_pid").isNull() | (F.struct("fetched_at", "page_id") > F.struct("_at", "_pid"))).select(
            *B.SLICE, "fetched_at", "page_id"
        )
        replacing = newest.join(newer.select(*B.SLICE, "page_id"), B.SLICE + ["page_id"], "left_semi").select(
            *B.SLICE, "repository_name", "sort_index",
            F.col("star_num").try_cast("int").alias("repo_star"), F.col("repo_star_today").try_cast("int").alias("repo_star_today"),
        )
        if not self.ranks.is_merged():  # the first batch, or seeding was interrupted
            self.ranks.append(_by_slice(self.stored_ranks), -1)
        self.ranks.append(_by_slice(replacing), batch_id)
        kept = applied.join(newer, B.SLICE, "left_anti").unionByName(newer)
        self.slices.write(kept.withColumn("_slice", _slice_key()), batch_id, buckets)
        picks.unpersist()


def start_trending_stream(
    source: DataFrame, stored_ranks: DataFrame, stored_repos: DataFrame, out_dir: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    handler = TrendingStream(source.sparkSession, stored_ranks, stored_repos, out_dir)
    writer = source.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def repositories_state(spark: SparkSession, stored_repos: DataFrame, out_dir: str) -> BucketedState:
    """The stream's repository table, bucketed by lower-cased name and seeded from the stored table."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stored_repos.schema.fields) + ", _key string"
    return BucketedState(
        spark, f"{out_dir.rstrip('/')}/state/repositories", "_key", schema,
        lambda: stored_repos.withColumn("_key", F.lower("name")),
    )


def current_repositories(spark: SparkSession, stored_repos: DataFrame, out_dir: str) -> DataFrame:
    return repositories_state(spark, stored_repos, out_dir).read(1 << 62).select(*REPOSITORY_COLUMNS)


def ranks_log(spark: SparkSession, out_dir: str) -> ChangeLog:
    """The stream's daily ranks, one row per slice, so that the number of files doesn't grow with the slices."""
    return ChangeLog(spark, f"{out_dir.rstrip('/')}/daily_ranks", _RANKS_SCHEMA)


def current_ranks(spark: SparkSession, out_dir: str) -> DataFrame:
    return ranks_log(spark, out_dir).newest().select(*B.SLICE, F.inline("_ranks")).select(*RANK_COLUMNS)
