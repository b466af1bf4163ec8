"""Ranked boards: card extraction, slice replacement and trending statistics.

``trending_run`` is the job: it validates landed pages, replaces each
board-day slice of the stored ranks by its newest accepted page (writing
only those partitions), and merges lifetime statistics into the repository
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.operators import board_reports as BR
from pollwise.operators import boards as B
from pollwise.operators import repositories as RP
from pollwise.operators.repositories import REPOSITORY_COLUMNS
from pollwise.plans import query
from pollwise.session import run_folder
from pollwise.sources import sinks
from pollwise.sources.tables import SCHEMAS, read_path, read_table

RANK_COLUMNS = tuple(SCHEMAS["daily_ranks"].names)


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.parse_pages(read_table(spark, tables_dir, "board_pages"))


def _ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_ranks")


@query
def extract_board_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per repository card of every accepted page."""
    return B.cards(_parsed(spark, tables_dir))


@query
def board_page_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages that cannot be used, with the reason."""
    return B.page_rejects(_parsed(spark, tables_dir))


def write_rank_slices(spark: SparkSession, stored: DataFrame, replacing: DataFrame, store: str) -> DataFrame:
    """Seed the partitioned rank store once, then overwrite only the replaced slices.

    Rewriting the same slices again leaves the same table.
    """
    sinks.replace_slices(stored.select(*RANK_COLUMNS), replacing.select(*RANK_COLUMNS), store, B.SLICE)
    return read_path(spark, store, "daily_ranks").select(*RANK_COLUMNS)


@query
def replace_rank_slices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Next daily ranks: each slice with an accepted page takes its newest page's cards.

    Writes only the replaced slices into a partitioned rank store and
    returns the whole stored table read back.
    """
    out = out_dir or run_folder(spark, "rank_slices")
    _, replacing = B.replace_slices(_ranks(spark, tables_dir), B.cards(_parsed(spark, tables_dir)))
    return write_rank_slices(spark, _ranks(spark, tables_dir), replacing, f"{out}/daily_ranks")


@query
def merge_trending_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repository table with trending statistics merged from all accepted cards."""
    stats = B.card_stats(B.cards(_parsed(spark, tables_dir)))
    return B.merge_stats(read_table(spark, tables_dir, "repositories"), stats)


@query
def trending_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: validate pages, replace board-day slices, merge repository statistics.

    Writes ``rejects`` (unusable pages with the reason), the partitioned
    ``daily_ranks`` store (only replaced slices are rewritten) and the next
    ``repositories`` table; returns the repositories read back.  Pages are
    parsed once and the parse is written, so the HTML is read a single time.
    """
    out = out_dir or run_folder(spark, "trending_run")
    sinks.write_table(_parsed(spark, tables_dir), f"{out}/parsed_pages")
    parsed = spark.read.parquet(f"{out}/parsed_pages")
    sinks.write_table(B.page_rejects(parsed), f"{out}/rejects")
    card_rows = B.cards(parsed)
    _, replacing = B.replace_slices(_ranks(spark, tables_dir), card_rows)
    write_rank_slices(spark, _ranks(spark, tables_dir), replacing, f"{out}/daily_ranks")
    merged = B.merge_stats(read_table(spark, tables_dir, "repositories"), B.card_stats(card_rows))
    sinks.write_table(merged, f"{out}/repositories")
    return sinks.read_back(spark, f"{out}/repositories", REPOSITORY_COLUMNS)


@query
def lifetime_trending_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository, statistics recomputed from the whole rank history."""
    return B.lifetime_stats(_ranks(spark, tables_dir))


@query
def star_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stars gained per day between consecutive listed days of each repository."""
    return BR.star_velocity(_ranks(spark, tables_dir))


@query
def board_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories listed on two or more boards on the same day, with their best rank."""
    return BR.board_overlap(_ranks(spark, tables_dir))


@query
def language_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of unfiltered-board listings by displayed programming language."""
    return BR.language_share(_ranks(spark, tables_dir), read_table(spark, tables_dir, "repositories"))


@query
def trending_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive days on which each repository was listed on any board."""
    return BR.trending_streaks(_ranks(spark, tables_dir))


@query
def rank_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day rank change of each listed repository on each board."""
    return BR.rank_movement(_ranks(spark, tables_dir))


@query
def new_entrants_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per board and day, repositories new to that board and new to all boards."""
    return BR.new_entrants_daily(_ranks(spark, tables_dir))


@query
def cotrending_components(spark: SparkSession, tables_dir: str, top: int = 3) -> DataFrame:
    """Clusters of repositories that shared the top of a board on the same day."""
    return BR.cotrending_components(_ranks(spark, tables_dir), top)


@query
def approx_distinct_trending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct repositories per board and month (exact below 100), with listings."""
    return BR.approx_distinct_trending(_ranks(spark, tables_dir))


@query
def board_grid_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polling grid of all boards, known or not yet polled, with each day's landed pages and ranks."""
    pages = read_table(spark, tables_dir, "board_pages")
    return B.grid_coverage(pages, _ranks(spark, tables_dir), B.cards(B.parse_pages(pages)))


@query
def repository_star_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each repository's last known stars per day, from ranks, board pages and detail responses."""
    ranks = _ranks(spark, tables_dir).select(F.col("repository_name").alias("name"), F.col("date").cast("timestamp").alias("at"), F.col("repo_star").cast("bigint").alias("star_num"))
    cards = B.cards(_parsed(spark, tables_dir)).select(F.col("repository_name").alias("name"), F.col("fetched_at").alias("at"), "star_num")
    details = RP.detail_updates(RP.parse_details(read_table(spark, tables_dir, "repo_payloads")))
    return BR.star_history(ranks.unionByName(cards).unionByName(details.select("name", F.col("fetched_at").alias("at"), "star_num")))


@query
def board_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address to fetch for every board seen in the stored ranks or landed pages.

    Boards are numbered in (spoken language, language) order; ``'any'``
    omits the language path segment or the spoken-language parameter.
    """
    ranks = _ranks(spark, tables_dir).select("spoken_language", "language")
    pages = read_table(spark, tables_dir, "board_pages").select(
        "spoken_language", F.col("board_language").alias("language")
    )
    return B.board_requests(ranks.unionByName(pages))
