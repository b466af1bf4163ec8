"""Reports over the stored daily rank history.

Repository names are compared case-insensitively (``repository_key`` is the
lower-cased name).  Every window here is partitioned by one repository or
one board-day, so its size is bounded by the number of days in the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollwise.operators import sketches
from pollwise.operators.components import connected_components

BOARD = ["spoken_language", "language"]
_ORDER = ["date", "spoken_language", "language", "sort_index"]


def _keyed(ranks: DataFrame) -> DataFrame:
    return ranks.withColumn("repository_key", F.lower("repository_name"))


def star_velocity(ranks: DataFrame) -> DataFrame:
    daily = _keyed(ranks).groupBy("repository_key", "date").agg(F.max(F.col("repo_star").cast("bigint")).alias("repo_star"))
    w = Window.partitionBy("repository_key").orderBy("date")
    prev = daily.withColumn("prev_date", F.lag("date").over(w)).withColumn("_prev_star", F.lag("repo_star").over(w))
    gained = F.col("repo_star") - F.col("_prev_star")
    return prev.select(
        "repository_key", "date", "repo_star", "prev_date",
        F.when(F.col("prev_date").isNotNull(), gained).alias("stars_gained"),
        F.when(F.col("prev_date").isNotNull(), gained / F.datediff("date", "prev_date")).alias("per_day"),
    )


def board_overlap(ranks: DataFrame) -> DataFrame:
    per_board = _keyed(ranks).groupBy("date", "repository_key", *BOARD).agg(F.min("sort_index").alias("_best"))
    agg = per_board.groupBy("date", "repository_key").agg(
        F.count(F.lit(1)).alias("boards"), F.min("_best").alias("best_rank")
    )
    return agg.filter(F.col("boards") >= 2)


def language_share(ranks: DataFrame, repos: DataFrame) -> DataFrame:
    """Daily share of unfiltered-board listings by displayed language."""
    listed = _keyed(ranks.filter(F.col("language") == "any")).select("date", "repository_key")
    shown = repos.select(F.lower("name").alias("repository_key"), F.col("language").alias("_shown"))
    joined = listed.join(shown, "repository_key", "left")
    lang = F.when(F.coalesce(F.col("_shown"), F.lit("")) == "", F.lit("unknown")).otherwise(F.col("_shown"))
    counts = joined.groupBy("date", lang.alias("language")).agg(F.count(F.lit(1)).alias("cards"))
    # The per-day total is a window over the already aggregated (date, language) rows.
    return counts.withColumn("share", F.col("cards") / F.sum("cards").over(Window.partitionBy("date")))


def _first_spelling(ranks: DataFrame) -> DataFrame:
    return _keyed(ranks).groupBy("repository_key").agg(
        F.min_by("repository_name", F.struct(*_ORDER)).alias("repository_name")
    )


def trending_streaks(ranks: DataFrame) -> DataFrame:
    """Maximal runs of consecutive listed days per repository (gaps and islands)."""
    days = _keyed(ranks).select("repository_key", "date").distinct()
    w = Window.partitionBy("repository_key").orderBy("date")
    islands = days.withColumn("_island", F.date_sub("date", F.row_number().over(w).cast("int")))
    runs = islands.groupBy("repository_key", "_island").agg(
        F.min("date").alias("streak_start"), F.max("date").alias("streak_end"), F.count(F.lit(1)).cast("int").alias("days")
    )
    return runs.join(_first_spelling(ranks), "repository_key").select("repository_name", "streak_start", "streak_end", "days")


def rank_movement(ranks: DataFrame) -> DataFrame:
    keyed = _keyed(ranks)
    best = keyed.groupBy(*BOARD, "repository_key", "date").agg(F.min("sort_index").alias("prev_sort_index"))
    shifted = best.withColumn("date", F.date_add("date", 1))
    joined = keyed.join(shifted, BOARD + ["repository_key", "date"], "left")
    return joined.select(
        *BOARD, "date", "sort_index", "repository_name", "prev_sort_index",
        (F.col("prev_sort_index") - F.col("sort_index")).alias("rank_change"),
    )


def new_entrants_daily(ranks: DataFrame) -> DataFrame:
    keyed = _keyed(ranks)
    ranked = keyed.groupBy(*BOARD, "date").agg(F.count(F.lit(1)).alias("ranked"))
    names = keyed.select(*BOARD, "date", "repository_key").distinct()
    board_first = names.groupBy(*BOARD, "repository_key").agg(F.min("date").alias("_board_first"))
    overall_first = names.groupBy("repository_key").agg(F.min("date").alias("_first"))
    flagged = names.join(board_first, BOARD + ["repository_key"]).join(overall_first, "repository_key")
    counts = flagged.groupBy(*BOARD, "date").agg(
        F.count(F.when(F.col("_board_first") == F.col("date"), True)).alias("new_to_board"),
        F.count(F.when(F.col("_first") == F.col("date"), True)).alias("new_overall"),
    )
    return ranked.join(counts, BOARD + ["date"]).select(*BOARD, "date", "ranked", "new_to_board", "new_overall")


def cotrending_components(ranks: DataFrame, top: int = 3) -> DataFrame:
    """Connected clusters of repositories that shared the top of a board-day.

    Each repository is linked to the least one of its board-day, so the links
    grow with the listings and no pairs are made.
    """
    listed = _keyed(ranks.filter(F.col("sort_index") <= top)).select("repository_key", *BOARD, "date").distinct()
    least = listed.groupBy(*BOARD, "date").agg(F.min("repository_key").alias("b"))
    labels = connected_components(listed.join(least, [*BOARD, "date"]).select(F.col("repository_key").alias("a"), "b"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("repository_key"), "component", "component_size")


def approx_distinct_trending(ranks: DataFrame) -> DataFrame:
    rows = _keyed(ranks).select(*BOARD, F.trunc("date", "month").alias("month"), "repository_key")
    est = sketches.distinct_estimate(rows, [*BOARD, "month"], "repository_key")
    return est.select(*BOARD, "month", F.col("estimate").alias("distinct_repositories"), "listings")


def star_history(counts: DataFrame) -> DataFrame:
    """Star counts seen at any time (name, at, star_num) as one curve per lower-cased name: each day's last count.

    Of counts seen at the same time, the greatest one stands.
    """
    known = counts.filter(F.col("star_num").isNotNull())
    last = known.groupBy(F.lower("name").alias("name"), F.to_date("at").alias("date")).agg(F.max(F.struct("at", "star_num")).alias("_last"))
    return last.select("name", "date", F.col("_last.star_num").alias("star_num"))
