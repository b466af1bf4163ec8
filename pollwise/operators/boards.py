"""Ranked boards: page parsing, daily slices and repository trending statistics.

A board is one ``(spoken_language, language)`` filter of the ranked page; a
slice is one board on one UTC day.  Landed pages are parsed into cards, a
slice is replaced by the cards of its newest accepted page, and lifetime
statistics per repository are merged from all accepted cards.  Which card
is first or latest is decided by ``(fetched_at, page_id, sort_index)``,
never by arrival.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pollwise.functions.html_cards import read_cards
from pollwise.functions.payload import http_ok
from pollwise.operators.repositories import REPOSITORY_COLUMNS

SLICE = ["spoken_language", "language", "date"]
CARD_ORDER = ["fetched_at", "page_id", "sort_index"]

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("spoken_language", T.StringType()),
        T.StructField("board_language", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("sort_index", T.IntegerType()),
        T.StructField("repository_name", T.StringType()),
        T.StructField("repo_language", T.StringType()),
        T.StructField("star_num", T.LongType()),
        T.StructField("fork_num", T.LongType()),
        T.StructField("repo_star_today", T.LongType()),
    ]
)
_META = ["page_id", "spoken_language", "board_language", "fetched_at"]
_CARD_FIELDS = ["sort_index", "repository_name", "repo_language", "star_num", "fork_num", "repo_star_today"]


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for meta, html in zip(batch[_META].itertuples(index=False, name=None), batch["html"]):
            reason, cards = read_cards(html)
            if reason is not None:
                rows.append((*meta, reason, None, None, None, None, None, None))
            else:
                rows.extend((*meta, None, *card) for card in cards)
        out = pd.DataFrame.from_records(rows, columns=PARSED_SCHEMA.names)
        yield out.astype({"sort_index": "Int32", "star_num": "Int64", "fork_num": "Int64", "repo_star_today": "Int64"})


def parse_pages(pages: DataFrame) -> DataFrame:
    """Cards of every page with a page-level ``reason`` (NULL when accepted).

    Accepted pages give one row per card; rejected pages one row with the
    reason.  Status is checked JVM-side; only 200 pages reach the Python
    parser, in Arrow batches, where they are read, and every later shuffle
    moves typed card rows, not HTML.
    """
    ok = http_ok("http_status")
    rejected = pages.filter(~ok).select(
        *_META, F.lit("status").alias("reason"), *[F.lit(None).cast(PARSED_SCHEMA[c].dataType).alias(c) for c in _CARD_FIELDS]
    )
    parsed = pages.filter(ok).select(*_META, "html").mapInPandas(_parse_batches, PARSED_SCHEMA)
    return rejected.unionByName(parsed)


def page_rejects(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("page_id", "reason")


def cards(parsed: DataFrame) -> DataFrame:
    """One row per card of every accepted page, dated by the UTC day of the fetch."""
    return parsed.filter(F.col("reason").isNull()).select(
        "page_id", "spoken_language", "board_language", F.to_date("fetched_at").alias("date"), "fetched_at",
        *_CARD_FIELDS,
    )


def newest_slice_cards(card_rows: DataFrame) -> DataFrame:
    """Cards of each slice's newest accepted page (greatest fetched_at, then page id)."""
    keyed = card_rows.withColumnRenamed("board_language", "language")
    chosen = keyed.groupBy(*SLICE).agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    return keyed.join(chosen, SLICE + ["page_id"], "left_semi")


def replacing_rows(card_rows: DataFrame) -> DataFrame:
    """Rank rows of each slice's newest accepted page."""
    return newest_slice_cards(card_rows).select(
        *SLICE, "repository_name", "sort_index",
        F.col("star_num").try_cast("int").alias("repo_star"), F.col("repo_star_today").try_cast("int").alias("repo_star_today"),
    )


def replace_slices(stored: DataFrame, card_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Next daily ranks and the replacing rows.

    Every slice with an accepted page loses all stored rows and takes that
    page's cards; other slices are untouched.
    """
    replacing = replacing_rows(card_rows)
    replaced = replacing.select(*SLICE).distinct()
    kept = stored.join(replaced, SLICE, "left_anti").select(*replacing.columns)
    return kept.unionByName(replacing), replacing


def card_stats(card_rows: DataFrame) -> DataFrame:
    """Per lower-cased name, one aggregate over its cards (partial before the shuffle).

    First and latest cards are kept as min / max of structs led by the card
    order, so stats of different card sets merge with the same aggregate
    (see ``merge_card_stats``).
    """
    return card_rows.groupBy(F.lower("repository_name").alias("_key")).agg(
        F.min(F.struct(*CARD_ORDER, "repository_name", "repo_language")).alias("_first"),
        F.max(F.struct(*CARD_ORDER, "star_num", "fork_num")).alias("_latest"),
        F.min("sort_index").alias("_best"),
        F.min("date").alias("_min_date"),
        F.max("date").alias("_max_date"),
        F.collect_set("date").alias("_dates"),
    )


def merge_card_stats(a: DataFrame, b: DataFrame) -> DataFrame:
    """Stats of the union of two card sets."""
    both = a.unionByName(b)
    return both.groupBy("_key").agg(
        F.min("_first").alias("_first"),
        F.max("_latest").alias("_latest"),
        F.min("_best").alias("_best"),
        F.min("_min_date").alias("_min_date"),
        F.max("_max_date").alias("_max_date"),
        F.array_distinct(F.flatten(F.collect_list("_dates"))).alias("_dates"),
    )


def merge_stats(repos: DataFrame, stats: DataFrame) -> DataFrame:
    """Upsert trending statistics into the repository table.

    Stored rows keep their spelling, language and first day; stars and
    forks take the latest card (NULL if too large for the column); the best rank is a minimum; the last day is
    a maximum; the day counter adds only days after the stored last day, so
    merging the same cards twice changes nothing.
    """
    stored = repos.withColumn("_key", F.lower("name")).withColumn("_stored", F.lit(True))
    # Days after the stored last day are counted in their own step: inside one
    # select, a lambda's reference to last_in_trending would resolve to the
    # new last_in_trending defined alongside it.
    j = stored.join(stats, "_key", "full_outer").withColumn(
        "_new_days",
        F.size(F.filter("_dates", lambda d: F.col("last_in_trending").isNull() | (d > F.col("last_in_trending")))),
    )
    has_cards = F.col("_first").isNotNull()
    is_stored = F.coalesce(F.col("_stored"), F.lit(False))
    new_days = F.col("_new_days")
    merged = {
        "name": F.when(is_stored, F.col("name")).otherwise(F.col("_first.repository_name")),
        "language": F.when(is_stored, F.col("language")).otherwise(F.col("_first.repo_language")),
        "fork_num": F.when(has_cards, F.col("_latest.fork_num").try_cast("int")).otherwise(F.col("fork_num")),
        "star_num": F.when(has_cards, F.col("_latest.star_num").try_cast("int")).otherwise(F.col("star_num")),
        "first_in_trending": F.when(is_stored, F.col("first_in_trending")).otherwise(F.col("_min_date")),
        "top_in_trending": F.least(F.col("top_in_trending"), F.col("_best")),
        "last_in_trending": F.greatest(F.col("last_in_trending"), F.col("_max_date")),
        "in_trending_time": F.when(
            is_stored,
            F.col("in_trending_time") + F.when(has_cards, new_days).otherwise(F.lit(0)),
        ).otherwise(F.size("_dates")),
    }
    return j.select(*[(merged[c] if c in merged else F.col(c)).cast(repos.schema[c].dataType).alias(c) for c in REPOSITORY_COLUMNS])


def lifetime_stats(ranks: DataFrame) -> DataFrame:
    """Per lower-cased name, statistics recomputed from the whole rank history.

    Two aggregates: per (name, day) then per name, so distinct days are
    counted without expanding every row, and both levels combine partially
    before their shuffle.
    """
    order = F.struct("date", "spoken_language", "language", "sort_index")
    per_day = ranks.groupBy(F.lower("repository_name").alias("_key"), "date").agg(
        F.min_by("repository_name", order).alias("_first_name"),
        F.min(order).alias("_first_order"),
        F.max_by("repo_star", order).alias("_last_star"),
        F.max(order).alias("_last_order"),
        F.min("sort_index").alias("_best"),
    )
    agg = per_day.groupBy("_key").agg(
        F.min_by("_first_name", "_first_order").alias("repository_name"),
        F.min("date").alias("first_in_trending"),
        F.max("date").alias("last_in_trending"),
        F.min("_best").alias("top_in_trending"),
        F.count(F.lit(1)).alias("in_trending_time"),
        F.max_by("_last_star", "_last_order").alias("repo_star"),
    )
    return agg.drop("_key")


#: Default address of the ranked page (a parameter of ``board_url``).
BOARD_BASE_URL = "https://trending.example.test/trending"


def board_url(spoken_language, language, base: str = BOARD_BASE_URL):
    """Address of one board: ``'any'`` omits the language path segment or the spoken-language parameter."""
    path = F.when(language == "any", F.lit(base)).otherwise(F.concat(F.lit(base + "/"), language))
    return F.when(spoken_language == "any", path).otherwise(F.concat(path, F.lit("?spoken_language_code="), spoken_language))


def board_grid(spark, spoken_languages: list[str], languages: list[str]) -> DataFrame:
    """Every spoken language with every language, numbered in input order (``board_seq`` from 1).

    Built from the two parameter lists inside one row, so its size is the
    product of the lists' lengths and needs no join.
    """
    one = spark.range(1).select(
        F.posexplode(F.array(*[F.lit(s) for s in spoken_languages])).alias("_i", "spoken_language")
    )
    grid = one.select("_i", "spoken_language", F.posexplode(F.array(*[F.lit(x) for x in languages])).alias("_j", "language"))
    return grid.select(
        (F.col("_i") * len(languages) + F.col("_j") + 1).cast("int").alias("board_seq"), "spoken_language", "language",
        board_url(F.col("spoken_language"), F.col("language")).alias("url"),
    )


#: Languages that lead the polling order; the others follow by name.
LEADING_LANGUAGES = ("any", "javascript", "typescript", "java", "go", "python")


def _in_order(values, leading: tuple[str, ...]):
    """A set of names as an array: the leading ones first, in their order, then the rest by code point."""
    front = F.filter(F.array(*[F.lit(x) for x in leading]), lambda x: F.array_contains(values, x))
    return F.concat(front, F.array_sort(F.array_except(values, front)))


def grid_coverage(pages: DataFrame, ranks: DataFrame, card_rows: DataFrame, base: str = BOARD_BASE_URL) -> DataFrame:
    """Every spoken language with every language on every day, with its landed pages and its ranks.

    The names and the span of days come from one aggregate, whose single row
    unfolds into the grid. ``ranks`` are the stored ones; a slice with an
    accepted page counts that page's cards instead.
    """
    fetched = pages.select("spoken_language", F.col("board_language").alias("language"), F.to_date("fetched_at").alias("date"))
    seen = fetched.unionByName(ranks.select(*SLICE)).agg(
        F.collect_set("spoken_language").alias("_spoken"), F.collect_set("language").alias("_languages"), F.min("date").alias("_from"), F.max("date").alias("_to")
    )
    spoken = seen.select("_languages", "_from", "_to", F.posexplode(_in_order(F.col("_spoken"), ("any",))).alias("_i", "spoken_language"))
    languages = _in_order(F.col("_languages"), LEADING_LANGUAGES)
    pairs = spoken.select("*", F.posexplode(languages).alias("_j", "language")).select(
        (F.col("_i") * F.size("_languages") + F.col("_j") + 1).cast("int").alias("board_seq"), "spoken_language", "language", "_from", "_to"
    )
    days = pairs.repartition("spoken_language", "language").withColumn("date", F.explode(F.sequence("_from", "_to")))
    polled = fetched.groupBy(*SLICE).agg(F.count(F.lit(1)).alias("pages"))
    stored = ranks.groupBy(*SLICE).agg(F.count(F.lit(1)).alias("_stored"))
    replaced = newest_slice_cards(card_rows).groupBy(*SLICE).agg(F.count(F.lit(1)).alias("_new"))
    counts = polled.join(stored, SLICE, "full_outer").join(replaced, SLICE, "full_outer")
    return days.join(counts, SLICE, "left").select(
        "board_seq", *SLICE, board_url(F.col("spoken_language"), F.col("language"), base).alias("url"),
        F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"), F.coalesce("_new", "_stored", F.lit(0)).cast("bigint").alias("ranks"),
    )


def board_requests(boards: DataFrame, base: str = BOARD_BASE_URL) -> DataFrame:
    """Distinct boards with their fetch address, numbered in (spoken, language) order.

    The numbering window runs over the distinct boards only (one row per
    board filter pair, a handful per spoken language).
    """
    distinct = boards.filter(F.col("spoken_language").isNotNull() & F.col("language").isNotNull()).distinct()
    w = Window.orderBy("spoken_language", "language")
    return distinct.select(
        F.row_number().over(w).cast("int").alias("board_seq"), "spoken_language", "language",
        board_url(F.col("spoken_language"), F.col("language"), base).alias("url"),
    )
