"""The whole repository job on a lasting store: boards, details, deletion marks and summaries.

The store below ``out_dir`` holds ``daily_ranks`` and ``repositories``, which
the first run creates. Every run also leaves what it could not use in
``rejects`` and what a model still has to summarise in ``summary_requests``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.operators import boards as B
from pollwise.operators import repositories as RP
from pollwise.plans import query
from pollwise.session import run_folder
from pollwise.sources import sinks
from pollwise.sources.stores import StoredSlices, StoredTable
from pollwise.sources.tables import read_table


def apply_landed(spark: SparkSession, store: str, pages: DataFrame, payloads: DataFrame, replies: DataFrame) -> DataFrame:
    """Bring the store up to date with landed pages, detail responses and model replies.

    Pages come first, so that details and summaries also reach the
    repositories they name for the first time. Applying the same input again
    changes nothing. Returns the repositories.
    """
    run = f"{store}/runs/{uuid.uuid4().hex[:12]}"
    ranks, repositories = StoredSlices(spark, store, "daily_ranks", B.SLICE), StoredTable(spark, store, "repositories")

    sinks.write_table(B.parse_pages(pages), f"{run}/pages")
    parsed = spark.read.parquet(f"{run}/pages")
    cards = B.cards(parsed)
    ranks.replace(B.replacing_rows(cards))
    sinks.write_table(B.merge_stats(repositories.read(), B.card_stats(cards)), f"{run}/ranked")
    ranked = spark.read.parquet(f"{run}/ranked")

    with sinks.reused(RP.parse_details(payloads)) as details:
        updates = RP.detail_updates(details)
        changes = RP.refresh_updates(updates, RP.marks_of(details), RP.completion_texts(replies))
        repositories.replace(RP.apply_refresh(ranked, changes))
        rejects = B.page_rejects(parsed).select(F.lit("board_pages").alias("source"), F.col("page_id").alias("id"), "reason").unionByName(
            RP.detail_rejects(details).select(F.lit("repo_payloads").alias("source"), F.col("payload_id").alias("id"), "reason")
        )
        sinks.write_table(rejects, f"{run}/rejects")
        stored = repositories.read()
        known = updates.join(stored.select(RP.name_key(F.col("name")).alias("_key")), RP.name_key(updates["name"]) == F.col("_key"), "left_semi")
        sinks.write_table(RP.summary_requests(RP.needs_summary(known, stored)), f"{run}/summary_requests")
    return repositories.read()


@query
def fresh_store_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: build ranks and repositories from nothing but landed pages, responses and replies."""
    landed = [read_table(spark, tables_dir, name) for name in ("board_pages", "repo_payloads", "summary_replies")]
    return apply_landed(spark, out_dir or run_folder(spark, "repositories"), *landed)
