"""Repository refresh: due rows, landed details, soft deletes and summaries.

``refresh_run`` is the job: it applies every landed detail, deletion and
summary to the stored repository table and writes the next table, the
rejected responses and the summary requests still needed.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.functions import time as TM
from pollwise.operators import enrichment as EN
from pollwise.operators import repositories as RP
from pollwise.plans import query
from pollwise.session import run_folder
from pollwise.sources import sinks
from pollwise.sources.tables import read_table

#: Default base address of the repository detail API.
DEFAULT_API_BASE = "https://api.example.test"


def _repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "repositories")


def _details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.parse_details(read_table(spark, tables_dir, "repo_payloads"))


@query
def refresh_candidates(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Stored repositories due for a detail refresh."""
    return RP.refresh_candidates(_repos(spark, tables_dir), TM.as_timestamp(as_of))


@query
def detail_requests(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, api_base: str = DEFAULT_API_BASE
) -> DataFrame:
    """Metadata and README addresses for every repository due for refresh."""
    return RP.detail_requests(RP.refresh_candidates(_repos(spark, tables_dir), TM.as_timestamp(as_of)), api_base)


@query
def parse_repo_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed detail update per usable metadata response."""
    return RP.detail_updates(_details(spark, tables_dir))


@query
def repository_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each repository's details, deletions included, with the time it held."""
    return RP.versions(_details(spark, tables_dir))


@query
def repo_detail_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata responses that yield no detail update, with the reason."""
    return RP.detail_rejects(_details(spark, tables_dir))


@query
def apply_repo_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored repositories with the newest usable details applied."""
    return RP.apply_details(_repos(spark, tables_dir), RP.detail_updates(_details(spark, tables_dir)))


@query
def mark_deleted_repositories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored repository's next ``delete_time`` after landed deletion marks."""
    marks = RP.deletion_marks(read_table(spark, tables_dir, "repo_payloads"))
    return RP.mark_deleted(_repos(spark, tables_dir), marks).select("name", "delete_time")


@query
def needs_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refreshed repositories still needing a generated summary."""
    return RP.needs_summary(RP.detail_updates(_details(spark, tables_dir)), _repos(spark, tables_dir)).select(
        "payload_id", "name"
    )


@query
def summary_requests(spark: SparkSession, tables_dir: str, system_message: str = RP.SYSTEM_MESSAGE) -> DataFrame:
    """Model request text for every repository needing a summary."""
    needing = RP.needs_summary(RP.detail_updates(_details(spark, tables_dir)), _repos(spark, tables_dir))
    return RP.summary_requests(needing, system_message)


@query
def completion_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generated text, or a failure, of every landed model reply."""
    return RP.completion_texts(read_table(spark, tables_dir, "summary_replies"))


@query
def apply_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored repository's next ``ai_summary``."""
    texts = RP.completion_texts(read_table(spark, tables_dir, "summary_replies"))
    return RP.apply_summaries(_repos(spark, tables_dir), texts).select("name", "ai_summary")


def next_repositories(spark: SparkSession, tables_dir: str, details: DataFrame | None = None) -> DataFrame:
    """Stored repositories with details, deletions and summaries applied.

    The three updates touch disjoint columns and each reads the stored
    table, so they are reduced per name, combined, and joined to the stored
    table once.
    """
    details = details if details is not None else _details(spark, tables_dir)
    texts = RP.completion_texts(read_table(spark, tables_dir, "summary_replies"))
    changes = RP.refresh_updates(RP.detail_updates(details), RP.marks_of(details), texts)
    return RP.apply_refresh(_repos(spark, tables_dir), changes)


@query
def refresh_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: apply landed details, deletions and summaries to the repository table.

    Writes ``rejects`` (metadata responses that give no update, with the
    reason), ``repositories`` (the next table state, never inserting rows)
    and ``summary_requests`` (requests for rows that still need a summary),
    and returns the next repositories read back.
    """
    out = out_dir or run_folder(spark, "refresh_run")
    with sinks.reused(_details(spark, tables_dir)) as details:
        sinks.write_table(RP.detail_rejects(details), f"{out}/rejects")
        sinks.write_table(next_repositories(spark, tables_dir, details), f"{out}/repositories")
        needing = RP.needs_summary(RP.detail_updates(details), _repos(spark, tables_dir))
        sinks.write_table(RP.summary_requests(needing), f"{out}/summary_requests")
    return sinks.read_back(spark, f"{out}/repositories", RP.REPOSITORY_COLUMNS)


@query
def stale_repositories(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Live repositories never refreshed or refreshed longer ago than the age limit."""
    return RP.stale(_repos(spark, tables_dir), TM.as_timestamp(as_of))


@query
def license_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored repositories and soft-deleted ones per licence."""
    return RP.license_distribution(_repos(spark, tables_dir))


@query
def summary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories with a generated summary per month of first trending."""
    return RP.summary_coverage(_repos(spark, tables_dir))


@query
def deleted_but_trending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Soft-deleted repositories still listed on a board after their deletion day."""
    return RP.deleted_but_trending(_repos(spark, tables_dir), read_table(spark, tables_dir, "daily_ranks"))


@query
def stored_table_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation counts of the stored tables' keys, required fields and column lengths."""
    return RP.stored_table_checks(_repos(spark, tables_dir), read_table(spark, tables_dir, "daily_ranks"))


def replay_landed(batch: pd.DataFrame) -> pd.DataFrame:
    """A resolver that answers from the newest landed response of each kind.

    Lets the enrichment path run as a dry run or a backfill over what has
    already landed; a request with nothing landed fails on its own row.
    """
    is_repo = batch["kind"] == "repo"
    status = batch["landed_repo_status"].where(is_repo, batch["landed_readme_status"])
    body = batch["landed_repo_body"].where(is_repo, batch["landed_readme_body"])
    if status.isna().any():
        raise LookupError("no landed response for " + ", ".join(batch.loc[status.isna(), "name"].astype(str)))
    return pd.DataFrame({"http_status": status.astype("int32"), "body": body})


def _newest_landed(payloads: DataFrame, kind: str) -> DataFrame:
    rows = payloads.filter(F.col("kind") == kind)
    newest = rows.groupBy(F.lower("repo_name").alias("_key")).agg(
        F.max_by(F.struct("http_status", "body"), F.struct("fetched_at", "payload_id")).alias("_r")
    )
    return newest.select(
        "_key", F.col("_r.http_status").alias(f"landed_{kind}_status"), F.col("_r.body").alias(f"landed_{kind}_body")
    )


@query
def enrich_repositories(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime | None = None,
    resolver: EN.Resolver | None = None,
    api_base: str = DEFAULT_API_BASE,
) -> DataFrame:
    """Resolve metadata, then README, for every repository due for refresh.

    ``resolver`` is called on Arrow batches of requests; by default the
    newest landed responses are replayed.  Failures are isolated per row in
    the ``error`` column.
    """
    requests = RP.detail_requests(RP.refresh_candidates(_repos(spark, tables_dir), TM.as_timestamp(as_of)), api_base)
    if resolver is None:
        payloads = read_table(spark, tables_dir, "repo_payloads")
        keyed = requests.withColumn("_key", F.lower("name"))
        for kind in ("repo", "readme"):
            keyed = keyed.join(_newest_landed(payloads, kind), "_key", "left")
        requests = keyed.drop("_key")
        resolver = replay_landed
    return EN.enrich_rows(requests, resolver)


@query
def summarize_repositories(
    spark: SparkSession, tables_dir: str, model: EN.Model | None = None, system_message: str = RP.SYSTEM_MESSAGE
) -> DataFrame:
    """Generate a summary for every repository still needing one.

    ``model`` receives Arrow batches of (system_message, user_message) and
    returns one text per row; the default is the model-free extractive
    summary.  Failed rows keep their error and stay due for the next run.
    """
    needing = RP.needs_summary(RP.detail_updates(_details(spark, tables_dir)), _repos(spark, tables_dir))
    return EN.summarize_rows(RP.summary_requests(needing, system_message), model or EN.extractive_summary)
