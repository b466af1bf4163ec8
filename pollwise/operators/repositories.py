"""Repository details, soft deletes and generated summaries.

A refresh lands two responses per repository: metadata and README.  A
metadata response is usable only with its README (the first README fetched
after it and before the next metadata response of the same name), a 200
status, both times in ``yyyy-MM-ddTHH:mm:ssZ`` form, and base64 README
content that decodes to UTF-8.  Any metadata body with a top-level
``message`` marks the repository deleted.  Names match case-insensitively.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollwise.functions import payload as P
from pollwise.functions import text as TX
from pollwise.functions import time as TM

#: Detail columns a usable metadata response overwrites.
DETAIL_COLUMNS = (
    "fork_num", "star_num", "license", "last_updated", "created_at", "readme", "about", "about_link",
    "last_flush_time",
)

REPOSITORY_COLUMNS = (
    "name", "language", "fork_num", "star_num", "license", "last_updated", "created_at", "readme", "about",
    "about_link", "ai_summary", "last_flush_time", "delete_time", "first_in_trending", "top_in_trending",
    "last_in_trending", "in_trending_time",
)

#: Default instruction sent with every summary request.
SYSTEM_MESSAGE = "根据描述和 README 为该项目生成简洁的 100-200 字中文摘要。"
#: README characters (code points) included in a summary request.
README_LIMIT = 2000
#: Refresh age limit in days.
REFRESH_AGE_DAYS = 20

# Canonical base64: whole 4-character groups, padding only at the end.
_BASE64 = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def name_key(c) -> F.Column:
    return TX.lower_key(c)


def decode_readme(content: F.Column) -> F.Column:
    """Base64 README content (whitespace ignored) as strict UTF-8; NULL if invalid."""
    compact = F.regexp_replace(content, r"\s", "")
    binary = F.try_to_binary(compact, F.lit("base64"))
    return F.when(compact.rlike(_BASE64), F.try_validate_utf8(binary.cast("string")))


def parse_details(payloads: DataFrame) -> DataFrame:
    """Every metadata response with its paired README and a reject ``reason``."""
    return pair_responses(parse_responses(payloads))


def parse_responses(payloads: DataFrame) -> DataFrame:
    """Typed fields of every metadata and README response; bodies are read once and left behind."""
    rows = payloads.filter(F.col("kind").isin("repo", "readme"))
    v = P.parse("body")
    parsed = rows.select(
        "payload_id", "kind", "repo_name", "fetched_at", "http_status",
        v.alias("_v"), F.col("body").rlike(r"^\s*\{").alias("_brace"),
    )
    obj = F.col("_v").isNotNull() & F.coalesce(F.col("_brace"), F.lit(False))
    is_repo = F.col("kind") == "repo"
    content = F.when(~is_repo & obj, P.get_string(F.col("_v"), "$.content"))
    pushed = P.get_string(F.col("_v"), "$.pushed_at")
    created = P.get_string(F.col("_v"), "$.created_at")
    return parsed.select(
        "payload_id", "kind", "repo_name", "fetched_at",
        name_key(F.col("repo_name")).alias("_key"),
        P.http_ok("http_status").alias("_status_ok"),
        obj.alias("_obj"),
        (obj & P.has_key(F.col("_v"), "$.message")).alias("_message"),
        F.when(is_repo, TM.iso_utc_epoch(pushed).isNotNull() & TM.iso_utc_epoch(created).isNotNull()).alias("_times_ok"),
        F.when(is_repo, P.get(F.col("_v"), "$.forks_count", "bigint")).alias("fork_num"),
        F.when(is_repo, P.get(F.col("_v"), "$.stargazers_count", "bigint")).alias("star_num"),
        F.when(is_repo, P.get(F.col("_v"), "$.license.name", "string")).alias("license"),
        F.when(is_repo, TM.iso_utc_epoch(pushed)).alias("last_updated"),
        F.when(is_repo, TM.iso_utc_epoch(created)).alias("created_at"),
        F.when(is_repo, P.get(F.col("_v"), "$.description", "string")).alias("about"),
        F.when(is_repo, P.get(F.col("_v"), "$.homepage", "string")).alias("about_link"),
        content.isNotNull().alias("_has_content"),
        decode_readme(content).alias("_readme"),
    )


def pair_responses(fields: DataFrame) -> DataFrame:
    """Metadata responses with the README that follows them, from ``parse_responses``.

    One window per name, ordered by fetch time and id, pairs each metadata row
    with the next row when that is a README.
    """
    w = Window.partitionBy("_key").orderBy("fetched_at", "payload_id")
    nxt = F.lead(F.struct("kind", "_status_ok", "_has_content", "_readme")).over(w)
    paired = fields.withColumn("_next", nxt).filter(F.col("kind") == "repo")
    readme_paired = F.coalesce(F.col("_next.kind") == "readme", F.lit(False))
    reason = (
        F.when(F.col("_message"), F.lit("message"))
        .when(~F.col("_status_ok"), F.lit("status"))
        .when(~F.col("_obj"), F.lit("bad_json"))
        .when(~F.col("_times_ok"), F.lit("bad_time"))
        .when(~readme_paired | ~F.col("_next._status_ok") | ~F.col("_next._has_content"), F.lit("no_readme"))
        .when(F.col("_next._readme").isNull(), F.lit("bad_readme"))
    )
    return paired.select(
        "payload_id", F.col("repo_name").alias("name"), "fetched_at", "fork_num", "star_num", "license",
        "last_updated", "created_at", F.col("_next._readme").alias("readme"), "about", "about_link",
        F.unix_seconds("fetched_at").alias("last_flush_time"), "_message", reason.alias("reason"),
    )


def detail_updates(details: DataFrame) -> DataFrame:
    """Usable detail updates, one per usable metadata response."""
    return details.filter(F.col("reason").isNull()).drop("_message", "reason")


def detail_rejects(details: DataFrame) -> DataFrame:
    return details.filter(F.col("reason").isNotNull()).select("payload_id", F.col("name").alias("repo_name"), "reason")


def _newest_per_name(rows: DataFrame, value_cols: list[str], order_cols: list[str], name_col: str) -> DataFrame:
    """One row per lower-cased name: the values of its newest row (partial max_by)."""
    return rows.groupBy(name_key(F.col(name_col)).alias("_key")).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_new")
    )


def apply_details(repos: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite the nine detail columns from each name's newest update; never insert.

    An incoming NULL overwrites the stored value, so the match flag (not
    ``coalesce``) decides.
    """
    newest = _newest_per_name(updates, list(DETAIL_COLUMNS), ["fetched_at", "payload_id"], "name")
    joined = repos.withColumn("_key", name_key(F.col("name"))).join(newest, "_key", "left")
    matched = F.col("_new").isNotNull()
    out = []
    for c in REPOSITORY_COLUMNS:
        if c in DETAIL_COLUMNS:
            new = F.col(f"_new.{c}")
            if c in ("fork_num", "star_num"):
                new = new.try_cast("int")
            out.append(F.when(matched, new).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def deletion_marks(payloads: DataFrame) -> DataFrame:
    """Per lower-cased name: epoch seconds of its latest metadata body with a ``message`` key."""
    rows = payloads.filter(F.col("kind") == "repo")
    v = P.parse("body")
    marked = rows.filter(
        F.coalesce(F.col("body").rlike(r"^\s*\{"), F.lit(False)) & v.isNotNull() & P.has_key(v, "$.message")
    )
    return marked.groupBy(name_key(F.col("repo_name")).alias("_key")).agg(
        F.unix_seconds(F.max("fetched_at")).alias("_deleted_at")
    )


def marks_of(details: DataFrame) -> DataFrame:
    """``deletion_marks`` of responses that ``parse_details`` has read already."""
    return details.filter("_message").groupBy(name_key(F.col("name")).alias("_key")).agg(F.unix_seconds(F.max("fetched_at")).alias("_deleted_at"))


VERSION_CONTENT = ("license", "readme", "about", "about_link")


def versions(details: DataFrame) -> DataFrame:
    """Every version of each repository's details with the time it held.

    ``details`` comes from ``parse_details``. Usable updates and marks of
    deletion follow each other by fetch time; a version lasts as long as its
    content stays the same. Contents are compared by digest, so texts are not
    kept in the windows.
    """
    key = name_key(F.col("name"))
    observed = details.filter(F.col("_message") | F.col("reason").isNull())
    content = F.to_json(F.struct(*VERSION_CONTENT))
    digest = F.when(F.col("_message"), "deleted").otherwise(F.sha2(content, 256))
    steps = observed.select("payload_id", key.alias("name"), "fetched_at", F.col("_message").alias("deleted"), digest.alias("_digest"))
    w = Window.partitionBy("name").orderBy("fetched_at", "payload_id")
    changed = steps.withColumn("_before", F.lag("_digest").over(w)).filter(~F.col("_digest").eqNullSafe(F.col("_before")))
    numbered = changed.select(
        "payload_id", "name", F.row_number().over(w).alias("version_no"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(w).alias("valid_to"), "deleted",
    )
    texts = observed.select("payload_id", *[F.when(~F.col("_message"), F.col(c)).alias(c) for c in VERSION_CONTENT])
    return numbered.join(texts, "payload_id").drop("payload_id")


def mark_deleted(repos: DataFrame, marks: DataFrame) -> DataFrame:
    """Soft delete: the latest marking time replaces ``delete_time``; nothing is removed."""
    joined = repos.withColumn("_key", name_key(F.col("name"))).join(marks, "_key", "left")
    return joined.select(
        *[F.coalesce("_deleted_at", "delete_time").alias(c) if c == "delete_time" else F.col(c) for c in repos.columns if c != "_key"]
    )


def refresh_updates(updates: DataFrame, marks: DataFrame, texts: DataFrame) -> DataFrame:
    """All per-name changes of one refresh, one row per lower-cased name.

    Newest detail update, latest deletion mark and newest successful summary
    are each reduced per name first (small frames), then combined, so the
    stored table is joined only once.
    """
    details = _newest_per_name(updates, list(DETAIL_COLUMNS), ["fetched_at", "payload_id"], "name")
    summaries = _newest_per_name(texts.filter("ok"), ["content"], ["requested_at", "reply_id"], "repo_name").select(
        "_key", F.col("_new.content").alias("_summary"), F.lit(True).alias("_has_summary")
    )
    return details.join(marks, "_key", "full_outer").join(summaries, "_key", "full_outer")


def apply_refresh(repos: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored repositories with details, deletion marks and summaries applied in one join."""
    joined = repos.withColumn("_key", name_key(F.col("name"))).join(changes, "_key", "left")
    matched = F.col("_new").isNotNull()
    out = []
    for c in REPOSITORY_COLUMNS:
        if c in DETAIL_COLUMNS:
            new = F.col(f"_new.{c}")
            if c in ("fork_num", "star_num"):
                new = new.try_cast("int")
            out.append(F.when(matched, new).otherwise(F.col(c)).alias(c))
        elif c == "delete_time":
            out.append(F.coalesce("_deleted_at", "delete_time").alias(c))
        elif c == "ai_summary":
            out.append(F.when(F.coalesce("_has_summary", F.lit(False)), F.col("_summary")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def completion_texts(replies: DataFrame) -> DataFrame:
    """The generated text of each reply, stripped; NULL (not ok) when unusable."""
    v = P.parse("body")
    obj = v.isNotNull() & F.coalesce(F.col("body").rlike(r"^\s*\{"), F.lit(False))
    content = F.when(P.http_ok("http_status") & obj, TX.strip(P.get_string(v, "$.choices[0].message.content")))
    return replies.select("reply_id", "repo_name", "requested_at", content.alias("content")).withColumn(
        "ok", F.col("content").isNotNull()
    )


def apply_summaries(repos: DataFrame, texts: DataFrame) -> DataFrame:
    """Each name's newest successful summary replaces ``ai_summary``; failures change nothing."""
    newest = _newest_per_name(texts.filter("ok"), ["content"], ["requested_at", "reply_id"], "repo_name")
    joined = repos.withColumn("_key", name_key(F.col("name"))).join(newest, "_key", "left")
    return joined.select(
        *[
            F.when(F.col("_new").isNotNull(), F.col("_new.content")).otherwise(F.col(c)).alias(c)
            if c == "ai_summary"
            else F.col(c)
            for c in repos.columns
            if c != "_key"
        ]
    )


def needs_summary(updates: DataFrame, repos: DataFrame) -> DataFrame:
    """Usable updates whose stored row is absent or has a NULL or empty summary."""
    stored = repos.select(name_key(F.col("name")).alias("_key"), F.col("ai_summary").alias("_stored"), F.lit(True).alias("_known"))
    joined = updates.withColumn("_key", name_key(F.col("name"))).join(stored, "_key", "left")
    return joined.filter(F.col("_known").isNull() | (F.coalesce(F.col("_stored"), F.lit("")) == "")).drop(
        "_key", "_stored", "_known"
    )


def summary_requests(needing: DataFrame, system_message: str = SYSTEM_MESSAGE) -> DataFrame:
    """Model request text: name, description (``None`` when NULL) and the README head."""
    user = F.concat(
        F.lit("\n仓库名："), F.col("name"),
        F.lit("\n描述: "), F.coalesce(F.col("about"), F.lit("None")),
        F.lit("\n\n----\n<README>\n"), F.substring(F.col("readme"), 1, README_LIMIT),
        F.lit("\n</README>"),
    )
    return needing.select("payload_id", "name", F.lit(system_message).alias("system_message"), user.alias("user_message"))


def refresh_candidates(repos: DataFrame, as_of: dt.datetime, ttl_days: int = REFRESH_AGE_DAYS) -> DataFrame:
    """Rows with no summary, never refreshed, or stale and listed on the run day."""
    cutoff = TM.epoch_of(as_of) - ttl_days * 86400
    due = (
        F.col("ai_summary").isNull()
        | F.col("last_flush_time").isNull()
        | ((F.col("last_flush_time") < F.lit(cutoff)) & (F.col("last_in_trending") == F.lit(TM.run_day(as_of))))
    )
    return repos.filter(due).select("name")


def detail_requests(candidates: DataFrame, api_base: str) -> DataFrame:
    repo_url = F.concat(F.lit(api_base.rstrip("/") + "/repos/"), F.col("name"))
    return candidates.select("name", repo_url.alias("repo_url"), F.concat(repo_url, F.lit("/readme")).alias("readme_url"))


def stale(repos: DataFrame, as_of: dt.datetime, ttl_days: int = REFRESH_AGE_DAYS) -> DataFrame:
    age = F.floor((F.lit(TM.epoch_of(as_of)) - F.col("last_flush_time")) / F.lit(86400)).cast("int")
    return repos.filter(
        F.col("delete_time").isNull() & (F.col("last_flush_time").isNull() | (age > ttl_days))
    ).select("name", age.alias("age_days"), "last_in_trending")


def license_distribution(repos: DataFrame) -> DataFrame:
    return repos.groupBy("license").agg(
        F.count(F.lit(1)).alias("repositories"), F.count("delete_time").alias("deleted")
    )


def summary_coverage(repos: DataFrame) -> DataFrame:
    agg = repos.groupBy(F.trunc("first_in_trending", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("repositories"),
        F.count(F.when(F.coalesce(F.col("ai_summary"), F.lit("")) != "", True)).alias("with_summary"),
    )
    return agg.filter(F.col("month").isNotNull()).withColumn("share", F.col("with_summary") / F.col("repositories"))


def deleted_but_trending(repos: DataFrame, ranks: DataFrame) -> DataFrame:
    """Soft-deleted repositories listed on a board after their deletion day."""
    deleted = repos.filter(F.col("delete_time").isNotNull()).select(
        "name", "delete_time", name_key(F.col("name")).alias("_key"),
        F.to_date(F.timestamp_seconds("delete_time")).alias("_deleted_day"),
    )
    days = ranks.select(name_key(F.col("repository_name")).alias("_key"), "date").distinct()
    joined = deleted.join(days, "_key").filter(F.col("date") > F.col("_deleted_day"))
    return joined.groupBy("name", "delete_time").agg(
        F.count(F.lit(1)).alias("listed_after"), F.max("date").alias("last_listed")
    )


def stored_table_checks(repos: DataFrame, ranks: DataFrame) -> DataFrame:
    """Violation counts of the stored tables' keys, required fields and lengths."""
    r_dup = (
        repos.filter(F.col("name").isNotNull())
        .groupBy(name_key(F.col("name")))
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("v"))
    )
    r_flags = repos.agg(
        F.count(F.when(F.col("name").isNull(), True)).alias("missing"),
        F.count(
            F.when(
                (F.char_length("name") > 200) | (F.char_length("language") > 100) | (F.char_length("license") > 100)
                | (F.char_length("about") > 1000) | (F.char_length("about_link") > 255),
                True,
            )
        ).alias("too_long"),
    )
    keys = ["spoken_language", "language", "date", "sort_index"]
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    d_dup = (
        ranks.filter(~any_null)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("v"))
    )
    d_flags = ranks.agg(
        F.count(F.when(any_null, True)).alias("missing"),
        F.count(
            F.when(
                (F.char_length("repository_name") > 200) | (F.char_length("spoken_language") > 100)
                | (F.char_length("language") > 100),
                True,
            )
        ).alias("too_long"),
    )

    def rows(table: str, flags: DataFrame, dup: DataFrame) -> DataFrame:
        def one(frame: DataFrame, rule: str, col: str) -> DataFrame:
            return frame.select(
                F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(col).cast("bigint").alias("violations")
            )

        return one(flags, "missing_key", "missing").unionByName(one(dup, "duplicate_key", "v")).unionByName(
            one(flags, "too_long", "too_long")
        )

    return rows("repositories", r_flags, r_dup).unionByName(rows("daily_ranks", d_flags, d_dup))
