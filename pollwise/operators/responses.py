"""Polling health across every landed source.

Each landed response is labelled ``ok``, ``missing`` or ``error`` by the
rules of its service, and copies landed twice are found by content so that
counts and merges can ignore them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwise.functions import payload as P
from pollwise.operators.instances import UNKNOWN_ERROR

#: Sources, their id column and the column that dates a response.
SOURCES = {
    "repo_payloads": ("payload_id", "fetched_at"),
    "summary_replies": ("reply_id", "requested_at"),
    "library_payloads": ("payload_id", "fetched_at"),
    "instance_payloads": ("payload_id", "fetched_at"),
    "power_replies": ("reply_id", "requested_at"),
}


def landed(source: str, rows: DataFrame) -> DataFrame:
    """One source's responses as they landed: source, id, fetched_at, http_status, body."""
    id_col, at_col = SOURCES.get(source, ("page_id", "fetched_at"))
    body = "html" if source == "board_pages" else "body"
    return rows.select(
        F.lit(source).alias("source"), F.col(id_col).alias("id"), F.col(at_col).alias("fetched_at"), "http_status", F.col(body).alias("body")
    )


def classify(source: str, rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Label one source's responses; returns (source, id, label, message, at, *keep)."""
    id_col, at_col = SOURCES[source]
    v = P.parse("body")
    base = rows.select(
        F.col(id_col).alias("id"), F.col(at_col).alias("at"), "http_status",
        *[c for c in dict.fromkeys((("kind",) if source == "library_payloads" else ()) + tuple(keep))],
        v.alias("_v"), F.col("body").rlike(r"^\s*\{").alias("_brace"),
    )
    obj = F.col("_v").isNotNull() & F.coalesce(F.col("_brace"), F.lit(False))
    transport_error = ~P.http_ok("http_status") | ~obj
    label = F.when(F.lit(False), F.lit(None).cast("string"))
    message = F.lit(None).cast("string")
    if source == "repo_payloads":
        has_message = obj & P.has_key(F.col("_v"), "$.message")
        label = F.when(has_message, "missing").when(transport_error, "error").otherwise("ok")
        message = F.when(has_message, P.get(F.col("_v"), "$.message", "string"))
    elif source == "summary_replies":
        content = P.get_string(F.col("_v"), "$.choices[0].message.content")
        label = F.when(transport_error, "error").when(content.isNull(), "error").otherwise("ok")
        message = F.when(obj, P.get(F.col("_v"), "$.error.message", "string"))
    elif source == "library_payloads":
        games = P.get_array(F.col("_v"), "$.response.games")
        label = (
            F.when(transport_error, "error")
            .when((F.col("kind") == "owned_games") & games.isNull(), "missing")
            .otherwise("ok")
        )
    else:
        code_ok = F.coalesce(P.get(F.col("_v"), "$.code", "string") == F.lit("Success"), F.lit(False))
        label = F.when(transport_error, "error").when(~code_ok, "error").otherwise("ok")
        msg = F.when(P.has_key(F.col("_v"), "$.msg"), P.get(F.col("_v"), "$.msg", "string")).otherwise(UNKNOWN_ERROR)
        message = F.when(~transport_error & ~code_ok, msg)
    return base.select(
        F.lit(source).alias("source"), "id", label.alias("label"), message.alias("message"), "at", *keep
    )


def classify_all(tables: dict[str, DataFrame]) -> DataFrame:
    """All sources' labels in one frame (bag union, no shuffle)."""
    frames = [classify(name, tables[name]) for name in SOURCES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def error_rates(labels: DataFrame) -> DataFrame:
    """Daily ok / missing / error counts per source."""
    daily = labels.withColumn("date", F.to_date("at"))
    agg = daily.groupBy("source", "date").agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("label") == "ok", True)).alias("ok"),
        F.count(F.when(F.col("label") == "missing", True)).alias("missing"),
        F.count(F.when(F.col("label") == "error", True)).alias("error"),
    )
    return agg.withColumn("error_rate", F.col("error") / F.col("total"))


def late_landings(source: str, rows: DataFrame, id_col: str, limit_seconds: int = 3600) -> DataFrame:
    """Rows landed more than ``limit_seconds`` after they were fetched."""
    delay_us = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    return rows.filter(delay_us > F.lit(limit_seconds * 1_000_000)).select(
        F.lit(source).alias("source"), F.col(id_col).alias("id"), "fetched_at", "landed_at",
        F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )


def duplicate_copies(source: str, rows: DataFrame, id_col: str, content: list[str], text_cols: list[str]) -> DataFrame:
    """Members of each group of identical rows other than the smallest id.

    Rows are grouped on their small columns plus a SHA-256 digest of each
    large text column, computed where the row is read, so the grouping and
    the join move digests, not texts; the smallest id per group comes from a
    partial aggregate and is joined back (AQE splits a hot group's
    partition).
    """
    digests = [
        F.coalesce(F.sha2(F.col(c), 256), F.lit("null")).alias(f"_d_{c}") if c in text_cols else F.col(c)
        for c in content
    ]
    keyed = rows.select(F.col(id_col).alias("id"), *[F.isnull(c).alias(f"_n_{c}") for c in text_cols], *digests)
    keys = [f"_d_{c}" if c in text_cols else c for c in content] + [f"_n_{c}" for c in text_cols]
    firsts = keyed.groupBy(*keys).agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("_n")).filter(
        F.col("_n") > 1
    )
    cond = [keyed[k].eqNullSafe(firsts[k]) for k in keys]
    return (
        keyed.join(firsts, cond)
        .filter(keyed["id"] != firsts["first_id"])
        .select(F.lit(source).alias("source"), keyed["id"], firsts["first_id"])
    )
