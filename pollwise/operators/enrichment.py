"""Enrichment through caller-supplied functions, one row at a time.

Two external calls are mapped over rows: a resolver that fetches a
repository's metadata and README, and a text model that writes a summary.
Both run inside ``mapInPandas`` so Spark spreads the calls over tasks, one
call for each row; a row that fails gets its error text instead of a result,
leaving every other row untouched.  Results
should be written before they are used, since Spark may rerun a task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: resolver(batch) -> frame with ``http_status`` and ``body`` per input row.
Resolver = Callable[[pd.DataFrame], pd.DataFrame]
#: model(batch with system_message, user_message) -> Series of generated texts.
Model = Callable[[pd.DataFrame], pd.Series]


def _isolated(call: Callable[[pd.DataFrame], pd.DataFrame], keep: list[str], out: T.StructType):
    """Call a function once for each row, so a failing row fails alone and repeats no other's call."""
    result_cols = [f.name for f in out.fields if f.name not in keep and f.name != "error"]

    def one(row: pd.DataFrame) -> dict:
        try:
            got = call(row).reset_index(drop=True).iloc[0]
            return {c: got[c] for c in result_cols} | {"error": None}
        except Exception as err:
            return dict.fromkeys(result_cols) | {"error": f"{type(err).__name__}: {err}"}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [batch[keep].iloc[i].to_dict() | one(batch.iloc[[i]]) for i in range(len(batch))]
            yield pd.DataFrame(rows, columns=[f.name for f in out.fields])

    return run


RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def resolve(requests: DataFrame, resolver: Resolver, parallelism: int | None = None) -> DataFrame:
    """Call ``resolver`` on (name, kind, url, ...) rows; one response row per request."""
    spread = requests.repartition(parallelism) if parallelism else requests
    return spread.mapInPandas(_isolated(lambda b: resolver(b), ["name", "kind", "url"], RESPONSE_SCHEMA), RESPONSE_SCHEMA)


def enrich_rows(requests: DataFrame, resolver: Resolver, parallelism: int | None = None) -> DataFrame:
    """Metadata for every request, then the README unless the metadata says missing.

    ``requests`` holds ``name``, ``repo_url`` and ``readme_url`` (plus any
    columns the resolver reads).  A metadata body with a top-level
    ``message`` key means the repository is gone, so no README is asked for.
    """
    extra = [c for c in requests.columns if c not in ("name", "repo_url", "readme_url")]
    metadata = resolve(
        requests.select("name", F.lit("repo").alias("kind"), F.col("repo_url").alias("url"), *extra), resolver, parallelism
    ).checkpoint()  # read twice below, asked for once
    v = F.try_parse_json("body")
    gone = F.coalesce(F.try_variant_get(v, "$.message", "variant").isNotNull(), F.lit(False))
    usable = metadata.filter(F.col("error").isNull() & ~gone).select("name")
    readme_requests = requests.join(usable, "name", "left_semi").select(
        "name", F.lit("readme").alias("kind"), F.col("readme_url").alias("url"), *extra
    )
    return metadata.unionByName(resolve(readme_requests, resolver, parallelism))


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def summarize_rows(requests: DataFrame, model: Model, parallelism: int | None = None) -> DataFrame:
    """Generated text per request; ``ok`` is false where the model failed.

    The README in each request is already cut to its first 2,000
    characters, so only bounded text crosses into Python.
    """
    spread = requests.repartition(parallelism) if parallelism else requests

    def call(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"content": list(model(batch))})

    out = spread.mapInPandas(_isolated(call, ["payload_id", "name"], SUMMARY_SCHEMA), SUMMARY_SCHEMA)
    return out.withColumn("ok", F.col("error").isNull() & F.col("content").isNotNull())


def extractive_summary(batch: pd.DataFrame, sentences: int = 2) -> pd.Series:
    """A model-free summary: the README's whole sentences whose words recur most, in their order.

    Useful as a fallback or a dry run when no text model is available.
    """
    def one(user_message: str) -> str:
        start = user_message.find("<README>\n")
        end = user_message.rfind("\n</README>")
        body = user_message[start + 9 : end] if start >= 0 and end > start else user_message
        lines = [ln.strip().lstrip("#").strip() for ln in body.splitlines()]
        found = [s for ln in lines if not ln.startswith(("|", "```", "!")) for s in re.split(r"(?<=[.!?。])\s+", ln) if s]
        seen = Counter(w for s in found for w in s.lower().split())
        best = sorted(range(len(found)), key=lambda i: (-sum(seen[w] for w in found[i].lower().split()) / len(found[i].split()), i))[:sentences]
        return " ".join(found[i] for i in sorted(best))

    return batch["user_message"].map(one)
