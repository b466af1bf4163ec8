"""Caller-supplied resolver and model: failures stay on their own rows."""

from __future__ import annotations

import json

import pandas as pd

from pollwise.operators import enrichment as EN


def _resolver(batch: pd.DataFrame) -> pd.DataFrame:
    # A stand-in for an HTTP client, made up for the test: "gone/x" answers
    # with a not-found message, "bad/x" raises, everything else succeeds.
    if (batch["name"] == "bad/x").any():
        raise ConnectionError("refused")
    bodies = [
        json.dumps({"message": "Not Found"}) if name == "gone/x" and kind == "repo" else json.dumps({"ok": kind})
        for name, kind in zip(batch["name"], batch["kind"])
    ]
    status = [404 if name == "gone/x" else 200 for name in batch["name"]]
    return pd.DataFrame({"http_status": status, "body": bodies})


def test_enrich_rows_isolates_failures_and_skips_readme_when_missing(spark):
    requests = spark.createDataFrame(
        [(n, f"u/{n}", f"u/{n}/readme") for n in ("a/x", "gone/x", "bad/x")], "name string, repo_url string, readme_url string"
    ).coalesce(1)
    got = {(r.name, r.kind): (r.http_status, r.error is None) for r in EN.enrich_rows(requests, _resolver).collect()}
    assert got == {
        ("a/x", "repo"): (200, True),
        ("a/x", "readme"): (200, True),
        ("gone/x", "repo"): (404, True),
        ("bad/x", "repo"): (None, False),
    }


def test_summarize_rows_marks_failed_rows(spark):
    requests = spark.createDataFrame(
        [(1, "a/x", "s", "\n<README>\n# A\nfirst line\n</README>"), (2, "b/x", "s", "boom")],
        "payload_id long, name string, system_message string, user_message string",
    ).coalesce(1)

    def model(batch: pd.DataFrame) -> pd.Series:
        if (batch["user_message"] == "boom").any():
            raise RuntimeError("model unavailable")  # made-up failure for the test
        return EN.extractive_summary(batch)

    got = {r.payload_id: (r.content, r.ok) for r in EN.summarize_rows(requests, model).collect()}
    assert got == {1: ("A first line", True), 2: (None, False)}
