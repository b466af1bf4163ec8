"""The refresh stream against one refresh over everything, for landings in any order."""

from __future__ import annotations

import base64
import datetime as dt
import json
import random

import pytest

from pollwise.operators import repositories as RP
from pollwise.sources.tables import SCHEMAS
from pollwise.streaming.refresh import RefreshStream, landed_together, start_refresh_stream
from tests.support import spark_rows

START = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def made_up_landings(seed):
    # invented detail responses and model replies for a few names, many of them broken
    rng = random.Random(seed)
    payloads, replies = [], []
    for i in range(120):
        name = rng.choice(["a/One", "A/one", "b/two", "c/three", "d/unknown"])
        at = START + dt.timedelta(minutes=rng.randint(0, 90))
        if rng.random() < 0.5:
            body = {"forks_count": i, "stargazers_count": i, "pushed_at": "2026-01-02T03:04:05Z", "created_at": "2025-01-02T03:04:05Z", "description": f"d{i}"}
            if rng.random() < 0.15:
                body = {"message": "Not Found"}
            payloads.append((i, "repo", name, at, rng.choice([200, 200, 200, 500]), json.dumps(body)))
        else:
            text = rng.choice([f"readme {i}", f"read {i}", "\xff"])
            content = base64.b64encode(text.encode("latin-1" if text == "\xff" else "utf-8")).decode()
            payloads.append((i, "readme", name, at, 200, json.dumps({"content": content})))
    for i in range(20):
        body = {"choices": [{"message": {"content": rng.choice([f" text {i} ", None])}}]}
        replies.append((i, rng.choice(["a/one", "b/two"]), START + dt.timedelta(minutes=rng.randint(0, 90)), rng.choice([200, 429]), json.dumps(body)))
    return payloads, replies


@pytest.fixture(scope="module")
def stored(spark):
    fill = [None] * (len(SCHEMAS["repositories"]) - 1)
    rows = [(n, *fill) for n in ("A/One", "b/two", "c/three", "e/quiet")]
    return spark.createDataFrame(rows, SCHEMAS["repositories"])


def whole_refresh(spark, stored, payloads, replies):
    details = RP.parse_details(spark.createDataFrame(payloads, SCHEMAS["repo_payloads"]))
    texts = RP.completion_texts(spark.createDataFrame(replies, SCHEMAS["summary_replies"]))
    changes = RP.refresh_updates(RP.detail_updates(details), RP.marks_of(details), texts)
    return spark_rows(RP.apply_refresh(stored, changes)), spark_rows(RP.detail_rejects(details))


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_split_and_replay_give_the_whole_refresh(spark, stored, tmp_path, seed):
    payloads, replies = made_up_landings(seed)
    want, rejects = whole_refresh(spark, stored, payloads, replies)
    rng, landed = random.Random(seed), [("p", r) for r in payloads] + [("r", r) for r in replies]
    rng.shuffle(landed)
    cuts = [0, *sorted(rng.sample(range(len(landed)), 4)), len(landed)]
    for batch_id, (a, b) in enumerate(zip(cuts, cuts[1:])):
        # a new handler for every batch, as after a restart; two of them run again
        own = {k: [r for kind, r in landed[a:b] if kind == k] for k in "pr"}
        batch = landed_together(spark.createDataFrame(own["p"], SCHEMAS["repo_payloads"]), spark.createDataFrame(own["r"], SCHEMAS["summary_replies"]))
        for _ in range(1 + batch_id % 2):
            RefreshStream(spark, stored, str(tmp_path), buckets=4, merge_every=2)(batch, batch_id)
    stream = RefreshStream(spark, stored, str(tmp_path), buckets=4, merge_every=2)
    assert spark_rows(stream.repositories()) == want
    assert spark_rows(stream.current_rejects().select("payload_id", "repo_name", "reason")) == rejects
    summaries = {r[0].lower(): r[10] for r in want}
    asked = {r.name.lower() for r in stream.current_requests().collect()}
    assert asked and all(not summaries.get(n) for n in asked)


def test_a_readme_that_lands_first_waits_for_its_metadata(spark, stored, tmp_path):
    # made-up responses: the README lands a batch before the metadata it belongs to, fetched a minute later
    meta = (1, "repo", "b/two", START, 200, json.dumps({"forks_count": 7, "pushed_at": "2026-01-02T03:04:05Z", "created_at": "2025-01-02T03:04:05Z"}))
    readme = (2, "readme", "B/Two", START + dt.timedelta(minutes=1), 200, json.dumps({"content": base64.b64encode(b"hello").decode()}))
    source, out = tmp_path / "landing", str(tmp_path / "out")
    replies = spark.createDataFrame([], SCHEMAS["summary_replies"])
    replies.write.parquet(f"{source}/replies")
    for n, row in enumerate([readme, meta]):
        spark.createDataFrame([row], SCHEMAS["repo_payloads"]).write.mode("append").parquet(f"{source}/payloads")
        streams = [spark.readStream.schema(SCHEMAS[t]).parquet(f"{source}/{d}") for t, d in (("repo_payloads", "payloads"), ("summary_replies", "replies"))]
        query = start_refresh_stream(*streams, stored, out, str(tmp_path / "checkpoint"))
        query.awaitTermination()
        found = {r.name: (r.fork_num, r.readme) for r in RefreshStream(spark, stored, out).repositories().collect()}
        assert found["b/two"] == ((7, "hello") if n else (None, None))
    assert len(found) == 4
