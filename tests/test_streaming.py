"""Streams over small landings built here: late and copied responses, restarts."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
import time
from pathlib import Path

from pyspark.sql import functions as F

from pollwise.operators import boards as B
from pollwise.sources.tables import SCHEMAS
from pollwise.streaming import boards as SB
from pollwise.streaming import ledger as SL
from pollwise.streaming import quality as SQ
from tests.support import spark_rows

UTC = dt.timezone.utc


def _day(n, hour=0):
    return dt.datetime(2024, 1, n, hour, tzinfo=UTC)


def _owned(pid, fetched, landed, total, last):
    game = {
        "appid": 10, "name": "Game", "img_icon_url": "x", "playtime_forever": total,
        "playtime_windows_forever": total, "playtime_mac_forever": 0, "playtime_linux_forever": 0,
        "rtime_last_played": last,
    }
    return (pid, 1, "owned_games", fetched, landed, 200, json.dumps({"response": {"games": [game]}}))


# Landing order: p1, then p3, then a copy of p3 under a new id, then p2 fetched before p3 (late).
# The responses, including the error page, are made up for the test.
CHUNKS = [
    [_owned(1, _day(1), _day(1), 100, 1000)],
    [_owned(3, _day(3), _day(3), 130, 2000)],
    [_owned(4, _day(3), _day(4), 130, 2000)],
    [_owned(2, _day(2), _day(5), 110, 1500), (5, 1, "owned_games", _day(5), _day(5), 500, "<html>down</html>")],
]


class Landing:
    def __init__(self, spark):
        self.spark = spark
        self.folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        self.count = 0

    def land(self, rows):
        df = self.spark.createDataFrame(rows, SCHEMAS["library_payloads"])
        df.coalesce(1).write.parquet(f"{self.folder}/landing/c{self.count:04d}")
        self.count += 1
        time.sleep(0.05)

    def source(self):
        return (
            self.spark.readStream.schema(SCHEMAS["library_payloads"]).option("maxFilesPerTrigger", 1)
            .parquet(f"{self.folder}/landing/*")
        )


def _run(start, landing, out, chk):
    q = start(landing.source(), out, chk)
    q.awaitTermination()
    q.stop()


def test_ledger_stream_rejects_late_and_copied_responses_across_restart(spark):
    landing = Landing(spark)
    empty = spark.createDataFrame([], SCHEMAS["play_ledger"])
    out, chk = f"{landing.folder}/out", f"{landing.folder}/chk"
    def start(src, o, c):
        return SL.start_ledger_stream(src, empty, o, c)

    landing.land(CHUNKS[0])
    _run(start, landing, out, chk)
    for rows in CHUNKS[1:]:
        landing.land(rows)
    _run(start, landing, out, chk)
    got = sorted((r.snapshot_at.day, r.playtime, r.rtime_last_played) for r in SL.ledger_rows(spark, out).collect())
    assert got == [(1, 100, 1000), (3, 30, 2000)]
    rejects = {r.payload_id: r.reason for r in spark.read.parquet(f"{out}/rejects").collect()}
    assert rejects == {2: "late", 4: "duplicate", 5: "status"}


def test_ledger_stream_keeps_the_greatest_id_of_responses_fetched_together(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    handler = SL.LedgerStream(spark, spark.createDataFrame([], SCHEMAS["play_ledger"]), f"{folder}/out")
    # 7 and 9 tell different minutes for the same time; 11 is fetched then too, but lands after a later one
    rows = [_owned(7, _day(2), _day(2), 100, 1000), _owned(9, _day(2), _day(3), 120, 1100), _owned(10, _day(4), _day(4), 150, 2000), _owned(11, _day(2), _day(5), 90, 900)]
    handler(spark.createDataFrame(rows, SCHEMAS["library_payloads"]), 0)
    assert sorted((r.snapshot_at.day, r.playtime) for r in SL.ledger_rows(spark, f"{folder}/out").collect()) == [(2, 120), (4, 30)]
    rejects = {r.payload_id: r.reason for r in spark.read.parquet(f"{folder}/out/rejects").collect()}
    assert rejects == {7: "duplicate", 11: "late"}


def test_snapshot_stream_keeps_newest_fetch(spark):
    landing = Landing(spark)
    out, chk = f"{landing.folder}/out", f"{landing.folder}/chk"
    for rows in CHUNKS:
        landing.land(rows)
    _run(SL.start_snapshot_stream, landing, out, chk)
    snap = SL.current_snapshot(spark, out).collect()
    assert [(r.snapshot_at.day, r.playtime_forever) for r in snap] == [(3, 130)]


def test_quality_stream_counts_late_rows_in_their_hour(spark):
    landing = Landing(spark)
    out, chk = f"{landing.folder}/out", f"{landing.folder}/chk"
    landing.land(CHUNKS[0] + CHUNKS[1])
    _run(SQ.start_quality_stream, landing, out, chk)
    landing.land(CHUNKS[3])
    _run(SQ.start_quality_stream, landing, out, chk)
    got = sorted((r.window_start.day, r.responses, r.errors) for r in SQ.current_quality(spark, out).collect())
    assert got == [(1, 1, 0), (2, 1, 0), (3, 1, 0), (5, 1, 1)]
    assert SQ.current_quality(spark, out).agg(F.sum("responses")).first()[0] == 4


def test_replayed_micro_batch_changes_nothing(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    empty = spark.createDataFrame([], SCHEMAS["play_ledger"])
    handler = SL.LedgerStream(spark, empty, f"{folder}/out")
    batches = [spark.createDataFrame(rows, SCHEMAS["library_payloads"]) for rows in CHUNKS]
    handler(batches[0], 0)
    handler(batches[1], 1)
    first = sorted(tuple(r) for r in SL.ledger_rows(spark, f"{folder}/out").collect())
    handler(batches[1], 1)  # the same micro-batch again, as after a failure before commit
    assert sorted(tuple(r) for r in SL.ledger_rows(spark, f"{folder}/out").collect()) == first
    handler(batches[2], 2)
    handler(batches[3], 3)
    rows = sorted((r.snapshot_at.day, r.playtime) for r in SL.ledger_rows(spark, f"{folder}/out").collect())
    assert rows == [(1, 100), (3, 30)]


def _board_page(pid, fetched, language, name):
    """A board page with one card, made up for the test."""
    html = f'<article class="Box-row"><h2><a href="/{name}">x</a></h2><a class="Link Link--muted">{pid}</a><a class="Link Link--muted">1</a></article>'
    return (pid, "any", language, "u", fetched, fetched, 200, html)


def test_trending_stream_keeps_ranks_of_many_slices_in_few_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stored = spark.range(900).selectExpr(
        "'any' AS spoken_language", "concat('l', id div 2) AS language", "DATE '2024-01-01' AS date", "concat('a/', id) AS repository_name",
        "int(id % 2 + 1) AS sort_index", "1 AS repo_star", "0 AS repo_star_today",
    )
    batches = [
        [_board_page(1, _day(1, 9), "l0", "b/new"), _board_page(2, _day(1, 9), "l900", "b/first")],
        [_board_page(3, _day(1, 7), "l0", "b/late"), _board_page(4, _day(1, 10), "l900", "b/second")],
    ]
    batches = [spark.createDataFrame(rows, SCHEMAS["board_pages"]) for rows in batches]
    for number in (0, 1, 1):  # the last one again, as after a failure before commit
        SB.TrendingStream(spark, stored, spark.createDataFrame([], SCHEMAS["repositories"]), f"{folder}/out")(batches[number], number)
    expected = B.replace_slices(stored, B.cards(B.parse_pages(batches[0].unionByName(batches[1]))))[0]
    got = SB.current_ranks(spark, f"{folder}/out")
    assert spark_rows(got) == spark_rows(expected.select(*got.columns)) and got.count() == 900
    assert len(list(Path(folder).glob("out/daily_ranks/**/*.parquet"))) < 200
