"""Histories and grids against plain loops over the rows they are made from."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from pollwise.operators import instances as I
from pollwise.plans import idle, ledger, repos, trending
from pollwise.sources.tables import read_table
from tests.support import spark_rows, tables_dir

START = dt.datetime(2026, 12, 1)


def plain_periods(polls):
    """``polls``: (poll_time, poll_id, status, stop_time) of one instance, in order."""
    out, own = [], None
    for at, poll, status, stop in polls:
        if own and (status != "shutdown" or (stop and own["stop"] and stop != own["stop"])):
            out.append((own, at))
            own = None
        if status == "shutdown":
            own = own or {"poll": poll, "first": at, "stop": None, "n": 0}
            own |= {"stop": stop or own["stop"], "last": at, "n": own["n"] + 1}
    if own:
        out.append((own, None))
    return [
        (o["poll"], o["stop"], o["first"], o["last"], o["n"], (o["last"] - (o["stop"] or o["first"])) // dt.timedelta(seconds=1), end) for o, end in out
    ]


def test_idle_periods_equal_a_plain_loop(spark):
    # invented polls of twelve instances, each missing from some of them
    rng, rows, polls = random.Random(8), [], {}
    for poll in range(30):
        at = START + dt.timedelta(hours=poll // 2 * 7, microseconds=poll // 2)
        for uuid in map(str, range(12)):
            if rng.random() < 0.8:
                status = rng.choice(["shutdown"] * 5 + ["running", None])
                stop = rng.choice([None, START, START - dt.timedelta(seconds=1, microseconds=3)]) if int(uuid) % 3 else None
                rows.append((poll, 7, poll, 1, len(rows), uuid, status, stop, at))
                polls.setdefault(uuid, []).append((at, poll, status, stop))
    frame = spark.createDataFrame(rows, "payload_id long, account_id long, poll_id long, page_index int, pos int, uuid string, status string, stop_time timestamp_ntz, at timestamp_ntz")
    frame = frame.withColumn("stop_time", F.col("stop_time").cast("timestamp")).withColumn("at", F.col("at").cast("timestamp"))
    checks = frame.groupBy("account_id", "poll_id").agg(F.min("at").alias("poll_time")).withColumn("reason", F.lit(None).cast("string"))
    got = sorted(tuple(r)[1:] for r in I.idle_history(frame.drop("at"), checks).collect())
    assert got == sorted((uuid, *p) for uuid, own in polls.items() for p in plain_periods(own))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backtest_picks_as_a_plain_search(spark, scale):
    tables = tables_dir(scale)
    pages = I.parse_pages(read_table(spark, tables, "instance_payloads"))
    listed = {}
    for r in idle.flatten_instances(spark, tables).collect():
        listed.setdefault((r.account_id, r.poll_id), []).append(r)
    want = []
    for poll in I.poll_checks(pages).filter("reason IS NULL AND NOT time_bad").collect():
        own = listed.get((poll.account_id, poll.poll_id), [])
        for days in (4, 7):
            old = [r for r in own if r.stop_time and r.stop_time < poll.poll_time - dt.timedelta(days=days)]
            if old and all(r.status == "shutdown" for r in own):
                pick = min(old, key=lambda r: (r.stop_time, r.page_index, r.pos))
                want.append((poll.account_id, poll.poll_id, days, poll.poll_time, pick.uuid, pick.stop_time))
    assert spark_rows(idle.idle_policy_backtest(spark, tables)) == sorted(want) and want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_grid_covers_every_pair_and_day(spark, scale):
    tables = tables_dir(scale)
    pages = [(r.spoken_language, r.board_language, r.fetched_at.date()) for r in read_table(spark, tables, "board_pages").collect()]
    stored = [(r.spoken_language, r.language, r.date) for r in read_table(spark, tables, "daily_ranks").collect()]
    ranks = [(r.spoken_language, r.language, r.date) for r in trending.replace_rank_slices(spark, tables).collect()]
    lead = ["any", "javascript", "typescript", "java", "go", "python"]
    spoken = sorted({p[0] for p in pages + stored}, key=lambda s: (s != "any", s.encode()))
    languages = sorted({p[1] for p in pages + stored}, key=lambda s: (lead.index(s) if s in lead else len(lead), s.encode()))
    first, last = min(p[2] for p in pages + stored), max(p[2] for p in pages + stored)
    want = [
        (i * len(languages) + j + 1, s, x, first + dt.timedelta(days=d), pages.count((s, x, first + dt.timedelta(days=d))), ranks.count((s, x, first + dt.timedelta(days=d))))
        for i, s in enumerate(spoken) for j, x in enumerate(languages) for d in range((last - first).days + 1)
    ]
    got = trending.board_grid_coverage(spark, tables)
    assert sorted(tuple(r) for r in got.drop("url").collect()) == want
    assert got.filter("language = 'any' AND spoken_language = 'any'").first().url.endswith("/trending")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_star_curves_and_versions_equal_plain_loops(spark, scale):
    tables = tables_dir(scale)
    seen = [(r.repository_name, dt.datetime.combine(r.date, dt.time()), r.repo_star) for r in read_table(spark, tables, "daily_ranks").collect()]
    seen += [(r.repository_name, r.fetched_at, r.star_num) for r in trending.extract_board_cards(spark, tables).collect()]
    updates = repos.parse_repo_details(spark, tables).collect()
    seen += [(r.name, r.fetched_at, r.star_num) for r in updates]
    curve = {}
    for name, at, stars in sorted((s for s in seen if s[2] is not None), key=lambda s: s[1:]):
        curve[name.lower(), at.date()] = stars
    assert {(r.name, r.date): r.star_num for r in trending.repository_star_history(spark, tables).collect()} == curve

    landed = {r.payload_id: r for r in read_table(spark, tables, "repo_payloads").drop("body").collect()}
    observed = [(r.name.lower(), r.fetched_at, r.payload_id, False, r.license, r.readme, r.about, r.about_link) for r in updates]
    gone = [landed[r.payload_id] for r in repos.repo_detail_rejects(spark, tables).collect() if r.reason == "message"]
    observed += [(r.repo_name.lower(), r.fetched_at, r.payload_id, True, None, None, None, None) for r in gone]
    want = []
    for name, own in groupby(sorted(observed, key=lambda o: o[:3]), key=lambda o: o[0]):
        runs = [next(run) for _, run in groupby(own, key=lambda o: o[3:])]
        want += [(name, n + 1, o[1], runs[n + 1][1] if n + 1 < len(runs) else None, *o[3:]) for n, o in enumerate(runs)]
    assert sorted(map(str, spark_rows(repos.repository_versions(spark, tables)))) == sorted(map(str, want)) and want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_snapshot_history_numbers_distinct_responses(spark, scale):
    tables = tables_dir(scale)
    bad = {r.payload_id for r in ledger.library_payload_rejects(spark, tables).collect()}
    times = {}
    for r in read_table(spark, tables, "library_payloads").filter("kind = 'owned_games'").drop("body").collect():
        if r.payload_id not in bad:
            own = times.setdefault(r.account_id, {})
            own[r.fetched_at] = max(own.get(r.fetched_at, 0), r.payload_id)
    numbers = {pid: n + 1 for own in times.values() for n, (_, pid) in enumerate(sorted(own.items()))}
    want = {}
    for g in sorted(ledger.flatten_library(spark, tables).collect(), key=lambda g: g.pos):
        if g.payload_id in numbers:
            want[g.payload_id, g.appid] = (numbers[g.payload_id], g.game_name, g.playtime_forever, g.rtime_last_played)
    got = {(r.payload_id, r.appid): (r.snapshot_no, r.game_name, r.playtime_forever, r.rtime_last_played) for r in ledger.ledger_snapshot_history(spark, tables).collect()}
    assert got == want
