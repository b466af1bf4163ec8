"""Daily ledger runs: one pass against separate days and against a plain loop."""

from __future__ import annotations

import datetime as dt
import json
import random

from pollwise.operators.library import SNAPSHOT_COLUMNS
from pollwise.plans.ledger import library_refresh_run
from pollwise.plans.ledger.daily import ledger_daily_runs, stored_library
from pollwise.sources.tables import SCHEMAS
from tests.support import spark_rows, tables_dir

FIRST = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
COUNTERS = ("playtime_forever", "playtime_windows_forever", "playtime_mac_forever", "playtime_linux_forever")


def made_up_payloads(seed=4):
    # invented library responses: late ones, copies with equal times, days on which nothing usable lands
    rng, rows = random.Random(seed), []
    for i in range(70):
        fetched = FIRST + dt.timedelta(hours=rng.randint(0, 40) * 6)
        landed = fetched + dt.timedelta(hours=rng.choice([0, 0, 1, 50, 100]))
        games = [
            {"appid": a, "name": f"g{a}", "img_icon_url": "", "rtime_last_played": rng.choice([0, 5, 6, 7, None])} | {c: rng.choice([None, *range(90)]) for c in COUNTERS}
            for a in rng.sample(range(4), rng.randint(0, 3))
        ]
        body = json.dumps({"response": {"games": games}}) if rng.random() < 0.9 else "<html>"
        rows.append((i, rng.randint(1, 3), "owned_games", fetched, landed, 200, body))
    return [*rows, (99, 1, "recent_games", FIRST, FIRST + dt.timedelta(days=40), 200, "{}")]


def plain_runs(payloads, ledger):
    """Day after day, account after account."""
    totals, out = {}, []
    for _, account, appid, _, *deltas, last, _, _ in ledger:
        totals.setdefault((account, appid), []).append((deltas, last))
    good = [(r[4].date(), r[3], r[0], r[1], json.loads(r[6])["response"]["games"]) for r in payloads if r[6].startswith('{"resp')]
    for day in sorted({r[4].date() for r in payloads}):
        for account in (1, 2, 3):
            landed = [g for g in good if g[0] <= day and g[3] == account]
            newest = max(landed, key=lambda g: g[1:3], default=None)
            if newest is None or newest[0] != day:
                continue
            for game in newest[4]:
                known = totals.setdefault((account, str(game["appid"])), [])
                seen, last = max((x for _, x in known if x is not None), default=None), game["rtime_last_played"]
                if known and seen is not None and (last is None or last == seen):
                    continue
                sums = [[d[k] for d, _ in known if d[k] is not None] for k in range(4)]
                deltas = [game[c] if game[c] is None or not s else game[c] - sum(s) for c, s in zip(COUNTERS, sums)]
                known.append((deltas, last))
                out.append((day, account, str(game["appid"]), newest[1].replace(tzinfo=None), *deltas, last))
    return sorted(out, key=str)


def plain_form(frame):
    return sorted(((r.run_date, r.account_id, r.appid, r.snapshot_at, *(r[d] for d in ("playtime", "playtime_windows", "playtime_mac", "playtime_linux")), r.rtime_last_played) for r in frame.collect()), key=str)


def test_one_pass_equals_separate_days_and_a_plain_loop(spark, tmp_path):
    payloads = made_up_payloads()
    ledger = [(50, 1, "0", "g0", 3, 3, 0, 0, 5, FIRST, FIRST), (51, 2, "1", "g1", 1, 1, 0, 0, None, FIRST, FIRST)]
    tables = str(tmp_path / "tables")
    spark.createDataFrame(payloads, SCHEMAS["library_payloads"]).write.parquet(f"{tables}/library_payloads.parquet")
    spark.createDataFrame(ledger, SCHEMAS["play_ledger"]).write.parquet(f"{tables}/play_ledger.parquet")
    want = plain_runs(payloads, ledger)
    together = ledger_daily_runs(spark, tables, str(tmp_path / "a"))
    assert plain_form(together) == want and len(want) > 20
    ids = [r.id for r in together.collect()]
    assert len(set(ids)) == len(ids) and min(ids) == 52

    days = sorted({r[4].date() for r in payloads})
    cuts = [days[0], days[4], days[5], days[-1], days[-1]]  # the last day runs twice
    ends = [days[3], days[4], days[-2], days[-1], days[-1]]
    for first, last in zip(cuts, ends):
        apart = ledger_daily_runs(spark, tables, str(tmp_path / "b"), first, last)
    assert spark_rows(apart) == spark_rows(together)
    library = spark_rows(stored_library(spark, str(tmp_path / "b")))
    assert library == spark_rows(stored_library(spark, str(tmp_path / "a")))
    assert library == spark_rows(library_refresh_run(spark, tables).select(*SNAPSHOT_COLUMNS))


def test_library_after_the_last_run_equals_a_refresh(spark, tmp_path):
    tables = tables_dir("sf0.001")
    assert ledger_daily_runs(spark, tables, str(tmp_path)).count() > 0
    assert spark_rows(stored_library(spark, str(tmp_path))) == spark_rows(library_refresh_run(spark, tables).select(*SNAPSHOT_COLUMNS))
