"""Hand-built cases: small inputs written here, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from pollwise.functions import html_cards
from pollwise.functions import text as TX
from pollwise.functions import time as TM
from pollwise.operators import boards as B
from pollwise.operators import instances as I
from pollwise.operators import ledger as L
from pollwise.operators import library as LIB
from pollwise.operators import repositories as RP
from pollwise.plans import ledger as Q
from pollwise.sources.tables import SCHEMAS

UTC = dt.timezone.utc
ACCOUNT = 7


def _owned(payload_id, fetched, games):
    body = {"response": {"game_count": len(games), "games": games}}
    return (payload_id, ACCOUNT, "owned_games", fetched, fetched, 200, json.dumps(body))


def _game(total, win, mac, linux, last, appid=10, name="Game"):
    return {
        "appid": appid, "name": name, "img_icon_url": "x", "playtime_forever": total,
        "playtime_windows_forever": win, "playtime_mac_forever": mac, "playtime_linux_forever": linux,
        "rtime_last_played": last,
    }


def _day(n):
    return dt.datetime(2024, 1, n, tzinfo=UTC)


RUNS = [
    [_game(100, 70, 20, 10, 1000)],
    [_game(100, 70, 20, 10, 1000)],
    [_game(130, 90, 20, 20, 2000)],
    [_game(140, 100, 20, 20, 2000)],
    [_game(145, 105, 20, 20, 3000)],
    [_game(120, 80, 20, 20, 4000)],
    [_game(120, 80, 20, 20, 3500)],
    [_game(5, 5, 0, 0, 9, appid=11, name="Other")],
]
EXPECTED_ROWS = {
    (1, 100, 70, 20, 10, 1000),
    (3, 30, 20, 0, 10, 2000),
    (5, 15, 15, 0, 0, 3000),
    (6, -25, -25, 0, 0, 4000),
    (7, 0, 0, 0, 0, 3500),
}


def _payloads(spark, runs):
    rows = [_owned(i + 1, _day(i + 1), games) for i, games in enumerate(runs)]
    return spark.createDataFrame(rows, SCHEMAS["library_payloads"])


def _empty_ledger(spark):
    return spark.createDataFrame([], SCHEMAS["play_ledger"])


def test_backfill_follows_the_run_sequence(spark):
    snaps = LIB.explode_games(LIB.distinct_snapshots(_payloads(spark, RUNS))).drop("payload_id", "pos")
    got = L.backfill(snaps, L.ledger_totals(_empty_ledger(spark))).filter(F.col("appid") == "10").collect()
    rows = {(r.snapshot_at.day, r.playtime, r.playtime_windows, r.playtime_mac, r.playtime_linux, r.rtime_last_played) for r in got}
    assert rows == EXPECTED_ROWS


def test_repeated_runs_equal_backfill(spark):
    """Appending each run's rows and rerunning gives the backfill, run by run."""
    ledger = _empty_ledger(spark).select(*L.LEDGER_ROW_COLUMNS)
    emitted = set()
    for i, games in enumerate(RUNS):
        snapshot = LIB.library_snapshot(_payloads(spark, [games]))
        rows = L.new_ledger_rows(snapshot, L.ledger_totals(ledger)).filter(F.col("appid") == "10").collect()
        for r in rows:
            emitted.add((i + 1, r.playtime, r.playtime_windows, r.playtime_mac, r.playtime_linux, r.rtime_last_played))
            new = spark.createDataFrame(
                [(len(emitted), ACCOUNT, "10", "Game", r.playtime, r.playtime_windows, r.playtime_mac,
                  r.playtime_linux, r.rtime_last_played, _day(i + 1), _day(i + 1))],
                SCHEMAS["play_ledger"],
            )
            ledger = ledger.unionByName(new)
    assert emitted == EXPECTED_ROWS


def test_never_played_game_emits_one_zero_row(spark):
    runs = [[_game(0, 0, 0, 0, 0)], [_game(0, 0, 0, 0, 0)]]
    snaps = LIB.explode_games(LIB.distinct_snapshots(_payloads(spark, runs))).drop("payload_id", "pos")
    got = L.backfill(snaps, L.ledger_totals(_empty_ledger(spark))).collect()
    assert [(r.playtime, r.rtime_last_played) for r in got] == [(0, 0)]


def test_rename_groups_by_id_unless_asked(spark):
    ledger = spark.createDataFrame(
        [
            (1, ACCOUNT, "10", "Old", 100, 100, 0, 0, 1000, _day(1), _day(1)),
            (2, ACCOUNT, "10", "New", 30, 30, 0, 0, 2000, _day(2), _day(2)),
        ],
        SCHEMAS["play_ledger"],
    )
    snapshot = LIB.library_snapshot(_payloads(spark, [[_game(130, 130, 0, 0, 2000, name="New")]]))
    assert L.new_ledger_rows(snapshot, L.ledger_totals(ledger)).count() == 0
    spurious = L.new_ledger_rows(snapshot, L.ledger_totals(ledger, group_by_name=True)).collect()
    assert [r.playtime for r in spurious] == [30]


def test_missing_field_rejects_whole_response_but_null_value_does_not(spark):
    broken = _game(1, 1, 0, 0, 5)
    del broken["img_icon_url"]
    nulled = _game(1, 1, 0, 0, 5)
    nulled["rtime_last_played"] = None
    # Error page and non-JSON bodies below are made up for the test.
    rows = [
        _owned(1, _day(1), [_game(1, 1, 0, 0, 5), broken]),
        _owned(2, _day(2), [nulled]),
        _owned(3, _day(3), []),
        (4, ACCOUNT, "owned_games", _day(4), _day(4), 500, "<html>oops</html>"),
        (5, ACCOUNT, "owned_games", _day(5), _day(5), 200, '{"response": {}}'),
        (6, ACCOUNT, "owned_games", _day(6), _day(6), 200, "not json"),
    ]
    payloads = spark.createDataFrame(rows, SCHEMAS["library_payloads"])
    got = {r.payload_id: r.reason for r in LIB.payload_rejects(payloads).collect()}
    assert got == {1: "missing_field", 4: "status", 5: "no_games", 6: "bad_json"}
    # the newest valid response is the empty one: the account keeps no games
    assert LIB.library_snapshot(payloads).count() == 0


# Made-up board page for the test, shaped like the ranked page's markup.
PAGE = """
<article class="Box-row">
  <h2><a href="/acme/widget">acme / widget</a></h2>
  <span itemprop="programmingLanguage"> Go </span>
  <a class="Link Link--muted extra"><svg></svg> 12,345 </a>
  <a class="Link--muted Link"> 678 </a><br>
  <span class="extra float-sm-right">1,024 stars today</span>
</article>
<article class="other"><h2><a href="/not/ranked">ignored</a></h2></article>
<article class="Box-row-sponsored"><h2><a href="/sponsor/listing">Sponsored</a></h2></article>
<article class="Box-row">
  <h2><a href="//acme/notes">acme &amp; notes</a></h2>
  <a class="Link Link--muted">99,999</a><a class="Link Link--muted">0</a>
</article>
"""


def test_card_parser_reads_the_fixture_page():
    reason, cards = html_cards.read_cards(PAGE)
    assert reason is None
    assert cards == [(1, "acme/widget", "Go", 12345, 678, 1024), (2, "acme/notes", "", 99999, 0, 0)]


# Broken card markup made up for the test.
@pytest.mark.parametrize(
    "html, reason",
    [
        (None, "no_cards"),
        ("<html><body>nothing</body></html>", "no_cards"),
        ('<article class="Box-row"><h2>no link</h2><a class="Link Link--muted">1</a><a class="Link Link--muted">2</a></article>', "malformed_card"),
        ('<article class="Box-row"><h2><a href="/a/b">x</a></h2><a class="Link Link--muted">1</a></article>', "malformed_card"),
        ('<article class="Box-row"><h2><a href="/a/b">x</a></h2><a class="Link Link--muted">1.2k</a><a class="Link Link--muted">2</a></article>', "malformed_card"),
        ('<article class="Box-row"><h2><a href="/a/b">x</a></h2><a class="Link Link--muted">1</a><a class="Link Link--muted">2</a><span class="float-sm-right">, today</span></article>', "malformed_card"),
    ],
)
def test_card_parser_rejects(html, reason):
    assert html_cards.read_cards(html)[0] == reason


def test_k_suffix_today_reads_leading_digits():
    page = '<article class="Box-row"><h2><a href="/a/b">x</a></h2><a class="Link Link--muted">1</a><a class="Link Link--muted">2</a><span class="float-sm-right">1.2k stars today</span></article>'
    assert html_cards.read_cards(page)[1][0][5] == 1


def _cards(spark, rows):
    schema = "page_id long, spoken_language string, board_language string, date date, fetched_at timestamp, sort_index int, repository_name string, repo_language string, star_num long, fork_num long, repo_star_today long"
    return spark.createDataFrame(rows, schema)


def test_trending_statistics_from_cards(spark):
    cards = _cards(
        spark,
        [
            (1, "any", "any", dt.date(2024, 1, 1), _day(1), 5, "acme/w", "Go", 100, 10, 1),
            (2, "any", "go", dt.date(2024, 1, 1), _day(1) + dt.timedelta(hours=1), 2, "acme/w", "Go", 101, 10, 1),
            (3, "any", "any", dt.date(2024, 1, 3), _day(3), 7, "Acme/W", "Rust", 150, 12, 1),
        ],
    )
    repos = spark.createDataFrame([], SCHEMAS["repositories"])
    row = B.merge_stats(repos, B.card_stats(cards)).collect()[0]
    assert (row.name, row.language, row.first_in_trending, row.last_in_trending) == (
        "acme/w", "Go", dt.date(2024, 1, 1), dt.date(2024, 1, 3)
    )
    assert (row.top_in_trending, row.star_num, row.fork_num, row.in_trending_time) == (2, 150, 12, 2)
    # merging the same cards into the result changes nothing
    again = B.merge_stats(B.merge_stats(repos, B.card_stats(cards)), B.card_stats(cards)).collect()[0]
    assert again == row


def test_slice_replacement_keeps_other_slices(spark):
    stored = spark.createDataFrame(
        [
            ("any", "go", dt.date(2024, 1, 1), f"o/r{i}", i, 10, 1) for i in (1, 2, 3)
        ] + [("any", "any", dt.date(2024, 1, 1), "o/x", 1, 10, 1)],
        SCHEMAS["daily_ranks"],
    )
    cards = _cards(
        spark,
        [
            (9, "any", "go", dt.date(2024, 1, 1), _day(1), 1, "o/n1", "", 5, 1, 0),
            (9, "any", "go", dt.date(2024, 1, 1), _day(1), 2, "o/n2", "", 5, 1, 0),
        ],
    )
    nxt, _ = B.replace_slices(stored, cards)
    got = sorted((r.language, r.repository_name) for r in nxt.collect())
    assert got == [("any", "o/x"), ("go", "o/n1"), ("go", "o/n2")]


def _repo(name, summary, flush, last_day):
    return (name, "", None, None, None, None, None, None, None, None, summary, flush, None, last_day, 1, last_day, 1)


def test_refresh_candidates_boundaries(spark):
    as_of = dt.datetime(2024, 1, 31, tzinfo=UTC)
    today, other = dt.date(2024, 1, 31), dt.date(2024, 1, 20)
    recent = 1706600000
    rows = [
        _repo("a", None, recent, other),
        _repo("b", "t", None, other),
        _repo("c", "t", 1704931199, today),
        _repo("d", "t", 1704931200, today),
        _repo("e", "t", 1704931199, other),
        _repo("f", "", recent, today),
        _repo("g", "", 1704931199, today),
    ]
    repos = spark.createDataFrame(rows, SCHEMAS["repositories"])
    got = sorted(r.name for r in RP.refresh_candidates(repos, as_of).collect())
    assert got == ["a", "b", "c", "g"]


def _page(poll, account, items, page_index=1, max_page=1, code="Success"):
    body = {"code": code, "msg": "", "data": {"list": items, "page_index": page_index, "max_page": max_page}}
    return (poll * 10 + page_index, account, poll, page_index, _day(9), 200, json.dumps(body))


def _inst(uuid, stopped, status="shutdown", valid=True):
    return {"uuid": uuid, "status": status, "stopped_at": {"Valid": valid, "Time": stopped}}


IDLE_AS_OF = dt.datetime(2024, 1, 10, 4, 0, 30, tzinfo=UTC)  # 12:00:30 at +08:00


@pytest.mark.parametrize(
    "items, expected",
    [
        ([_inst("a", "2024-01-05T00:00:00+08:00"), _inst("b", "2024-01-02T00:00:00+08:00")], "b"),
        ([_inst("a", "2024-01-02T00:00:00+08:00"), _inst("b", "2024-01-02T00:00:00+08:00", status="running")], None),
        ([_inst("a", "2024-01-06T12:00:30+08:00")], None),
        ([_inst("a", "2024-01-06T12:00:29+08:00")], "a"),
        ([_inst("b", "2024-01-02T00:00:00+08:00"), _inst("a", "2024-01-02T00:00:00+08:00")], "b"),
        ([_inst("a", "0001-01-01T00:00:00Z", valid=False), _inst("b", "2024-01-05T00:00:00+08:00")], "b"),
        ([], None),
    ],
)
def test_idle_selection(spark, items, expected):
    pages = spark.createDataFrame([_page(1, 1, items)], SCHEMAS["instance_payloads"])
    parsed = I.parse_pages(pages)
    latest = I.latest_polls(I.poll_checks(parsed), IDLE_AS_OF)
    accepted = I.accepted_instances(I.explode_instances(parsed), latest)
    got = [r.uuid for r in I.earliest_idle(accepted, latest, IDLE_AS_OF).collect()]
    assert got == ([expected] if expected else [])
    if expected:
        plan = I.plan_actions(I.earliest_idle(accepted, latest, IDLE_AS_OF), IDLE_AS_OF).orderBy("step").collect()
        assert [(r.action, r.mode, r.shutdown_at) for r in plan] == [
            ("power_on", "non_gpu", None), ("timed_shutdown", None, "2024-01-10 12:15")
        ]


def test_time_without_offset_rejects_account(spark):
    pages = spark.createDataFrame([_page(1, 1, [_inst("a", "2024-01-02T00:00:00")])], SCHEMAS["instance_payloads"])
    latest = I.latest_polls(I.poll_checks(I.parse_pages(pages)), IDLE_AS_OF)
    assert [(r.reason, r.message) for r in I.account_rejects(latest).collect()] == [("bad_time", None)]


def test_missing_page_and_failing_code(spark):
    pages = spark.createDataFrame(
        [
            _page(1, 1, [_inst("a", "2024-01-02T00:00:00+08:00")], page_index=1, max_page=2),
            _page(2, 2, [], code="AuthorizeFailed"),
        ],
        SCHEMAS["instance_payloads"],
    )
    latest = I.latest_polls(I.poll_checks(I.parse_pages(pages)), IDLE_AS_OF)
    got = {r.account_id: (r.reason, r.message) for r in I.account_rejects(latest).collect()}
    assert got == {1: ("missing_page", None), 2: ("code", "")}


def test_scalars(spark):
    # Malformed counts, base64 and times are made up for the test.
    df = spark.createDataFrame(
        [("1,234 stars today", "\n12,345\n", "//a/b", "aGVs\nbG8=\n", "2024-01-01T00:00:00Z", " ok\n"),
         ("", "1.2k", "/x", "/w==", "2024-01-01T00:00:00+00:00", "　"),
         ("1.2k", None, None, "abc", None, None),
         ("hi, 12", None, None, None, None, None)],
        "a string, b string, c string, d string, e string, f string",
    )
    got = df.select(
        TX.first_count(F.col("a")), TX.grouped_int(F.col("b")), TX.path_to_name(F.col("c")),
        RP.decode_readme(F.col("d")), TM.iso_utc_epoch(F.col("e")), TX.strip(F.col("f")),
    ).collect()
    assert [tuple(r) for r in got] == [
        (1234, 12345, "a/b", "hello", 1704067200, "ok"),
        (0, None, "x", None, None, ""),
        (1, None, None, None, None, None),
        (None, None, None, None, None, None),
    ]


def test_summary_request_cuts_readme_by_code_points(spark):
    readme = "\U0001F600" * 2001
    needing = spark.createDataFrame([(1, "o/r", None, readme)], "payload_id long, name string, about string, readme string")
    msg = RP.summary_requests(needing).collect()[0].user_message
    assert "\n描述: None\n" in msg
    assert msg.count("\U0001F600") == 2000


def test_refresh_replaces_only_refreshed_accounts(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    old_rows = [
        (ACCOUNT, "10", _day(1), "Game", "x", 1, 1, 0, 0, 5),
        (ACCOUNT, "99", _day(1), "Gone", "x", 1, 1, 0, 0, 5),
        (8, "10", _day(1), "Game", "x", 2, 2, 0, 0, 6),
    ]
    schema = ", ".join(
        ["account_id bigint", "appid string", "snapshot_at timestamp", "game_name string", "img_icon_url string"]
        + [f"{c} bigint" for c in (*LIB.COUNTERS, "rtime_last_played")]
    )
    spark.createDataFrame(old_rows, schema).write.parquet(f"{folder}/old_snapshot")
    tables = f"{folder}/tables"
    _payloads(spark, [[_game(30, 30, 0, 0, 7)]]).write.parquet(f"{tables}/library_payloads.parquet")
    got = Q.library_refresh_run(spark, tables, out_dir=f"{folder}/out", previous_snapshot=f"{folder}/old_snapshot")
    rows = sorted((r.account_id, r.appid, r.playtime_forever) for r in got.collect())
    assert rows == [(ACCOUNT, "10", 30), (8, "10", 2)]
