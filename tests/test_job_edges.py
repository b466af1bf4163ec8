"""Jobs on quiet days, retries without rows, and malformed input."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from pollwise.functions import payload
from pollwise.functions.html_cards import CardParser, read_cards
from pollwise.operators import boards, instances, repositories
from pollwise.operators.enrichment import enrich_rows
from pollwise.operators.instances import poll_checks_from_flags
from pollwise.plans import ledger
from pollwise.sources.tables import SCHEMAS
from pollwise.streaming.ledger import LedgerStream

DAY = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def owned(payload_id, account, appid, minutes, played):
    # a made-up library response with one game
    game = {"appid": appid, "name": "g", "img_icon_url": "", "playtime_forever": minutes, "playtime_windows_forever": minutes,
            "playtime_mac_forever": 0, "playtime_linux_forever": 0, "rtime_last_played": played}
    return (payload_id, account, "owned_games", DAY, DAY, 200, json.dumps({"response": {"game_count": 1, "games": [game]}}))


def store(spark, folder, payloads):
    spark.createDataFrame(payloads, SCHEMAS["library_payloads"]).write.parquet(f"{folder}/library_payloads.parquet")
    spark.createDataFrame([], SCHEMAS["play_ledger"]).write.parquet(f"{folder}/play_ledger.parquet")
    return str(folder)


def test_ledger_job_on_quiet_days_and_retries(spark, tmp_path):
    out = str(tmp_path / "out")
    first = store(spark, tmp_path / "a", [owned(1, 1, 10, 60, 5), owned(2, 2, 10, 30, 5)])
    later = store(spark, tmp_path / "b", [owned(3, 1, 10, 90, 9)])
    quiet = store(spark, tmp_path / "c", [])
    assert ledger.ledger_run(spark, quiet, out_dir=out, run_id="0").count() == 0
    assert ledger.ledger_run(spark, first, out_dir=out, run_id="1").count() == 2
    assert [r.playtime for r in ledger.ledger_run(spark, later, out_dir=out, run_id="2").collect()] == [30]
    library = spark.read.parquet(f"{out}/snapshot/run_id=2")
    assert {(r.account_id, r.playtime_forever) for r in library.collect()} == {(1, 90), (2, 30)}
    assert ledger.ledger_run(spark, quiet, out_dir=out, run_id="2").count() == 0
    assert spark.read.parquet(f"{out}/ledger_appended").count() == 2


def test_a_retried_run_replaces_its_rows_whatever_its_id(spark, tmp_path):
    tables = store(spark, tmp_path / "a", [owned(1, 1, 10, 60, 5), owned(2, 2, 10, 30, 5)])
    out = str(tmp_path / "out")
    for run_id in ("01", "01"):
        assert ledger.ledger_run(spark, tables, out_dir=out, run_id=run_id).count() == 2
    assert spark.read.schema(ledger.APPENDED_SCHEMA).parquet(f"{out}/ledger_appended").count() == 2


def test_a_page_without_a_list_is_a_missing_page(spark):
    # made-up listings: a whole one, an empty one, one whose second page has no list
    def page(poll, index, data):
        return (10 * poll + index, poll, poll, index, DAY, 200, json.dumps({"code": "Success", "data": data}))

    stopped = {"uuid": "u", "status": "shutdown", "stopped_at": {"Valid": False, "Time": None}}
    rows = [page(1, 1, {"list": [stopped], "max_page": 1}), page(2, 1, {"list": [], "max_page": 1}), page(3, 1, {"max_page": 1}), page(4, 1, {"list": [stopped], "max_page": 2}), page(4, 2, {"list": None, "max_page": 2})]
    parsed = instances.parse_pages(spark.createDataFrame(rows, SCHEMAS["instance_payloads"]))
    assert {r.poll_id: r.reason for r in instances.poll_checks(parsed).collect()} == {1: None, 2: None, 3: "missing_page", 4: "missing_page"}


def test_counts_too_large_for_their_column_stop_nothing(spark):
    # made-up card markup and detail responses
    card = '<article class="Box-row"><h2><a href="/a/b">x</a></h2><a class="Link Link--muted">{}</a><a class="Link Link--muted">3,000,000,000</a></article>'
    assert read_cards(card.format("9" * 20)) == ("malformed_card", [])
    rows = [(i, "any", "any", "u", DAY, DAY, 200, card.format(stars)) for i, stars in enumerate(["5", "9" * 20])]
    cards = boards.cards(boards.parse_pages(spark.createDataFrame(rows, SCHEMAS["board_pages"])))
    merged = boards.merge_stats(spark.createDataFrame([], SCHEMAS["repositories"]), boards.card_stats(cards)).collect()
    assert [(r.name, r.star_num, r.fork_num) for r in merged] == [("a/b", 5, None)]
    _, replacing = boards.replace_slices(spark.createDataFrame([], SCHEMAS["daily_ranks"]), cards)
    assert [r.repo_star for r in replacing.collect()] == [5]


def test_a_time_that_no_calendar_has_is_a_bad_time(spark):
    # made-up detail response from month 13
    body = json.dumps({"forks_count": 1, "pushed_at": "2026-13-01T00:00:00Z", "created_at": "2026-01-01T00:00:00Z"})
    details = repositories.parse_details(spark.createDataFrame([(1, "repo", "a/b", DAY, 200, body)], SCHEMAS["repo_payloads"]))
    assert [r.reason for r in details.collect()] == ["bad_time"]


def test_ledger_stream_may_begin_with_nothing_to_append(spark, tmp_path):
    stream = LedgerStream(spark, spark.createDataFrame([], SCHEMAS["play_ledger"]), str(tmp_path / "s"))
    for batch, rows in enumerate([[], [owned(1, 1, 10, 60, 5)]]):
        stream(spark.createDataFrame(rows, SCHEMAS["library_payloads"]), batch)
    assert spark.read.parquet(str(tmp_path / "s/ledger")).count() == 1


def test_only_whole_json_texts_are_read(spark):
    rows = [('{"a":1}', True), (' {"a":1}\n', True), ('{"a":1} trailing', False), ('{"a":1}{"a":2}', False), ('{"a":1},{"a":2}', False), ('{"a":1}],[1', False), ("", False), (None, False)]
    got = spark.createDataFrame(rows, "body string, good boolean").select("good", payload.parse("body").isNotNull().alias("read")).collect()
    assert all(r.good == r.read for r in got)


def test_a_huge_page_count_is_a_missing_page(spark):
    pages = spark.createDataFrame(
        [(1, 1, 1, 1, DAY, 3_000_000_000), (1, 2, 1, 2, DAY, 2), (1, 2, 2, 3, DAY, 2)],
        "account_id long, poll_id long, page_index int, payload_id long, fetched_at timestamp, max_page long",
    ).select("*", *(F.lit(True).alias(c) for c in ("status_ok", "obj_ok", "code_ok")), F.lit(None).cast("string").alias("msg"), F.lit(False).alias("_time_bad"), F.lit(True).alias("_listed"))
    assert {r.poll_id: r.reason for r in poll_checks_from_flags(pages).collect()} == {1: "missing_page", 2: None}


def test_cards_after_an_unclosed_one_are_found():
    card = '<article class="Box-row"><h2><a href="/a/{}">x</a></h2><meta itemprop="programmingLanguage"><span itemprop="programmingLanguage">C</span>'
    parser = CardParser()
    parser.feed(card.format(1) + card.format(2) + "</article>" + card.format(3))
    cards = parser.finish()
    assert [c.href for c in cards] == ["/a/1", "/a/2", "/a/3"]
    assert all(c.lang == [] for c in cards)


def test_every_request_is_made_once(spark, tmp_path):
    log = tmp_path / "calls"
    log.mkdir()

    def resolver(batch):
        for url in batch["url"]:
            with open(log / url, "a") as f:
                f.write("x")
        if "bad" in batch["name"].iloc[0]:
            raise ValueError("no answer")
        return batch.assign(http_status=200, body="{}")[["http_status", "body"]]

    rows = [(n, f"m-{n}", f"r-{n}") for n in ("a", "bad", "c")]
    found = enrich_rows(spark.createDataFrame(rows, "name string, repo_url string, readme_url string"), resolver)
    found.write.parquet(str(tmp_path / "found"))
    assert {p.name: p.read_text() for p in log.iterdir()} == dict.fromkeys(["m-a", "m-bad", "m-c", "r-a", "r-c"], "x")
