"""Landed tables equal what pollers wrote; unreadable lines are set aside; nothing lands twice."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pollwise.plans.responses import classify_responses, landed_responses
from pollwise.sources.landing import RESPONSE_TABLES, as_lines, land_responses, quarantined
from pollwise.sources.tables import read_table
from tests.support import spark_rows, tables_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_landed_tables_equal_their_originals(spark, tmp_path, scale):
    source, raw, landed = tables_dir(scale), str(tmp_path / "raw"), str(tmp_path / "tables")
    for name in RESPONSE_TABLES:
        as_lines(read_table(spark, source, name)).write.text(f"{raw}/{name}")
    for _ in range(2):  # the second run finds nothing new
        land_responses(spark, raw, landed)
        for name in RESPONSE_TABLES:
            want, got = read_table(spark, source, name), read_table(spark, landed, name)
            assert got.schema == want.schema
            sums = F.sum(F.xxhash64(*want.columns).cast("decimal(38, 0)")), F.count("*")
            assert got.agg(*sums).first() == want.agg(*sums).first(), name
    assert quarantined(spark, landed).count() == 0
    assert spark_rows(classify_responses(spark, landed)) == spark_rows(classify_responses(spark, source))


def test_bad_lines_are_set_aside_and_later_files_are_added(spark, tmp_path):
    # made-up raw lines: one good, the others broken in one way each
    good = '{"reply_id":"1","account_id":"2","instance_uuid":"u","requested_at":"2027-01-01 00:00:00.000001","http_status":"200","body":" a\\r\\n\\u2028\\"é "}'
    bad = ['{"reply_id":"1", cut off', good.replace('"1"', '"one"'), good.replace('"account_id":"2",', ""), good.replace("2027-01-01", "2027-13-01"), "{}"]
    folder, landed = tmp_path / "raw" / "power_replies", str(tmp_path / "tables")
    for name in RESPONSE_TABLES:
        (tmp_path / "raw" / name).mkdir(parents=True)
    (folder / "a.txt").write_text("\n".join([good, *bad]) + "\n")
    land_responses(spark, str(tmp_path / "raw"), landed)
    row = read_table(spark, landed, "power_replies").collect()
    assert [(r.reply_id, r.body, r.http_status) for r in row] == [(1, ' a\r\n\u2028"é ', 200)]
    assert row[0].requested_at.replace(tzinfo=dt.timezone.utc).microsecond == 1
    reasons = sorted(r.reason for r in quarantined(spark, landed).collect())
    assert reasons == ["bad_reply_id", "bad_requested_at", "missing_account_id", "missing_reply_id", "unreadable"]
    (folder / "b.txt").write_text(good.replace('"1"', '"7"') + "\n")
    land_responses(spark, str(tmp_path / "raw"), landed)
    assert sorted(r.id for r in landed_responses(spark, landed).collect()) == [1, 7]
