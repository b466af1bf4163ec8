"""Late pages in the idle stream, and stores whose first write was interrupted."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from pollwise.operators.instances import open_polls
from pollwise.plans.idle import idle_run
from pollwise.sources import sinks
from pollwise.sources.tables import read_table
from pollwise.streaming.idle import IdleStream
from tests.support import spark_rows, tables_dir


@pytest.mark.parametrize("share", [0.4, 1.0])
def test_idle_plan_is_the_same_when_pages_land_in_any_order(spark, share):
    tables = tables_dir("sf0.001")
    pages = read_table(spark, tables, "instance_payloads")
    as_of = pages.agg(F.percentile_approx("fetched_at", share)).first()[0].astimezone()
    stream = IdleStream(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), as_of)
    for part in range(3):
        stream(pages.filter(F.pmod(F.xxhash64("payload_id"), F.lit(3)) == part), part)
    expected = idle_run(spark, tables, as_of=as_of)
    assert spark_rows(stream.plan.read(1 << 62).select(*expected.columns)) == spark_rows(expected)


def test_only_usable_polls_before_another_usable_one_are_closed(spark):
    rows = [(1, 1, 1, None), (1, 2, 2, "missing_page"), (1, 3, 3, None), (1, 4, 9, None), (2, 5, 1, "missing_page")]
    checks = spark.createDataFrame(rows, "account_id long, poll_id long, day int, reason string").withColumn(
        "poll_time", F.make_timestamp(F.lit(2024), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0))
    )
    as_of = checks.filter("day = 3").first().poll_time.astimezone()
    assert {r.poll_id for r in open_polls(checks, as_of).collect()} == {2, 3, 4, 5}


def test_interrupted_seeding_is_repeated_and_finished_seeding_is_not(spark):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ranks"
    stored = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d")], "v int, day string").selectExpr("v", "day")
    new = spark.createDataFrame([(9, "c")], "v int, day string")
    sinks.replace_partitions(stored.filter("day = 'a'"), store, ["day"])  # as an interrupted first write leaves it
    for _ in range(2):
        sinks.replace_slices(stored, new, store, ["day"])
        assert spark_rows(spark.read.parquet(store)) == [(1, "a"), (1, "b"), (3, "d"), (9, "c")]
    sinks.replace_slices(stored, spark.createDataFrame([(5, "a")], "v int, day string"), store, ["day"])
    assert spark_rows(spark.read.parquet(store)) == [(1, "b"), (3, "d"), (5, "a"), (9, "c")]
