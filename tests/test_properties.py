"""Properties over generated inputs: one-pass backfill equals run-by-run ledger runs,
slice writes are idempotent, and results do not depend on partitioning."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pollwise.operators import ledger as L
from pollwise.operators import library as LIB
from pollwise.plans import ledger, repos, trending
from pollwise.sources.tables import SCHEMAS
from tests.brute import fold_backfill
from tests.support import spark_rows, tables_dir

UTC = dt.timezone.utc

counter = st.one_of(st.none(), st.integers(min_value=0, max_value=300))
game = st.fixed_dictionaries(
    {
        "appid": st.sampled_from([10, 11, 12]),
        "name": st.sampled_from(["A", "a", "A "]),
        "img_icon_url": st.just("x"),
        "playtime_forever": counter,
        "playtime_windows_forever": counter,
        "playtime_mac_forever": counter,
        "playtime_linux_forever": counter,
        "rtime_last_played": st.one_of(st.none(), st.integers(min_value=0, max_value=5)),
    }
)
snapshots = st.lists(st.lists(game, max_size=4), min_size=1, max_size=6)
ledger_rows = st.lists(
    st.tuples(st.sampled_from(["10", "11"]), counter, st.one_of(st.none(), st.integers(min_value=0, max_value=5))),
    max_size=3,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(runs=snapshots, stored=ledger_rows)
def test_backfill_equals_fold(spark, runs, stored):
    def day(n):
        return dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=n)

    payloads = [
        (i + 1, 7, "owned_games", day(i), day(i), 200, json.dumps({"response": {"games": games}}))
        for i, games in enumerate(runs)
    ]
    led = [(i + 1, 7, appid, "A", pt, pt, 0, 0, t, day(-1), day(-1)) for i, (appid, pt, t) in enumerate(stored)]
    p_df = spark.createDataFrame(payloads, SCHEMAS["library_payloads"])
    l_df = spark.createDataFrame(led, SCHEMAS["play_ledger"])
    games = LIB.dedupe_games(
        LIB.explode_games(LIB.distinct_snapshots(p_df)).drop("payload_id"), ["account_id", "snapshot_at", "appid"]
    )
    got = sorted((tuple(r) for r in L.backfill(games, L.ledger_totals(l_df)).collect()), key=repr)
    keys = ("id", "account_id", "appid", "game_name", "playtime", "playtime_windows", "playtime_mac",
            "playtime_linux", "rtime_last_played", "create_time", "update_time")
    expected = fold_backfill(
        [dict(zip(SCHEMAS["library_payloads"].names, p)) for p in payloads], [dict(zip(keys, r)) for r in led]
    )
    got = [tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime) else x for x in r) for r in got]
    expected = [tuple(x.astimezone(UTC).replace(tzinfo=None) if isinstance(x, dt.datetime) else x for x in r) for r in expected]
    assert got == sorted(expected, key=repr)


def test_slice_write_is_idempotent(spark):
    tables = tables_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = spark_rows(trending.replace_rank_slices(spark, tables, out_dir=out))
    again = spark_rows(trending.replace_rank_slices(spark, tables, out_dir=out))
    assert first == again


def test_ledger_run_retry_replaces_its_rows(spark):
    tables = tables_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = spark_rows(ledger.ledger_run(spark, tables, out_dir=out))
    again = spark_rows(ledger.ledger_run(spark, tables, out_dir=out))
    assert first == again
    assert spark.read.parquet(f"{out}/ledger_appended").count() == len(first)


def test_results_ignore_partitioning(spark):
    tables = tables_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = [spark_rows(f(spark, tables)) for f in (ledger.ledger_backfill, trending.lifetime_trending_stats)]
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = [spark_rows(f(spark, tables)) for f in (ledger.ledger_backfill, trending.lifetime_trending_stats)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_trending_run_on_its_own_outputs_changes_nothing(spark):
    tables = tables_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = trending.trending_run(spark, tables, out_dir=f"{out}/first")
    expected = spark_rows(first)
    # A tables folder holding the same pages and the job's own next state.
    again_dir = f"{out}/tables"
    spark.read.parquet(f"{tables}/board_pages.parquet").write.parquet(f"{again_dir}/board_pages.parquet")
    first.write.parquet(f"{again_dir}/repositories.parquet")
    spark.read.parquet(f"{out}/first/daily_ranks").select(*SCHEMAS["daily_ranks"].names).write.parquet(
        f"{again_dir}/daily_ranks.parquet"
    )
    again = trending.trending_run(spark, again_dir, out_dir=f"{out}/again")
    assert spark_rows(again) == expected
    ranks_first = spark_rows(spark.read.parquet(f"{out}/first/daily_ranks").select(*SCHEMAS["daily_ranks"].names))
    ranks_again = spark_rows(spark.read.parquet(f"{out}/again/daily_ranks").select(*SCHEMAS["daily_ranks"].names))
    assert ranks_again == ranks_first


def test_refresh_run_twice_gives_the_same_table(spark):
    tables = tables_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = repos.refresh_run(spark, tables, out_dir=f"{out}/first")
    again_dir = f"{out}/tables"
    for name in ("repo_payloads", "summary_replies"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{again_dir}/{name}.parquet")
    first.write.parquet(f"{again_dir}/repositories.parquet")
    again = repos.refresh_run(spark, again_dir, out_dir=f"{out}/again")
    assert spark_rows(again) == spark_rows(first)


def test_dense_ids_with_one_hot_account(spark):
    hot = spark.range(5000).select(F.lit(1).cast("long").alias("account_id"), F.format_string("%05d", "id").alias("appid"))
    rest = spark.range(300).select((F.col("id") + 2).alias("account_id"), F.lit("7").alias("appid"))
    rows = hot.unionByName(rest)
    base = spark.createDataFrame([(1000,)], "_base long")
    got = L.assign_ids(rows, base, L.KEY).orderBy("account_id", "appid").collect()
    assert [r.id for r in got] == list(range(1001, 1001 + 5300))
