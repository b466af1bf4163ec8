"""The ledger job as a daily schedule on one lasting store.

One pass makes up for any number of days: it finds what each day's run would
have applied, knowing only what had landed by then, and appends all rows at
once. Running day by day gives the same rows.

The store below ``out_dir`` holds ``ledger`` (appended rows), ``snapshot`` (the
stored library after each pass), ``rejects`` and ``runs``. A pass counts only
once its days are recorded in ``runs``, so one that was interrupted leaves the
store as it was, and a repeated day replaces its rows even by none.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.operators import ledger as L
from pollwise.operators import library as LIB
from pollwise.plans import query
from pollwise.session import run_folder
from pollwise.sources import sinks
from pollwise.sources.tables import read_table

RUN_COLUMNS = ("run_date", "id", "account_id", "appid", "snapshot_at", "game_name", *L.DELTAS, "rtime_last_played")
_APPENDED_SCHEMA = (
    "id bigint, account_id bigint, appid string, snapshot_at timestamp, game_name string, "
    + ", ".join(f"{d} bigint" for d in (*L.DELTAS, "rtime_last_played"))
    + ", run_date date, pass string"
)
_RUNS_SCHEMA = "pass string, recorded_at timestamp, run_date date"


def _runs(spark: SparkSession, store: str) -> DataFrame:
    runs = sinks.read_if_present(spark, f"{store}/runs", _RUNS_SCHEMA)
    return runs if runs is not None else spark.createDataFrame([], _RUNS_SCHEMA)


def appended_rows(spark: SparkSession, store: str) -> DataFrame:
    """Rows that all runs so far have appended."""
    rows = sinks.read_if_present(spark, f"{store}/ledger", _APPENDED_SCHEMA)
    rows = rows if rows is not None else spark.createDataFrame([], _APPENDED_SCHEMA)
    return rows.join(_runs(spark, store), ["run_date", "pass"], "left_semi").select(*RUN_COLUMNS)


def stored_library(spark: SparkSession, store: str) -> DataFrame | None:
    """Every account's games after the newest pass; None before the first one."""
    newest = _runs(spark, store).agg(F.max_by("pass", "recorded_at")).first()[0]
    return None if newest is None else spark.read.parquet(f"{store}/snapshot/{newest}").select(*LIB.SNAPSHOT_COLUMNS)


@query
def ledger_daily_runs(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Job: run the ledger once for each landing day from ``first`` to ``last`` (default: all days).

    Each run sees the stored ledger and the rows of earlier runs in ``out_dir``.
    Accounts without a newer response keep their library and append nothing.
    Returns the rows of all runs so far, with ids above the stored ledger's.
    """
    store, own = out_dir or run_folder(spark, "ledger_daily"), uuid.uuid4().hex[:12]
    landed_on = F.to_date("landed_at")
    payloads = read_table(spark, tables_dir, "library_payloads")
    payloads = payloads if last is None else payloads.filter(landed_on <= F.lit(last))
    in_range = F.lit(True) if first is None else F.col("run_date") >= F.lit(first)
    days = payloads.select(landed_on.alias("run_date")).distinct().filter(in_range)

    sinks.write_table(LIB.judge_owned_games(payloads).drop("games"), f"{store}/judged/{own}")
    judged = spark.read.parquet(f"{store}/judged/{own}")
    sinks.write_table(LIB.rejects_of(judged), f"{store}/rejects/{own}")
    chosen = LIB.daily_choices(judged).filter(in_range)
    sinks.write_table(chosen, f"{store}/chosen/{own}")
    chosen = spark.read.parquet(f"{store}/chosen/{own}")

    earlier = appended_rows(spark, store).join(days, "run_date", "left_anti")
    ledger = read_table(spark, tables_dir, "play_ledger")
    known = ledger.select("id", *L.KEY, *L.DELTAS, "rtime_last_played").unionByName(earlier.select("id", *L.KEY, *L.DELTAS, "rtime_last_played"))
    applied = LIB.valid_owned_games(payloads.join(chosen, ["payload_id", "account_id"], "left_semi"))
    games = LIB.explode_games(applied).join(chosen.drop("account_id"), "payload_id")
    games = LIB.dedupe_games(games.drop("payload_id"), [*L.KEY, "run_date"])
    sinks.write_table(games, f"{store}/applied/{own}")
    games = spark.read.parquet(f"{store}/applied/{own}")

    before = earlier if first is None else earlier.filter(F.col("run_date") < F.lit(first))
    totals = L.ledger_totals(ledger.select(*L.KEY, *L.DELTAS, "rtime_last_played").unionByName(before.select(*L.KEY, *L.DELTAS, "rtime_last_played")))
    rows = L.assign_ids(L.backfill(games, totals, "run_date"), L.max_ledger_id(known), ["run_date", *L.KEY])
    sinks.replace_partitions(rows.withColumn("pass", F.lit(own)), f"{store}/ledger", ["run_date", "pass"])

    newest = chosen.groupBy("account_id").agg(F.max("run_date").alias("run_date"))
    library = games.join(newest, ["account_id", "run_date"], "left_semi").select(*LIB.SNAPSHOT_COLUMNS)
    stored = stored_library(spark, store)
    if stored is not None:
        library = LIB.replace_snapshot(stored, library, newest.select("account_id"))
    sinks.write_table(library, f"{store}/snapshot/{own}")
    record = days.select(F.lit(own).alias("pass"), F.current_timestamp().alias("recorded_at"), "run_date")
    sinks.replace_partitions(record.coalesce(1), f"{store}/runs", ["run_date"])
    return appended_rows(spark, store)
