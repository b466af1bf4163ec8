"""Library snapshots and the play ledger, wired to the stored tables.

Queries read ``library_payloads`` and ``play_ledger`` from a tables folder.
``ledger_run`` and ``library_refresh_run`` are jobs: they write their
results into a fresh run folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.functions import time as TM
from pollwise.operators import ledger as L
from pollwise.operators import library as LIB
from pollwise.plans import query
from pollwise.session import run_folder
from pollwise.sources import sinks
from pollwise.sources.tables import read_table


#: Appended rows of all runs; run ids stay text, also where they look like numbers.
APPENDED_SCHEMA = (
    "id bigint, account_id bigint, appid string, game_name string, playtime bigint, playtime_windows bigint, playtime_mac bigint, "
    "playtime_linux bigint, rtime_last_played bigint, create_time timestamp, update_time timestamp, run_id string"
)


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "library_payloads")


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "play_ledger")


@query
def flatten_library(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per game of every valid owned-games response."""
    return LIB.flatten_library(_payloads(spark, tables_dir))


@query
def library_payload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owned-games responses that cannot serve as a snapshot, with the reason."""
    return LIB.payload_rejects(_payloads(spark, tables_dir))


@query
def flatten_recent_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recently-played responses, one row per listed game."""
    return LIB.flatten_recent_games(_payloads(spark, tables_dir))


@query
def library_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's games from its newest valid owned-games response."""
    return LIB.library_snapshot(_payloads(spark, tables_dir))


@query
def library_refresh_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None, previous_snapshot: str | None = None
) -> DataFrame:
    """Job: replace each refreshed account's stored library.

    Writes ``rejects`` (responses unusable as snapshots, with the reason)
    and ``snapshot``: the previous snapshot with every refreshed account's
    rows replaced by its newest valid response.  Returns the snapshot read
    back.
    """
    out = out_dir or run_folder(spark, "library_refresh")
    with sinks.reused(LIB.judge_owned_games(_payloads(spark, tables_dir))) as judged:
        sinks.write_table(LIB.rejects_of(judged), f"{out}/rejects")
        new = LIB.snapshot_of(judged)
        if previous_snapshot is not None:
            old = spark.read.parquet(previous_snapshot).select(*LIB.SNAPSHOT_COLUMNS)
            new = LIB.replace_snapshot(old, new, LIB.refreshed_accounts(judged))
        sinks.write_table(new, f"{out}/snapshot")
    return sinks.read_back(spark, f"{out}/snapshot", LIB.SNAPSHOT_COLUMNS)


@query
def ledger_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and game id: recorded minutes, latest last-played time, rows."""
    return L.ledger_totals(_ledger(spark, tables_dir))


@query
def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current snapshot game labelled new, changed or unchanged."""
    snapshot = LIB.library_snapshot(_payloads(spark, tables_dir))
    return L.snapshot_changes(snapshot, L.ledger_totals(_ledger(spark, tables_dir)))


def run_id_of(as_of: dt.datetime) -> str:
    return as_of.strftime("%Y%m%dT%H%M%SZ")


def _snapshot_before(spark: SparkSession, path: str, run_id: str) -> DataFrame | None:
    """The stored library of the newest run before ``run_id``, if there is one."""
    stored = sinks.read_if_present(spark, path)
    names = {m[1] for f in stored.inputFiles() if (m := re.search(r"/run_id=([^/]+)/", f))} if stored is not None else set()
    newest = max((n for n in names if n < run_id), default=None)
    return None if newest is None else spark.read.parquet(f"{path}/run_id={newest}").select(*LIB.SNAPSHOT_COLUMNS)


@query
def ledger_run(spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime | str | None = None,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Flagship job: new play-ledger rows from each account's newest snapshot.

    Steps: reject unusable owned-games responses (written with reasons);
    write the snapshot; aggregate ledger totals per (account, game id); left
    join the snapshot to them; keep games whose last-played time moved;
    subtract the recorded sums; number the rows above the greatest stored
    id; stamp the run time; append them as the ``run_id`` partition of the
    ledger's appended rows.  Rerunning with the same ``run_id`` overwrites
    that partition, also with no rows at all, and rows already appended under
    that run id are left out of the totals.  Accounts without a new response
    keep the library they had after the run before.
    """
    when = TM.as_timestamp(as_of)
    rid = run_id or run_id_of(when)
    out = out_dir or run_folder(spark, "ledger_run")
    payloads = _payloads(spark, tables_dir)
    ledger = _ledger(spark, tables_dir)
    appended_path = f"{out}/ledger_appended"
    earlier = sinks.read_if_present(spark, appended_path, APPENDED_SCHEMA)
    if earlier is not None:
        earlier = earlier.filter(F.col("run_id") != rid).select(*L.LEDGER_ROW_COLUMNS)
        ledger = ledger.select(*L.LEDGER_ROW_COLUMNS).unionByName(earlier)

    with sinks.reused(LIB.judge_owned_games(payloads)) as judged:
        sinks.write_table(LIB.rejects_of(judged), f"{out}/rejects")
        library = LIB.snapshot_of(judged)
        before = _snapshot_before(spark, f"{out}/snapshot", rid)
        if before is not None:
            library = LIB.replace_snapshot(before, library, LIB.refreshed_accounts(judged))
        sinks.write_table(library, f"{out}/snapshot/run_id={rid}")
    snapshot = spark.read.parquet(f"{out}/snapshot/run_id={rid}")

    rows = L.new_ledger_rows(snapshot, L.ledger_totals(ledger))
    with_ids = L.assign_ids(rows, L.max_ledger_id(ledger), L.KEY)
    stamped = L.stamp(with_ids, TM.ts_literal(when)).select(*L.LEDGER_ROW_COLUMNS)
    sinks.write_table(stamped, f"{appended_path}/run_id={rid}")
    return sinks.read_back(spark, f"{appended_path}/run_id={rid}", L.LEDGER_ROW_COLUMNS)


@query
def ledger_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows one run per landed snapshot would have appended, in one pass."""
    payloads = _payloads(spark, tables_dir)
    snaps = LIB.distinct_snapshots(payloads)
    games = LIB.explode_games(snaps)
    deduped = LIB.dedupe_games(games.drop("payload_id"), ["account_id", "snapshot_at", "appid"])
    totals = L.ledger_totals(_ledger(spark, tables_dir))
    return L.backfill(deduped, totals)


@query
def ledger_contract_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ledger rows breaking the table contract, with the rule."""
    return L.contract_violations(_ledger(spark, tables_dir))


def _distinct_games(payloads: DataFrame) -> DataFrame:
    snaps = LIB.distinct_snapshots(payloads)
    return LIB.explode_games(snaps).withColumnRenamed("snapshot_at", "fetched_at")


@query
def ledger_snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters of every account's games in each of its distinct library responses."""
    return LIB.snapshot_history(_payloads(spark, tables_dir))
