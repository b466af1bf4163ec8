"""Idle-instance selection over landed instance listings.

Every query takes the run time ``as_of`` (default: the end of the landed
window), the idle limit in days and, for the plan, the shutdown delay.
``idle_run`` is the job: it writes the rejected accounts and the action
table into a fresh run folder and returns the actions read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pollwise.functions import time as TM
from pollwise.operators import instances as I
from pollwise.plans import query
from pollwise.session import run_folder
from pollwise.sources import sinks
from pollwise.sources.tables import read_table

ACTION_COLUMNS = ("account_id", "step", "action", "instance_uuid", "mode", "shutdown_at")


class _Listing:
    """Parsed pages, poll checks and each account's latest poll for one run."""

    def __init__(self, spark: SparkSession, tables_dir: str, as_of):
        self.as_of = TM.as_timestamp(as_of)
        self.pages = I.parse_pages(read_table(spark, tables_dir, "instance_payloads"))
        self.instances = I.explode_instances(self.pages)
        self.checks = I.poll_checks(self.pages)
        self.latest = I.latest_polls(self.checks, self.as_of)
        self.accepted = I.accepted_instances(self.instances, self.latest)


@query
def flatten_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per listed instance of every successful page."""
    return I.flatten_instances(read_table(spark, tables_dir, "instance_payloads"))


@query
def idle_account_rejects(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Accounts whose latest poll cannot be used, with the first reason."""
    return I.account_rejects(_Listing(spark, tables_dir, as_of).latest)


@query
def all_shutdown_accounts(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Per usable account: whether every instance of its latest poll is shut down."""
    listing = _Listing(spark, tables_dir, as_of)
    return I.all_shutdown(listing.accepted, listing.latest)


@query
def idle_instances(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, idle_days: int = 4
) -> DataFrame:
    """Instances of usable latest polls stopped for more than the idle limit."""
    listing = _Listing(spark, tables_dir, as_of)
    return I.idle_instances(listing.accepted, listing.as_of, idle_days)


@query
def earliest_idle(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, idle_days: int = 4
) -> DataFrame:
    """At most one target per account: the longest-stopped idle instance, if none vetoes."""
    listing = _Listing(spark, tables_dir, as_of)
    return I.earliest_idle(listing.accepted, listing.latest, listing.as_of, idle_days)


def _actions(spark, tables_dir, as_of, idle_days, delay_minutes) -> tuple[DataFrame, DataFrame]:
    listing = _Listing(spark, tables_dir, as_of)
    targets = I.earliest_idle(listing.accepted, listing.latest, listing.as_of, idle_days)
    return I.plan_actions(targets, listing.as_of, delay_minutes), I.account_rejects(listing.latest)


@query
def idle_run(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime | None = None,
    idle_days: int = 4,
    delay_minutes: int = 15,
    out_dir: str | None = None,
) -> DataFrame:
    """Job: plan power-on then a timed shutdown of each account's longest-idle instance.

    Reads the listing pages with a declared schema, writes ``rejects``
    (accounts whose latest poll is unusable, with the reason) and
    ``actions``, and returns the actions read back.
    """
    out = out_dir or run_folder(spark, "idle_run")
    actions, rejects = _actions(spark, tables_dir, as_of, idle_days, delay_minutes)
    sinks.write_table(rejects, f"{out}/rejects")
    sinks.write_table(actions, f"{out}/actions")
    return sinks.read_back(spark, f"{out}/actions", ACTION_COLUMNS)


@query
def confirm_power_actions(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, idle_days: int = 4, delay_minutes: int = 15
) -> DataFrame:
    """The action plan, keeping a timed shutdown only after a successful power-on."""
    actions, _ = _actions(spark, tables_dir, as_of, idle_days, delay_minutes)
    return I.confirmed_actions(actions, read_table(spark, tables_dir, "power_replies"))


@query
def fleet_status_summary(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Instances by status per account, from each account's latest usable poll."""
    return I.fleet_status(_Listing(spark, tables_dir, as_of).accepted)


@query
def instance_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each instance's first appearance and every status change across usable polls."""
    pages = I.parse_pages(read_table(spark, tables_dir, "instance_payloads"))
    return I.status_changes(I.explode_instances(pages), I.poll_checks(pages))


@query
def idle_duration_report(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Whole days each stopped instance of a usable latest poll has been idle."""
    listing = _Listing(spark, tables_dir, as_of)
    return I.idle_durations(listing.accepted, listing.as_of)


@query
def instance_idle_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every period an instance stayed stopped, and how long that lasted."""
    pages = I.parse_pages(read_table(spark, tables_dir, "instance_payloads"))
    return I.idle_history(I.explode_instances(pages), I.poll_checks(pages))


@query
def idle_policy_backtest(spark: SparkSession, tables_dir: str, limits: tuple[int, ...] = (4, 7)) -> DataFrame:
    """The power-on that each past poll would have led to under each idle limit."""
    pages = I.parse_pages(read_table(spark, tables_dir, "instance_payloads"))
    return I.idle_targets(I.explode_instances(pages), I.poll_checks(pages), limits)
