"""Cloud-instance listings: polls, the idle veto and the action plan.

An account's listing is polled in pages; all pages of one ``poll_id`` form a
poll, timed by its earliest fetch.  Idle selection uses each account's
latest poll at or before the run time, never an older one, and only when
every page of it is usable.  One instance that is not shut down vetoes any
action for the account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollwise.functions import payload as P
from pollwise.functions import time as TM

#: Shown when a failing page carries no message.
UNKNOWN_ERROR = "未知错误"
POLL = ["account_id", "poll_id"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Page-level fields of each landed listing page (body parsed once)."""
    v = P.parse("body")
    parsed = pages.select(
        "payload_id", "account_id", "poll_id", "page_index", "fetched_at", "http_status",
        v.alias("_v"), F.col("body").rlike(r"^\s*\{").alias("_brace"),
    )
    status_ok = P.http_ok("http_status")
    obj_ok = F.col("_v").isNotNull() & F.coalesce(F.col("_brace"), F.lit(False))
    code_ok = F.coalesce(P.get(F.col("_v"), "$.code", "string") == F.lit("Success"), F.lit(False))
    msg = F.when(P.has_key(F.col("_v"), "$.msg"), P.get(F.col("_v"), "$.msg", "string")).otherwise(F.lit(UNKNOWN_ERROR))
    items = P.get_array(F.col("_v"), "$.data.list")
    return parsed.select(
        "payload_id", "account_id", "poll_id", "page_index", "fetched_at",
        status_ok.alias("status_ok"), obj_ok.alias("obj_ok"), code_ok.alias("code_ok"),
        msg.alias("msg"), P.get(F.col("_v"), "$.data.max_page", "bigint").alias("max_page"),
        items.alias("items"),
    )


def _element_fields(e) -> list:
    valid = F.try_variant_get(e, "$.stopped_at.Valid", "boolean")
    time_text = F.try_variant_get(e, "$.stopped_at.Time", "string")
    parsed = TM.iso_offset_time(time_text)
    return [
        F.try_variant_get(e, "$.uuid", "string").alias("uuid"),
        F.try_variant_get(e, "$.status", "string").alias("status"),
        valid.alias("valid"),
        F.when(F.coalesce(valid, F.lit(False)), parsed).alias("stop_time"),
        (~(F.coalesce(valid, F.lit(False)) & parsed.isNull())).alias("time_ok"),
    ]


def usable_pages(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("status_ok") & F.col("obj_ok") & F.col("code_ok"))


def explode_instances(parsed_pages: DataFrame) -> DataFrame:
    """One row per listed instance of each usable page, with list position."""
    ok = usable_pages(parsed_pages)
    exploded = ok.select(
        "payload_id", "account_id", "poll_id", "page_index", "fetched_at", F.posexplode("items").alias("pos", "_e")
    )
    return exploded.select(
        "payload_id", "account_id", "poll_id", "page_index", F.col("pos").cast("int").alias("pos"),
        *_element_fields(F.col("_e")),
    )


def flatten_instances(pages: DataFrame) -> DataFrame:
    return explode_instances(parse_pages(pages))


def page_flags(parsed_pages: DataFrame) -> DataFrame:
    """Page-level checks without the instance list: adds ``_listed`` and ``_time_bad``.

    ``_listed`` is true when the page has a list, even an empty one.
    ``_time_bad`` is true when a usable page lists an instance whose valid
    stop time is missing, malformed or lacks an offset.
    """
    bad_time_on_page = F.coalesce(
        F.exists(
            F.when(F.col("status_ok") & F.col("obj_ok") & F.col("code_ok"), F.col("items")),
            lambda e: F.coalesce(F.try_variant_get(e, "$.stopped_at.Valid", "boolean"), F.lit(False))
            & TM.iso_offset_time(F.try_variant_get(e, "$.stopped_at.Time", "string")).isNull(),
        ),
        F.lit(False),
    )
    return parsed_pages.withColumn("_listed", F.col("items").isNotNull()).withColumn("_time_bad", bad_time_on_page).drop("items")


def poll_checks(parsed_pages: DataFrame) -> DataFrame:
    return poll_checks_from_flags(page_flags(parsed_pages))


def poll_checks_from_flags(pages: DataFrame) -> DataFrame:
    """One row per poll: its time and the first failing check (NULL when usable).

    A page without a list counts as missing. ``bad_time`` is reported separately as ``time_bad`` so callers can accept
    polls whose only fault is a stop time.
    """
    listed = F.when(F.col("_listed"), F.col("page_index"))
    agg = pages.groupBy(*POLL).agg(
        F.min("fetched_at").alias("poll_time"),
        F.bool_or(~F.col("status_ok")).alias("_bad_status"),
        F.bool_or(~F.col("obj_ok")).alias("_bad_json"),
        F.bool_or(~F.col("code_ok")).alias("_bad_code"),
        F.min(
            F.when(F.col("status_ok") & F.col("obj_ok") & ~F.col("code_ok"), F.struct("page_index", "payload_id", "msg"))
        ).alias("_first_failing"),
        F.min(listed).alias("_first_page"),
        F.max(listed).alias("_last_page"),
        F.size(F.collect_set(listed)).alias("_pages"),
        F.max("max_page").alias("_max_page"),
        F.bool_or("_time_bad").alias("time_bad"),
    )
    pages_ok = F.coalesce(
        (F.col("_first_page") == 1) & (F.col("_last_page") == F.col("_max_page")) & (F.col("_pages") == F.col("_max_page")), F.lit(False)
    )
    reason = (
        F.when(F.col("_bad_status"), F.lit("status"))
        .when(F.col("_bad_json"), F.lit("bad_json"))
        .when(F.col("_bad_code"), F.lit("code"))
        .when(~pages_ok, F.lit("missing_page"))
    )
    return agg.select(
        *POLL, "poll_time", reason.alias("reason"), "time_bad",
        F.when(F.col("_bad_code") & ~F.col("_bad_status") & ~F.col("_bad_json"), F.col("_first_failing.msg")).alias("message"),
    )


def latest_polls(checks: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each account's latest poll at or before ``as_of`` (ties: greatest poll id)."""
    eligible = checks.filter(F.col("poll_time") <= TM.ts_literal(as_of))
    best = eligible.groupBy("account_id").agg(
        F.max_by(F.struct(*[c for c in checks.columns if c != "account_id"]), F.struct("poll_time", "poll_id")).alias("_p")
    )
    return best.select("account_id", "_p.*")


def open_polls(checks: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Polls that may still decide an account's plan as more pages land.

    Only a usable poll older than another usable one is closed. The time of a
    poll with missing pages can still move back, so none of its pages may go.
    """
    usable = latest_polls(checks.filter(F.col("reason").isNull()), as_of)
    newest = usable.select("account_id", F.struct("poll_time", "poll_id").alias("_newest"))
    closed = F.col("reason").isNull() & (F.struct("poll_time", "poll_id") < F.col("_newest"))
    return checks.join(newest, "account_id", "left").filter(~F.coalesce(closed, F.lit(False))).select(*POLL)


def account_rejects(latest: DataFrame) -> DataFrame:
    """Accounts whose latest poll cannot be used, with the first reason."""
    reason = F.coalesce(F.col("reason"), F.when(F.col("time_bad"), F.lit("bad_time")))
    return latest.filter(reason.isNotNull()).select(
        "account_id", "poll_id", reason.alias("reason"),
        F.when(F.col("reason") == "code", F.col("message")).alias("message"),
    )


def accepted_instances(instances: DataFrame, latest: DataFrame) -> DataFrame:
    """Instances of each account's latest poll when that poll is usable."""
    ok = latest.filter(F.col("reason").isNull() & ~F.col("time_bad")).select(*POLL)
    return instances.join(ok, POLL, "left_semi")


def all_shutdown(instances: DataFrame, latest: DataFrame) -> DataFrame:
    """Per usable account: instance count and whether every one is shut down."""
    ok = latest.filter(F.col("reason").isNull() & ~F.col("time_bad")).select(*POLL)
    counted = instances.groupBy(*POLL).agg(
        F.count(F.lit(1)).alias("instances"),
        F.bool_and(F.col("status").eqNullSafe("shutdown")).alias("_all"),
    )
    joined = ok.join(counted, POLL, "left")
    return joined.select(
        "account_id",
        F.coalesce("instances", F.lit(0).cast("bigint")).alias("instances"),
        F.coalesce("_all", F.lit(True)).alias("all_shutdown"),
    )


def idle_instances(accepted: DataFrame, as_of: dt.datetime, idle_days: int = 4) -> DataFrame:
    """Instances stopped strictly before ``as_of`` minus ``idle_days``."""
    cutoff = TM.ts_literal(as_of - dt.timedelta(days=idle_days))
    return accepted.filter(F.col("stop_time") < cutoff).select("account_id", "uuid", "stop_time", "page_index", "pos")


def earliest_idle(accepted: DataFrame, latest: DataFrame, as_of: dt.datetime, idle_days: int = 4) -> DataFrame:
    """At most one target per account: its longest-stopped idle instance.

    One aggregate per account computes the veto (every status exactly
    ``shutdown``) and the earliest idle instance in list order; the veto is
    evaluated over all instances, before any idle filter.
    """
    cutoff = TM.ts_literal(as_of - dt.timedelta(days=idle_days))
    idle = F.col("stop_time") < cutoff
    per_account = accepted.groupBy("account_id").agg(
        F.bool_and(F.col("status").eqNullSafe("shutdown")).alias("_all"),
        F.min(F.when(idle, F.struct("stop_time", "page_index", "pos", "uuid"))).alias("_t"),
    )
    return per_account.filter(F.col("_all") & F.col("_t").isNotNull()).select(
        "account_id", F.col("_t.uuid").alias("uuid"), F.col("_t.stop_time").alias("stop_time")
    )


def plan_actions(targets: DataFrame, as_of: dt.datetime, delay_minutes: int = 15) -> DataFrame:
    """Two ordered steps per target: power on without GPU, then a timed shutdown."""
    deadline = TM.minutes_later_local(as_of, delay_minutes)
    steps = F.array(
        F.struct(F.lit(1).alias("step"), F.lit("power_on").alias("action"), F.lit("non_gpu").alias("mode"),
                 F.lit(None).cast("string").alias("shutdown_at")),
        F.struct(F.lit(2).alias("step"), F.lit("timed_shutdown").alias("action"), F.lit(None).cast("string").alias("mode"),
                 F.lit(deadline).alias("shutdown_at")),
    )
    return targets.select("account_id", F.col("uuid").alias("instance_uuid"), F.explode(steps).alias("_s")).select(
        "account_id", F.col("_s.step").cast("int").alias("step"), "_s.action", "instance_uuid", "_s.mode", "_s.shutdown_at"
    )


def confirmed_actions(actions: DataFrame, replies: DataFrame) -> DataFrame:
    """Keep a timed shutdown only where power-on was reported successful."""
    v = P.parse("body")
    ok = replies.filter(
        P.http_ok("http_status")
        & F.coalesce(F.col("body").rlike(r"^\s*\{"), F.lit(False))
        & F.coalesce(F.try_variant_get(v, "$.code", "string") == F.lit("Success"), F.lit(False))
    ).select("account_id", F.col("instance_uuid")).distinct()
    first = actions.filter(F.col("step") == 1)
    second = actions.filter(F.col("step") == 2).join(ok, ["account_id", "instance_uuid"], "left_semi")
    return first.unionByName(second)


def fleet_status(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy("account_id", "status").agg(
        F.count(F.lit(1)).alias("instances"), F.min("stop_time").alias("oldest_stop")
    )


def status_changes(instances: DataFrame, checks: DataFrame) -> DataFrame:
    """Status transitions of each instance across usable polls in time order."""
    usable = checks.filter(F.col("reason").isNull()).select(*POLL, "poll_time")
    rows = instances.join(usable, POLL)
    per_poll = rows.groupBy("account_id", "uuid", "poll_id", "poll_time").agg(
        F.min_by("status", F.struct("page_index", "pos")).alias("status")
    )
    w = Window.partitionBy("account_id", "uuid").orderBy("poll_time", "poll_id")
    marked = per_poll.withColumn("prev_status", F.lag("status").over(w)).withColumn(
        "_n", F.row_number().over(w)
    )
    return marked.filter((F.col("_n") == 1) | ~F.col("status").eqNullSafe(F.col("prev_status"))).select(
        "account_id", "uuid", "poll_id", "poll_time", "prev_status", "status"
    )


def idle_history(instances: DataFrame, checks: DataFrame) -> DataFrame:
    """Every period in which an instance stayed stopped across successive usable polls that list it.

    A period ends when the status changes, or when a new stop time shows that
    the instance ran in between. Polls that report no stop time keep the one
    known before.
    """
    usable = checks.filter(F.col("reason").isNull()).select(*POLL, "poll_time")
    listed = instances.filter(F.col("uuid").isNotNull()).join(usable, POLL).groupBy("account_id", "uuid", "poll_time", "poll_id").agg(
        F.max_by(F.struct("status", "stop_time"), F.struct("page_index", "pos", "payload_id")).alias("_i")
    )
    order = ["poll_time", "poll_id"]
    w = Window.partitionBy("account_id", "uuid").orderBy(*order)
    stopped = F.col("_i.status").eqNullSafe("shutdown")
    runs = (
        listed.withColumn("_stopped", stopped).withColumn("_stop", F.col("_i.stop_time"))
        .withColumn("_next", F.lead("poll_time").over(w))
        .withColumn("_turn", (~F.col("_stopped").eqNullSafe(F.lag("_stopped").over(w))).cast("int"))
        .withColumn("_run", F.sum("_turn").over(w))
    )
    earlier = Window.partitionBy("account_id", "uuid", "_run").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ran_between = F.coalesce(F.col("_stop") != F.last("_stop", ignorenulls=True).over(earlier), F.lit(False)).cast("int")
    periods = runs.filter("_stopped").withColumn("_new", F.greatest(F.col("_turn"), ran_between)).withColumn("_period", F.sum("_new").over(w))
    found = periods.groupBy("account_id", "uuid", "_period").agg(
        F.min(F.struct("poll_time", "poll_id")).alias("_first"), F.max(F.struct("poll_time", "poll_id", "_next")).alias("_last"),
        F.max("_stop").alias("stop_time"), F.count(F.lit(1)).alias("polls"),
    )
    first_seen, last_seen = F.col("_first.poll_time"), F.col("_last.poll_time")
    idle = F.floor((F.unix_micros(last_seen) - F.unix_micros(F.coalesce("stop_time", first_seen))) / F.lit(1_000_000))
    return found.select(
        "account_id", "uuid", F.col("_first.poll_id").alias("first_poll_id"), "stop_time", first_seen.alias("first_seen"),
        last_seen.alias("last_seen"), "polls", idle.alias("idle_seconds"), F.col("_last._next").alias("ended_by"),
    )


def idle_targets(instances: DataFrame, checks: DataFrame, limits: tuple[int, ...]) -> DataFrame:
    """The instance that each usable poll would have picked under each idle limit, in days.

    The longest-stopped instance of a poll is the same for every limit; a limit
    only decides whether it has been idle long enough.
    """
    usable = checks.filter(F.col("reason").isNull() & ~F.col("time_bad")).select(*POLL, "poll_time")
    per_poll = instances.join(usable, POLL).groupBy(*POLL, "poll_time").agg(
        F.bool_and(F.col("status").eqNullSafe("shutdown")).alias("_all"),
        F.min(F.when(F.col("stop_time").isNotNull(), F.struct("stop_time", "page_index", "pos", "uuid"))).alias("_t"),
    )
    judged = per_poll.filter("_all AND _t IS NOT NULL").withColumn("idle_days", F.explode(F.array(*[F.lit(n) for n in limits])))
    cutoff = F.timestamp_micros(F.unix_micros("poll_time") - F.col("idle_days") * F.lit(86_400_000_000))
    return judged.filter(F.col("_t.stop_time") < cutoff).select(*POLL, "idle_days", "poll_time", "_t.uuid", "_t.stop_time")


def idle_durations(accepted: DataFrame, as_of: dt.datetime) -> DataFrame:
    micros = F.unix_micros(TM.ts_literal(as_of)) - F.unix_micros(F.col("stop_time"))
    return accepted.filter(F.col("stop_time").isNotNull()).select(
        "account_id", "uuid", "status", "stop_time", F.floor(micros / F.lit(86_400_000_000)).cast("int").alias("idle_days")
    )
