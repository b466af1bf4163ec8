"""The play ledger: totals, change detection, new rows and backfill.

The ledger holds one row per observed change of a game for an account: the
minutes gained since the previous row (a game's first row holds its whole
total).  A run compares the current snapshot with the ledger totals and
appends a row for every game whose last-played time moved; counters that
changed without a new last-played time wait for the next such row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollwise.operators.library import COUNTERS

#: Ledger delta columns, matching the snapshot counters in ``COUNTERS`` order.
DELTAS = ("playtime", "playtime_windows", "playtime_mac", "playtime_linux")
KEY = ["account_id", "appid"]

LEDGER_ROW_COLUMNS = (
    "id", "account_id", "appid", "game_name", *DELTAS, "rtime_last_played", "create_time", "update_time",
)


def ledger_totals(ledger: DataFrame, group_by_name: bool = False) -> DataFrame:
    """Per (account, game id): summed deltas, latest last-played time, row count.

    Grouped by the game id only, so a renamed game stays one group.  With
    ``group_by_name`` a rename splits the group (kept for comparison with
    name-grouped histories).  Partial aggregation runs before the shuffle,
    so a hot game id does not overload one task.
    """
    keys = KEY + (["game_name"] if group_by_name else [])
    return ledger.groupBy(*keys).agg(
        *[F.sum(F.col(d).cast("bigint")).alias(d) for d in DELTAS],
        F.max(F.col("rtime_last_played").cast("bigint")).alias("max_rtime_last_played"),
        F.count(F.lit(1)).alias("rows"),
    )


def _changed(snapshot_time, recorded_time, has_totals):
    """Emit rule: no totals, NULL recorded time, or a different non-NULL time."""
    return (
        ~has_totals
        | recorded_time.isNull()
        | (snapshot_time.isNotNull() & (snapshot_time != recorded_time))
    )


def join_totals(snapshot: DataFrame, totals: DataFrame) -> DataFrame:
    """Snapshot left-joined to ledger totals on (account, game id)."""
    t = totals.select(
        *KEY, *[F.col(d).alias(f"_sum_{d}") for d in DELTAS],
        "max_rtime_last_played", F.lit(True).alias("_has_totals"),
    )
    return snapshot.join(t, KEY, "left").withColumn("_has_totals", F.coalesce("_has_totals", F.lit(False)))


def snapshot_changes(snapshot: DataFrame, totals: DataFrame) -> DataFrame:
    """Label each snapshot game ``new``, ``changed`` or ``unchanged``."""
    joined = join_totals(snapshot, totals)
    status = (
        F.when(~F.col("_has_totals"), F.lit("new"))
        .when(_changed(F.col("rtime_last_played"), F.col("max_rtime_last_played"), F.col("_has_totals")), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(*KEY, status.alias("status"))


def new_ledger_rows(snapshot: DataFrame, totals: DataFrame) -> DataFrame:
    """Rows a run appends (without ids and audit times).

    Each counter is the snapshot value minus the ledger sum, or the snapshot
    value when the sum is NULL; zero and negative deltas are kept.
    """
    joined = join_totals(snapshot, totals)
    emit = joined.filter(_changed(F.col("rtime_last_played"), F.col("max_rtime_last_played"), F.col("_has_totals")))
    return emit.select(
        *KEY, "game_name",
        *[F.coalesce(F.col(c) - F.col(f"_sum_{d}"), F.col(c)).alias(d) for c, d in zip(COUNTERS, DELTAS)],
        "rtime_last_played",
    )


def max_ledger_id(ledger: DataFrame) -> DataFrame:
    """One-row frame with the greatest stored id (0 for an empty ledger)."""
    return ledger.agg(F.coalesce(F.max("id"), F.lit(0).cast("bigint")).alias("_base"))


def assign_ids(rows: DataFrame, base: DataFrame, order: list[str], start_col: str = "_base") -> DataFrame:
    """Dense ids above ``base`` following the total order of ``order``.

    Rows are range-partitioned on the order columns (so one hot account
    spreads over several partitions) and sorted within each partition; each
    row's position inside its partition is read from
    ``monotonically_increasing_id`` (partition index in the high bits, row
    number in the low 33) and kept by a checkpoint, so both passes see the
    same rows in the same places.  Partition offsets come from a frame with
    one row per partition, the only thing ordered globally, broadcast to the
    rows: no second shuffle of the rows is needed.
    """
    spark = rows.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (
        rows.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33))
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the prefix sum runs over at most shuffle.partitions rows.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
        F.lit(1).alias("_one"),
    ).join(base.withColumn("_one", F.lit(1)), "_one").drop("_one")
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn("id", F.col(start_col) + F.coalesce(F.col("_before"), F.lit(0)) + F.col("_pos") + 1)
        .drop("_part", "_pos", "_before", start_col)
    )


def stamp(rows: DataFrame, as_of_col) -> DataFrame:
    """Audit columns of appended rows: both times are the run time."""
    return rows.withColumn("create_time", as_of_col).withColumn("update_time", as_of_col)


def backfill(snapshots: DataFrame, totals: DataFrame, order: str = "snapshot_at") -> DataFrame:
    """Rows that one run per snapshot would append, in one pass.

    ``snapshots`` holds (account_id, appid, snapshot_at, game_name, counters,
    rtime_last_played), one row per game and snapshot; ``totals`` is the
    ledger state before the first snapshot.  Per game, in the order of the
    column ``order``, which the result keeps:

    * the recorded last-played time before a run is the greatest time of the
      stored ledger and of every earlier snapshot (a snapshot that did not
      emit carried either no time or the recorded one, so it cannot change
      the maximum);
    * a row is emitted when the game had no ledger rows and no earlier
      snapshot, the recorded time is NULL, or the snapshot's non-NULL time
      differs from it;
    * an emitted counter is the snapshot value minus the last earlier
      emitted non-NULL value of that counter (the stored sum before any), or
      the whole value when there is none.

    Both windows are partitioned by (account, game id), so the work spreads
    over games and a hot account or game id never becomes one task.
    """
    joined = join_totals(snapshots, totals)
    w_prev = Window.partitionBy(*KEY).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    w_first = Window.partitionBy(*KEY).orderBy(order)
    marked = joined.withColumn(
        "_recorded", F.greatest(F.col("max_rtime_last_played"), F.max("rtime_last_played").over(w_prev))
    ).withColumn("_first", F.row_number().over(w_first) == 1)
    known = F.col("_has_totals") | ~F.col("_first")
    emitted = marked.filter(_changed(F.col("rtime_last_played"), F.col("_recorded"), known))
    deltas = []
    for c, d in zip(COUNTERS, DELTAS):
        prior = F.coalesce(F.last(F.col(c), ignorenulls=True).over(w_prev), F.col(f"_sum_{d}"))
        deltas.append(F.coalesce(F.col(c) - prior, F.col(c)).alias(d))
    return emitted.select(*KEY, *dict.fromkeys((order, "snapshot_at")), "game_name", *deltas, "rtime_last_played")


def contract_violations(ledger: DataFrame) -> DataFrame:
    """Ledger rows breaking the table contract, one row per row and rule.

    ``missing``: NULL account or game id; ``too_long``: game id or name over
    255 characters; ``duplicate``: a retried run's copy, i.e. another row
    equal in every recorded column (NULLs equal) with a smaller id.  Copies
    are found by grouping on the recorded columns (partial min before the
    shuffle) and joining back, so a hot group is split by AQE skew handling
    rather than sorted in one task.
    """
    content = ["account_id", "appid", "game_name", *DELTAS, "rtime_last_played", "create_time"]
    missing = ledger.filter(F.col("account_id").isNull() | F.col("appid").isNull()).select(
        "id", F.lit("missing").alias("rule")
    )
    too_long = ledger.filter(
        (F.char_length("appid") > 255) | (F.char_length("game_name") > 255)
    ).select("id", F.lit("too_long").alias("rule"))
    firsts = ledger.groupBy(*content).agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("_n")).filter(
        F.col("_n") > 1
    )
    cond = [ledger[c].eqNullSafe(firsts[c]) for c in content]
    dup = (
        ledger.join(firsts, cond, "inner")
        .filter(ledger["id"] > firsts["_first"])
        .select(ledger["id"], F.lit("duplicate").alias("rule"))
    )
    return missing.unionByName(too_long).unionByName(dup)
