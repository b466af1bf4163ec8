"""Game-library responses: validation, flattening and the current snapshot.

An owned-games response carries cumulative play counters for every game an
account owns.  A response serves as a snapshot only when it is a 200 JSON
object whose ``response.games`` array holds elements with all eight fields
the ledger reads; one bad element rejects the whole response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollwise.functions import payload as P

#: Fields every owned-games element must carry (a JSON null still counts).
REQUIRED_GAME_FIELDS = (
    "appid",
    "name",
    "img_icon_url",
    "playtime_forever",
    "playtime_windows_forever",
    "playtime_mac_forever",
    "playtime_linux_forever",
    "rtime_last_played",
)

COUNTERS = ("playtime_forever", "playtime_windows_forever", "playtime_mac_forever", "playtime_linux_forever")

SNAPSHOT_COLUMNS = (
    "account_id",
    "appid",
    "snapshot_at",
    "game_name",
    "img_icon_url",
    *COUNTERS,
    "rtime_last_played",
)


def judge_owned_games(payloads: DataFrame) -> DataFrame:
    """Owned-games rows with ``reason`` (NULL when valid) and the parsed ``games``.

    The body is parsed once; ``games`` is ``array<variant>`` for valid rows.
    """
    owned = payloads.filter(F.col("kind") == "owned_games")
    parsed = owned.select(
        "payload_id", "account_id", "fetched_at", "landed_at", "http_status",
        P.parse("body").alias("_v"), F.col("body").rlike(r"^\s*\{").alias("_brace"),
    )
    games = P.get_array(F.col("_v"), "$.response.games")
    missing = F.exists(games, _any_missing)
    reason = (
        F.when(~P.http_ok("http_status"), F.lit("status"))
        .when(F.col("_v").isNull() | ~F.coalesce(F.col("_brace"), F.lit(False)), F.lit("bad_json"))
        .when(games.isNull(), F.lit("no_games"))
        .when(missing, F.lit("missing_field"))
    )
    return parsed.select(
        "payload_id", "account_id", "fetched_at", "landed_at",
        reason.alias("reason"), games.alias("games"),
    )


def _any_missing(element):
    checks = [F.try_variant_get(element, f"$.{name}", "variant").isNull() for name in REQUIRED_GAME_FIELDS]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """One row per owned-games response that cannot serve as a snapshot."""
    return rejects_of(judge_owned_games(payloads))


def rejects_of(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("reason").isNotNull()).select("payload_id", "account_id", "reason")


def valid_owned_games(payloads: DataFrame) -> DataFrame:
    """Valid owned-games responses with their ``games`` array."""
    return valid_of(judge_owned_games(payloads))


def valid_of(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("reason").isNull()).drop("reason")


def game_fields(element) -> list:
    """Typed columns of one owned-games element."""
    return [
        F.try_variant_get(element, "$.appid", "bigint").cast("string").alias("appid"),
        F.try_variant_get(element, "$.name", "string").alias("game_name"),
        F.try_variant_get(element, "$.img_icon_url", "string").alias("img_icon_url"),
        *[F.try_variant_get(element, f"$.{c}", "bigint").alias(c) for c in COUNTERS],
        F.try_variant_get(element, "$.rtime_last_played", "bigint").alias("rtime_last_played"),
    ]


def explode_games(valid: DataFrame) -> DataFrame:
    """One row per game element of each valid response, with 0-based ``pos``."""
    exploded = valid.select(
        "payload_id", "account_id", F.col("fetched_at").alias("snapshot_at"),
        F.posexplode("games").alias("pos", "_g"),
    )
    return exploded.select(
        "payload_id", F.col("pos").cast("int").alias("pos"), "account_id", "snapshot_at",
        *game_fields(F.col("_g")),
    )


def flatten_library(payloads: DataFrame) -> DataFrame:
    """Every game element of every valid owned-games response."""
    return explode_games(valid_owned_games(payloads))


def distinct_snapshots(payloads: DataFrame) -> DataFrame:
    """Valid responses, one per (account, fetched_at): the greatest payload id.

    Equal fetch times are copies of one poll and count once.  Reduced with an
    aggregate (map-side combine), so a hot account does not land in one task.
    """
    valid = valid_owned_games(payloads)
    best = valid.groupBy("account_id", "fetched_at").agg(
        F.max_by(F.struct("payload_id", "games"), F.col("payload_id")).alias("_p")
    )
    return best.select("account_id", "fetched_at", "_p.payload_id", "_p.games")


def dedupe_games(games: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the last element of each appid repeated within one response."""
    cols = [c for c in games.columns if c not in keys and c != "pos"]
    agg = games.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("pos")).alias("_g"))
    return agg.select(*keys, "_g.*")


def library_snapshot(payloads: DataFrame) -> DataFrame:
    """Each account's games from its newest valid owned-games response.

    Newest is the greatest ``(fetched_at, payload_id)``; landing time plays no
    part.  One aggregate picks the response per account (partial max_by keeps
    one candidate per account per task), then its games are exploded.
    """
    return snapshot_of(judge_owned_games(payloads))


def snapshot_of(judged: DataFrame) -> DataFrame:
    """Newest valid response's games per account, from already judged responses."""
    valid = valid_of(judged)
    newest = valid.groupBy("account_id").agg(
        F.max_by(F.struct("payload_id", "fetched_at", "games"), F.struct("fetched_at", "payload_id")).alias("_p")
    )
    exploded = newest.select(
        "account_id", F.col("_p.fetched_at").alias("snapshot_at"), F.posexplode("_p.games").alias("pos", "_g")
    ).select("account_id", "snapshot_at", "pos", *game_fields(F.col("_g")))
    return dedupe_games(exploded, ["account_id", "appid"]).select(*SNAPSHOT_COLUMNS)


def refreshed_accounts(judged: DataFrame) -> DataFrame:
    """Accounts with a valid owned-games response (even an empty one) among judged responses."""
    return valid_of(judged).select("account_id").distinct()


def replace_snapshot(old: DataFrame, new: DataFrame, accounts: DataFrame) -> DataFrame:
    """Next snapshot table: refreshed accounts take their new games only.

    Games missing from a refreshed account's response disappear; accounts
    with no new response keep their stored rows.
    """
    kept = old.join(accounts, "account_id", "left_anti")
    return kept.unionByName(new.select(*old.columns))


def flatten_recent_games(payloads: DataFrame) -> DataFrame:
    """Recently-played responses, one row per listed game; no field required."""
    recent = payloads.filter((F.col("kind") == "recent_games") & P.http_ok("http_status"))
    parsed = recent.select(
        "payload_id", "account_id", "fetched_at",
        P.parse("body").alias("_v"), F.col("body").rlike(r"^\s*\{").alias("_brace"),
    )
    games = P.get_array(F.col("_v"), "$.response.games")
    usable = parsed.filter(F.coalesce(F.col("_brace"), F.lit(False)) & F.col("_v").isNotNull())
    exploded = usable.select(
        "payload_id", "account_id", "fetched_at", F.posexplode(games).alias("pos", "_g")
    )
    return exploded.select(
        "payload_id", F.col("pos").cast("int").alias("pos"), "account_id", "fetched_at",
        F.try_variant_get("_g", "$.appid", "bigint").alias("appid"),
        F.try_variant_get("_g", "$.name", "string").alias("name"),
        F.try_variant_get("_g", "$.playtime_2weeks", "bigint").alias("playtime_2weeks"),
    )


def daily_choices(judged: DataFrame) -> DataFrame:
    """For each landing day, the responses that a run at its end would apply: ``payload_id, account_id, run_date``.

    An account takes part in a day's run if its newest valid response of all
    that had landed by then landed on that day. Only ids and times are shuffled.
    """
    valid = judged.filter(F.col("reason").isNull())
    newest = F.struct("fetched_at", "payload_id")
    days = valid.groupBy("account_id", F.to_date("landed_at").alias("run_date")).agg(F.max(newest).alias("_newest"))
    before = Window.partitionBy("account_id").orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    known = days.withColumn("_known", F.max("_newest").over(before))
    chosen = known.filter(F.col("_known").isNull() | (F.col("_newest") > F.col("_known")))
    return chosen.select(F.col("_newest.payload_id").alias("payload_id"), "account_id", "run_date")


def snapshot_history(payloads: DataFrame) -> DataFrame:
    """Every game of every distinct valid response, which are numbered per account by fetch time.

    Responses with equal fetch times count once, as the one with the greatest
    id. They are numbered by their ids and times alone, before games unfold.
    """
    valid = valid_owned_games(payloads)
    newest = valid.groupBy("account_id", "fetched_at").agg(F.max("payload_id").alias("payload_id"))
    numbered = newest.select("payload_id", F.row_number().over(Window.partitionBy("account_id").orderBy("fetched_at")).alias("snapshot_no"))
    games = dedupe_games(explode_games(valid), ["payload_id", "appid"]).drop("img_icon_url")
    return games.join(numbered, "payload_id").select(
        "account_id", "appid", "snapshot_no", "snapshot_at", "payload_id", "game_name", *COUNTERS, "rtime_last_played"
    )


def snapshot_times(payloads: DataFrame) -> DataFrame:
    """Distinct valid responses per account with the previous one's fetch time.

    Works on response metadata only (no bodies), so the per-account window
    moves a few columns per poll.
    """
    valid = valid_owned_games(payloads).select("account_id", "fetched_at", "payload_id")
    snaps = valid.groupBy("account_id", "fetched_at").agg(F.max("payload_id").alias("payload_id"))
    w = Window.partitionBy("account_id").orderBy("fetched_at")
    return snaps.withColumn("prev_fetched_at", F.lag("fetched_at").over(w))
