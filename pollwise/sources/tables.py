"""Declared schemas of the landed and stored tables, and their readers.

Tables are read with these schemas and never inferred, so a drifted file
fails loudly instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _TS, _D = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # one fetched ranked-board page
    "board_pages": _schema(
        ("page_id", _L), ("spoken_language", _S), ("board_language", _S), ("url", _S),
        ("fetched_at", _TS), ("landed_at", _TS), ("http_status", _I), ("html", _S),
    ),
    # stored ranks: one per board, UTC day and rank
    "daily_ranks": _schema(
        ("spoken_language", _S), ("language", _S), ("date", _D), ("repository_name", _S),
        ("sort_index", _I), ("repo_star", _I), ("repo_star_today", _I),
    ),
    # stored repository state, one row per name
    "repositories": _schema(
        ("name", _S), ("language", _S), ("fork_num", _I), ("star_num", _I), ("license", _S),
        ("last_updated", _L), ("created_at", _L), ("readme", _S), ("about", _S),
        ("about_link", _S), ("ai_summary", _S), ("last_flush_time", _L), ("delete_time", _L),
        ("first_in_trending", _D), ("top_in_trending", _I), ("last_in_trending", _D),
        ("in_trending_time", _I),
    ),
    # landed repository metadata / README responses
    "repo_payloads": _schema(
        ("payload_id", _L), ("kind", _S), ("repo_name", _S), ("fetched_at", _TS),
        ("http_status", _I), ("body", _S),
    ),
    # landed text-generation replies
    "summary_replies": _schema(
        ("reply_id", _L), ("repo_name", _S), ("requested_at", _TS), ("http_status", _I),
        ("body", _S),
    ),
    # landed owned-games / recently-played responses
    "library_payloads": _schema(
        ("payload_id", _L), ("account_id", _L), ("kind", _S), ("fetched_at", _TS),
        ("landed_at", _TS), ("http_status", _I), ("body", _S),
    ),
    # stored play ledger
    "play_ledger": _schema(
        ("id", _L), ("account_id", _L), ("appid", _S), ("game_name", _S), ("playtime", _I),
        ("playtime_windows", _I), ("playtime_mac", _I), ("playtime_linux", _I),
        ("rtime_last_played", _I), ("create_time", _TS), ("update_time", _TS),
    ),
    # landed pages of instance listings
    "instance_payloads": _schema(
        ("payload_id", _L), ("account_id", _L), ("poll_id", _L), ("page_index", _I),
        ("fetched_at", _TS), ("http_status", _I), ("body", _S),
    ),
    # landed power-on replies
    "power_replies": _schema(
        ("reply_id", _L), ("account_id", _L), ("instance_uuid", _S), ("requested_at", _TS),
        ("http_status", _I), ("body", _S),
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table of ``tables_dir`` with its declared schema.

    Projection and filters applied by callers reach the parquet scan. Columns
    that only name a table's partitions are left out.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name)).select(*SCHEMAS[name].names)


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan a table stored at an explicit path with the schema of ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)
