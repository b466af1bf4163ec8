"""Positions of rows in an order, found without bringing a large group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwise.operators.ledger import assign_ids

#: Rows that look up their group together (as a power of two).
_PIECE_BITS = 16


def number_rows(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``id``, their number in ``order`` from 0. Rows are checkpointed; tied ones follow in any order."""
    before_first = rows.sparkSession.range(1).select(F.lit(-1).cast("long").alias("_base"))
    return assign_ids(rows, before_first, order)


def place_in_groups(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``first`` (number of the group's first row), ``size`` (rows of the group) and ``place`` (from 0).

    All rows are numbered together by group and order. A group's numbers are
    cut into pieces, and each piece looks up where its group begins.
    """
    numbered = number_rows(rows, [group, *order]).withColumn("_piece", F.shiftright("id", _PIECE_BITS))
    groups = numbered.groupBy(F.col(group).alias("_group")).agg(F.min("id").alias("first"), F.count("*").alias("size"))
    last = F.col("first") + F.col("size") - 1
    pieces = groups.withColumn("_at", F.explode(F.sequence(F.shiftright("first", _PIECE_BITS), F.shiftright(last, _PIECE_BITS))))
    placed = numbered.join(pieces, (F.col("_piece") == F.col("_at")) & F.col(group).eqNullSafe(F.col("_group")))
    return placed.withColumn("place", F.col("id") - F.col("first")).drop("_piece", "_at", "_group", "id")
