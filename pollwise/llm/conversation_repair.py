"""Repair of conversations whose turns are missing, repeated, empty, cut off or wrongly attributed.

A sound conversation is empty, or has an optional system turn and then pairs of
a user and an assistant turn. The cheapest edits that lead there are found by
weighted parsing of intervals. The grammar is in Chomsky normal form: a symbol
``(p, q)`` stands for turns that lead from state p to state q, and is made of
``(p, r)`` and ``(r, q)`` side by side. Each cell of the chart holds the least
(cost, edits) of every symbol over one span of turns, with insertions closed in.

Any way to halve a span gives the same cell for such a grammar, so spans are
joined pairwise from single turns upwards. Long conversations are cut into
spans that separate tasks work on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwise.llm.places import place_in_groups
from pollwise.session import run_folder

#: What a turn does to each state, by the first letter of its role. States: 0 nothing yet,
#: 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
STEPS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
#: A sound conversation may end in these.
SOUND = (0, 3)
#: Edits: keep, change the role, delete, insert an empty turn; and the price of keeping a turn that is cut off.
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
CUT_OFF_COST = 3
#: Turns, or spans of turns, joined in one task.
SPAN = 64

SYMBOLS = [(0, 0), (0, 1), (0, 2), (0, 3), (1, 1), (1, 2), (1, 3), (2, 2), (2, 3), (3, 2), (3, 3)]
_RULES = [[(SYMBOLS.index((p, r)), SYMBOLS.index((r, q))) for r in range(4) if (p, r) in SYMBOLS and (r, q) in SYMBOLS] for p, q in SYMBOLS]

Cell = tuple  # per symbol: (cost, edits), or None where there is no way
_SPACES = "\t\n\x0b\x0c\r "


def join_cells(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    found = []
    for rules in _RULES:
        ways = [(left[a][0] + right[b][0], left[a][1] + right[b][1]) for a, b in rules if left[a] and right[b]]
        found.append(min(ways) if ways else None)
    return tuple(found)


def _cell(ways: dict[tuple[int, int], tuple[int, str]]) -> Cell:
    return tuple(ways.get(s) for s in SYMBOLS)


@lru_cache
def insertions() -> Cell:
    """The cell of no turns at all: whatever insertions alone can do."""
    cell = _cell({(p, p): (0, "") for p in range(4)})
    one = _cell({(p, p): (0, "") for p in range(4)} | {(p, q): (COST[INSERT], INSERT) for r in "ua" for p, q in STEPS[r].items()})
    while (longer := join_cells(cell, one)) != cell:
        cell = longer
    return cell


@lru_cache(maxsize=4096)
def turn_cell(initial: str, fault: str | None) -> Cell:
    """The cell of one turn, with insertions on both sides."""
    ways = {(p, p): (COST[DELETE], DELETE) for p in range(4)}
    if fault in (None, "truncated"):
        extra = CUT_OFF_COST if fault else 0
        edits = [(r, COST[REROLE] + extra, REROLE) for r in "ua"] + [(initial, COST[KEEP] + extra, KEEP)]
        for role, cost, edit in edits:
            for p, q in STEPS.get(role, {}).items():
                ways[p, q] = min(ways.get((p, q), (cost, edit)), (cost, edit))
    return join_cells(join_cells(insertions(), _cell(ways)), insertions())


def join_spans(cells: list[Cell]) -> Cell:
    """The cell over neighbouring spans, joined pairwise until one is left."""
    while len(cells) > 1:
        pairs = [join_cells(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[2 * len(pairs) :]
    return cells[0]


_SPAN_SCHEMA = "first long, size long, place long, costs array<long>, edits array<string>, roles string"


def _joined(to_cell):
    """Turn rows with a list of ``parts`` into one cell each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, roles = [], []
            for i in range(batch.num_rows):
                parts = batch["parts"][i].as_py()
                found.append(join_spans([to_cell(p) for p in parts]))
                roles.append("".join(p["roles"] for p in parts))
            yield pa.record_batch(
                [
                    batch["first"], batch["size"], batch["place"],
                    pa.array([[c and c[0] for c in cell] for cell in found], pa.list_(pa.int64())),
                    pa.array([[c and c[1] for c in cell] for cell in found], pa.list_(pa.string())), pa.array(roles, pa.string()),
                ],
                names=["first", "size", "place", "costs", "edits", "roles"],
            )

    return run


def _in_spans(rows: DataFrame, columns: list[str]) -> DataFrame:
    grouped = rows.groupBy("first", "size", F.floor(F.col("place") / SPAN).cast("long").alias("span"))
    return grouped.agg(F.array_sort(F.collect_list(F.struct("place", *columns))).alias("parts")).select(
        "first", F.ceil(F.col("size") / SPAN).cast("long").alias("size"), F.col("span").alias("place"), "parts"
    )


def review_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) in order, each with its first ``fault``.

    A turn is blank if it holds only white space, a duplicate if an earlier one
    has its role and text, and truncated unless it ends in ``.``, ``!`` or ``?``.
    ``first`` identifies the conversation, ``size`` counts its turns, and
    ``place`` is a turn's position from 0.
    """
    plain = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    placed = place_in_groups(plain, "conv_id", ["turn", "role", "text"])
    originals = placed.groupBy("first", "role", "text").agg(F.min("place").alias("place")).select("first", "place", F.lit(True).alias("original"))
    content = F.rtrim("text", F.lit(_SPACES))
    fault = (
        F.when(content == "", "blank")
        .when(F.col("original").isNull(), "duplicate")
        .when(~F.right(content, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return placed.join(originals, ["first", "place"], "left").withColumn("fault", fault).drop("original")


def cheapest_edits(reviewed: DataFrame) -> DataFrame:
    """Per conversation (``first``): ``cost`` and ``audit`` of its repair, and ``roles``, the turns' role initials.

    The audit names the edits in order by their initials; of equally cheap
    ones it is the first in ASCII order.
    """
    initial = F.coalesce(F.nullif(F.substring("role", 1, 1), F.lit("")), F.lit(" "))
    spans = _in_spans(reviewed.withColumn("roles", initial), ["roles", "fault"])
    spans = spans.mapInArrow(_joined(lambda p: turn_cell(p["roles"], p["fault"])), _SPAN_SCHEMA)
    longest = reviewed.agg(F.max("size")).first()[0] or 0
    while longest > SPAN:
        longest = -(-longest // SPAN)
        above = _in_spans(spans, ["costs", "edits", "roles"])
        spans = above.mapInArrow(_joined(lambda p: tuple(None if c is None else (c, e) for c, e in zip(p["costs"], p["edits"]))), _SPAN_SCHEMA)
    ends = [F.struct(F.col("costs")[i].alias("cost"), F.col("edits")[i].alias("audit")) for i in (SYMBOLS.index((0, q)) for q in SOUND)]
    return spans.select("first", F.array_min(F.filter(F.array(*ends), lambda e: e["cost"].isNotNull())).alias("best"), "roles").select("first", "best.*", "roles")


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that an audit leaves: their number, place in the input (null if inserted), role (null if kept) and edit."""
    for batch in batches:
        for first, audit, roles in zip(*(batch[c].to_pylist() for c in ("first", "audit", "roles"))):
            place, state, out = 0, 0, []
            for edit in audit:
                if edit != DELETE:
                    role = roles[place] if edit == KEEP else "a" if state == 2 else "u"
                    name = None if edit == KEEP else "assistant" if state == 2 else "user"
                    out.append((first, len(out), None if edit == INSERT else place, name, edit))
                    state = STEPS[role][state]
                place += edit != INSERT
            for i in range(0, len(out), 10_000):
                yield pa.RecordBatch.from_pylist([dict(zip(_REPLAY.names, r)) for r in out[i : i + 10_000]], schema=_REPLAY)


_REPLAY = pa.schema([("first", pa.int64()), ("number", pa.int64()), ("place", pa.int64()), ("new_role", pa.string()), ("edit", pa.string())])


def repaired_turns(reviewed: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``first, number, role, text, edit``. Inserted ones have an empty text."""
    left = edits.mapInArrow(_replay, "first long, number long, place long, new_role string, edit string")
    turns = reviewed.select("first", "place", "role", "text")
    return left.join(turns, ["first", "place"], "left").select(
        "first", "number", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit"
    )


def _illegal(roles: Column) -> Column:
    """Neighbouring roles that no sound conversation has."""
    return F.greatest(F.length(roles) - 1, F.lit(0)) - F.regexp_count(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report with one row per conversation of ``turns`` (conv_id, turn, role, text), and the repaired turns.

    Report: ``conv_id``, ``gaps`` (turn numbers missing between the least and
    the greatest), ``blank``, ``duplicate``, ``truncated``, ``illegal``
    (neighbouring roles out of order), ``cost`` and ``audit``. Turns:
    ``conv_id, number, role, text, edit``.

    - Turns without a number come first; equal numbers are ordered by role and text.
    - Null roles and texts are empty. A role other than system, user and assistant can't be kept.
    - Rows with a null conv_id form one conversation. Further columns are ignored.
    - Empty tables give empty results.
    """
    spark, out = turns.sparkSession, run_folder(turns.sparkSession, "conversation_repair")
    review_turns(turns).write.parquet(f"{out}/reviewed")
    reviewed = spark.read.parquet(f"{out}/reviewed")
    cheapest_edits(reviewed).write.parquet(f"{out}/edits")
    edits = spark.read.parquet(f"{out}/edits")
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    counts = reviewed.groupBy("first", "conv_id").agg(gaps.alias("gaps"), *faults)
    report = counts.join(edits, "first").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", _illegal(F.col("roles")).cast("long").alias("illegal"), "cost", "audit"
    )
    repaired = repaired_turns(reviewed, edits).join(counts.select("first", "conv_id"), "first").drop("first")
    return report, repaired.select("conv_id", "number", "role", "text", "edit")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """Per conversation, the digest of its ``role:text`` lines."""
    line = F.struct("number", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = repaired.groupBy("conv_id").agg(F.array_sort(F.collect_list(line)).alias("lines"))
    return lines.select("conv_id", F.sha2(F.array_join("lines.line", "\n"), 256).alias("repaired_sha256"))
