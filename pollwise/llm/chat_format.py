"""Conversations as training windows of bounded size, with the text to learn from marked.

Each turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``. A running sum of turn sizes cuts a conversation between turns
into windows. Every window starts with the system turn and a few turns of
history; only assistant texts that no earlier window had are marked as targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Size of a turn besides its text: its marks, role and line breaks.
_MARKS = 6


def escape(text: Column) -> Column:
    """Text in which no ``<|`` is left: every run ``<\\\\...|`` gets one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def token_estimate(text: Column) -> Column:
    """Words, numbers and single other signs, as a stand-in for a tokenizer's count."""
    return F.regexp_count(text, F.lit(r"[\p{L}]+|\p{N}+|[^\s\p{L}\p{N}]")).cast("long")


def format_windows(turns: DataFrame, budget: int = 2048, history_turns: int = 2, history_budget: int = 256, text_tokens: str | None = None) -> DataFrame:
    """One row per window of each conversation in ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id, window, text, targets, n_turns, n_repeated, n_tokens``:
    ``targets`` are the start and length, in characters, of the texts to learn
    from; ``n_repeated`` says how many turns at the beginning were repeated.
    ``text_tokens`` names a column with each text's count under the tokenizer
    in use; without it, or where it is null, the count is an estimate, which is
    too low for scripts without spaces between words.

    - No turn is cut. One that alone exceeds the budget gets a window for itself.
    - Null roles and texts are empty; turns with equal or null numbers are ordered by role and text.
    - Rows with a null conv_id form one conversation. Further columns are ignored.
    - An empty table gives an empty result.
    """
    conv = Window.partitionBy("conv_id")
    in_order = conv.orderBy("place")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    from_end = Window.partitionBy("conv_id", "own").orderBy(F.desc("place"))

    counted = F.col(text_tokens).cast("long") if text_tokens else F.lit(None).cast("long")
    turns = turns.select("conv_id", "turn", counted.alias("counted"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    sized = turns.select(
        "conv_id", "role", "text", F.row_number().over(conv.orderBy("turn", "role", "text")).alias("place"),
        (F.coalesce("counted", token_estimate(F.col("text"))) + _MARKS).alias("size"),
    )
    system = (F.col("place") == 1) & (F.col("role") == "system")
    # half the room left after the system turn and history: two neighbours of at most this size always fit
    room = F.greatest(F.lit(1), (F.lit(budget - history_budget) - F.coalesce(F.max(F.when(system, F.col("size"))).over(conv), F.lit(0))) / 2)
    cut = (
        sized.withColumn("room", room.cast("long"))
        .withColumn("large", (F.col("size") > F.col("room")).cast("int"))
        .withColumn("span", F.floor(F.sum("size").over(so_far) / F.col("room")))
        .withColumn("apart", 2 * F.sum("large").over(so_far) - F.col("large"))
        .withColumn("key", F.struct("span", "apart"))
        .withColumn("opens", (F.col("key") != F.lag("key").over(in_order)).cast("int"))
        .withColumn("own", F.sum(F.coalesce("opens", F.lit(0))).over(so_far))
        .withColumn("last", F.max("own").over(conv))
        .withColumn("from_end", F.row_number().over(from_end))
        .withColumn("behind", F.sum("size").over(from_end))
    )
    repeats = (F.col("from_end") <= history_turns) & (F.col("behind") <= history_budget) & (F.col("own") < F.col("last"))
    windows = F.when(system, F.sequence("own", "last")).when(repeats, F.array("own", F.col("own") + 1)).otherwise(F.array("own"))

    header = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("<\\n|")), F.lit("\n"))
    shown = cut.select("conv_id", "place", "role", "size", "own", header.alias("header"), escape(F.col("text")).alias("body"), F.explode(windows).alias("window"))
    before = Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    written = F.concat("header", "body", F.lit(f"{END}\n"))
    begins = F.coalesce(F.sum(F.length(written)).over(before), F.lit(0)) + F.length("header")
    new = F.col("own") == F.col("window")
    target = F.when(new & (F.col("role") == "assistant"), F.struct(begins.alias("start"), F.length("body").cast("long").alias("length")))
    parts = shown.select("conv_id", "window", "size", new.alias("new"), F.struct("place", written.alias("written"), target.alias("target")).alias("part"))
    return (
        parts.groupBy("conv_id", "window")
        .agg(F.array_sort(F.collect_list("part")).alias("parts"), F.count("*").alias("n_turns"), F.count_if(~F.col("new")).alias("n_repeated"), F.sum("size").alias("n_tokens"))
        .select(
            "conv_id", "window", F.array_join("parts.written", "").alias("text"),
            F.filter("parts.target", lambda t: t.isNotNull()).alias("targets"), "n_turns", "n_repeated", "n_tokens",
        )
    )


def read_turns(windows: DataFrame) -> DataFrame:
    """Windows with ``turns`` (role, text), each turn once, and ``target_texts``, all unescaped."""
    written = F.slice(F.split("text", F.lit(r"<\|im_start\|>")), F.col("n_repeated") + 2, F.greatest(F.col("n_turns"), F.lit(1)))

    def turn(x: Column) -> Column:
        role = F.substring_index(x, "\n", 1)
        text = F.substring(x, F.length(role) + 2, F.length(x) - F.length(role) - len(END) - 2)
        return F.struct(unescape(F.replace(role, F.lit("<\\n|"), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    return windows.withColumn("turns", F.transform(written, turn)).withColumn(
        "target_texts", F.transform("targets", lambda t: unescape(F.substring(F.col("text"), t["start"].cast("int") + 1, t["length"].cast("int"))))
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation: digests of its turns and of all target texts, as read back from its windows."""
    read = read_turns(windows)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    part = F.struct("window", lines.alias("lines"), F.array_join("target_texts", "").alias("targets"))
    ordered = (
        read.select("conv_id", F.size("turns").alias("n"), F.length("text").alias("chars"), part.alias("part"))
        .groupBy("conv_id")
        .agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.array_sort(F.collect_list("part")).alias("parts"))
    )
    turns, targets = F.array_join("parts.lines", ""), F.array_join("parts.targets", "")
    return ordered.select(
        "conv_id", "n_turns", F.sha2(turns, 256).alias("turns_sha256"), F.length(targets).cast("long").alias("loss_chars"),
        F.sha2(targets, 256).alias("loss_sha256"), "formatted_chars",
    )
