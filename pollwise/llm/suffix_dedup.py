"""Remove every stretch of bytes that also occurs elsewhere in the corpus.

A string of ``length`` bytes counts as repeated if it also starts at another
place, in any document. All copies go, the first one too.

1. Each string is filed under the smallest hash of the shorter stretches inside
   it, so equal strings are filed together. Neighbouring strings mostly share
   that hash and form one piece of text.
2. Per slice of hashes, pieces alone under theirs are set aside. Of the others,
   each distinct piece is sent once, from one of the blocks that hold it.
3. Each slice builds run-length indexes of its pieces, a bounded number of bytes
   at a time. Their matching statistics tell which strings start elsewhere too;
   a piece that came up several times matches its own copies in full.
4. The blocks cut what is covered by those strings.

A stretch that is common in ever new surroundings would gather any number of
distinct pieces under one hash. The strings of slices where that happens are
filed again, each by all of its bytes, which spreads them over new slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pollwise.llm import rolling
from pollwise.llm.blocks import slice_count, unpacked, with_findings, write_blocks
from pollwise.llm.run_length_index import RunLengthIndex
from pollwise.session import run_folder

_BLOCK_BYTES = 4 << 20
#: Text bytes that share a slice on average, and pieces that make a slice crowded.
_SLICE_BYTES = 8 << 20
_CROWDED = 500_000
#: Bytes of one run-length index, which bounds the memory of a task.
INDEX_BYTES = 2 << 20

_ONCE, _INNER, _COPIES = 0, 1, 2


@dataclass(frozen=True)
class _Filing:
    """How strings are filed: slices by shorter stretches, then slices by whole strings for the crowded ones."""

    text: str
    length: int
    slices: int
    crowded: tuple[int, ...] = ()
    spread: int = 0


class _Pieces:
    """The distinct pieces of one block, ordered by slice, and all places where they occur."""

    def __init__(self, rows: pa.Table, filing: _Filing) -> None:
        self.data, self.begins = rolling.joined(rows[filing.text])
        length = filing.length
        stretch = max(1, length * 2 // 5)
        reach = length - stretch + 1
        short = rolling.byte_windows(self.data, stretch)
        key = rolling.sliding(short, reach, np.minimum)
        twins = _twins(short, key, reach)
        whole = rolling.byte_windows(self.data, length)
        part = (rolling.mixed(key) % np.uint64(filing.slices)).astype(np.int32)
        if filing.crowded:
            moved = np.isin(part, filing.crowded)
            key = np.where(moved, whole, key)
            part[moved] = filing.slices + (whole[moved] % np.uint64(filing.spread)).astype(np.int32)
        at = np.arange(len(key))
        inside = at < np.repeat(self.begins[1:] - length, np.diff(self.begins))[: len(key)]
        new = np.ones(len(key), dtype=bool)
        new[1:] = (key[1:] != key[:-1]) | (part[1:] != part[:-1]) | (inside[1:] != inside[:-1])
        new |= (at - np.maximum.accumulate(np.where(new, at, 0))) % length == 0
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(key))[: len(first)] - 1
        first, last = first[inside[first]], last[inside[first]]
        left, right = twins
        twin = np.append(right, len(self.data) + length)[np.searchsorted(left, first)]
        inner = (twin < last + reach) | ((part[first] >= filing.slices) & (last > first))
        name = rolling.mixed(whole[first] + np.uint64(3) * rolling.mixed(whole[last] + (last - first).astype(np.uint64)))
        order = np.lexsort([first, name, key[first], part[first]])
        self.first, self.strings = first[order], (last - first + 1)[order]
        key, name, part = key[self.first], name[order], part[self.first]
        self.heads = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (name[1:] != name[:-1])])[: len(key)])
        self.copies = np.diff(np.append(self.heads, len(key)))
        self.key, self.name = key[self.heads], name[self.heads]
        self.state = np.where(self.copies > 1, _COPIES, np.where(inner[order][self.heads], _INNER, _ONCE)).astype(np.uint8)
        self.bounds = np.searchsorted(part[self.heads], np.arange(filing.slices + filing.spread + 1))


def _twins(short: np.ndarray, key: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring places of one filing hash: only a piece that holds such a pair can repeat within itself."""
    edge = np.zeros(reach - 1, dtype=np.uint64)
    places = np.flatnonzero(short == rolling.sliding(np.concatenate([edge, key, edge]), reach, np.maximum)) if len(key) else np.zeros(0, dtype=np.int64)
    same = short[places[1:]] == short[places[:-1]]
    return places[:-1][same], places[1:][same]


_ENTRIES = "slice int, block long, n long, key binary, name binary, state binary"


def _entries(filing: _Filing):
    schema = pa.schema([("slice", pa.int32()), ("block", pa.int64()), ("n", pa.int64()), ("key", pa.binary()), ("name", pa.binary()), ("state", pa.binary())])

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, body in zip(batch["block"].to_pylist(), batch["body"]):
                pieces = _Pieces(unpacked(body.as_py()), filing)
                filled = np.flatnonzero(np.diff(pieces.bounds))
                spans = [slice(pieces.bounds[p], pieces.bounds[p + 1]) for p in filled]
                columns = [[c[s].tobytes() for s in spans] for c in (pieces.key, pieces.name, pieces.state)]
                yield pa.record_batch([filled.astype(np.int32), [block] * len(spans), [s.stop - s.start for s in spans], *columns], schema=schema)
    return make


class _Slice:
    """All entries of one slice; equal pieces of different blocks share a kind."""

    def __init__(self, entries: pa.Table) -> None:
        self.blocks, sizes = entries["block"].to_numpy(), entries["n"].to_numpy()
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        key, name, state = (np.frombuffer(b"".join(entries[c].to_pylist()), dtype=t) for c, t in (("key", np.uint64), ("name", np.uint64), ("state", np.uint8)))
        order = np.lexsort([np.repeat(self.blocks, sizes), name, key])
        new_key = np.concatenate([[True], key[order[1:]] != key[order[:-1]]])
        new = new_key | np.concatenate([[True], name[order[1:]] != name[order[:-1]]])
        heads = np.flatnonzero(new)
        self.kind = np.empty(len(order), dtype=np.int64)
        self.kind[order] = np.cumsum(new) - 1
        self.sender = order[heads]
        self.copied = (np.diff(np.append(heads, len(order))) > 1) | (state[self.sender] == _COPIES)
        self.family = np.cumsum(new_key)[heads] - 1
        self.relatives = np.bincount(self.family)
        self.wanted = self.copied | (state[self.sender] == _INNER) | (self.relatives[self.family] > 1)


def _picks(most: int):
    def pick(entries: pa.Table) -> pa.Table:
        """Which pieces each block sends, by their number in the slice; none if a hash has more than ``most`` pieces."""
        own, number = _Slice(entries), entries["slice"][0].as_py()
        schema = pa.schema([("block", pa.int64()), ("slice", pa.int32()), ("pieces", pa.binary()), ("crowded", pa.bool_())])
        if own.relatives.max() > most:
            return pa.table([[own.blocks[0]], [number], [b""], [True]], schema=schema)
        sent = np.sort(own.sender[own.wanted])
        cuts = np.searchsorted(sent, own.starts)
        rows = np.flatnonzero(np.diff(cuts))
        pieces = [(sent[cuts[r] : cuts[r + 1]] - own.starts[r]).astype(np.uint32).tobytes() for r in rows]
        return pa.table([own.blocks[rows], [number] * len(rows), pieces, [False] * len(rows)], schema=schema)
    return pick


def _senders(filing: _Filing):
    schema = pa.schema([("slice", pa.int32()), ("block", pa.int64()), ("pieces", pa.binary()), ("sizes", pa.binary()), ("bytes", pa.binary())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, body, found in zip(batch["block"].to_pylist(), batch["body"], batch["found"].to_pylist()):
                if not found:
                    continue
                pieces = _Pieces(unpacked(body.as_py()), filing)
                for x in found:
                    rows = pieces.heads[np.frombuffer(x["pieces"], dtype=np.uint32) + pieces.bounds[x["slice"]]]
                    first, sizes = pieces.first[rows], pieces.strings[rows] + filing.length - 1
                    text = b"".join(pieces.data[a:b].tobytes() for a, b in zip(first, first + sizes))
                    yield pa.record_batch([[x["slice"]], [block], [x["pieces"]], [sizes.astype(np.uint32).tobytes()], [text]], schema=schema)
    return send


def _repeats(length: int, index_bytes: int):
    def find(entries: pa.Table, texts: pa.Table) -> pa.Table:
        """Per block, which strings of its pieces also start elsewhere: piece, first string and number of strings."""
        schema = pa.schema([("block", pa.int64()), ("slice", pa.int32()), ("runs", pa.binary())])
        if not texts.num_rows or not entries.num_rows:
            return schema.empty_table()
        own = _Slice(entries)
        row = {b: i for i, b in enumerate(own.blocks.tolist())}
        entry = np.concatenate([np.frombuffer(p, dtype=np.uint32) + own.starts[row[b]] for b, p in zip(texts["block"].to_pylist(), texts["pieces"].to_pylist())])
        sizes = np.frombuffer(b"".join(texts["sizes"].to_pylist()), dtype=np.uint32).astype(np.int64)
        text = b"".join(texts["bytes"].to_pylist())
        begins = np.cumsum(sizes) - sizes
        kinds = own.kind[entry]
        order = np.argsort(kinds)
        family = own.family[kinds[order]]
        ends = np.flatnonzero(np.append(family[1:] != family[:-1], True)) + 1
        total = np.cumsum(sizes[order])[ends - 1]
        found, i = [], 0
        while i < len(order):
            done = total[np.searchsorted(ends, i, side="right") - 1] if i else 0
            j = int(ends[max(np.searchsorted(total, done + index_bytes), np.searchsorted(ends, i, side="right")).clip(max=len(ends) - 1)])
            found.append(_repeated_strings(text, begins[order[i:j]], sizes[order[i:j]], own.copied[kinds[order[i:j]]], length))
            found[-1][:, 0] = kinds[order[i:j]][found[-1][:, 0]]
            i = j
        runs = np.concatenate(found)
        first = np.searchsorted(runs[:, 0], own.kind)
        count = np.searchsorted(runs[:, 0], own.kind, side="right") - first
        holder = np.repeat(np.arange(len(own.kind)), count)
        own_runs = runs[np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(holder))]
        cuts, out = np.searchsorted(holder, own.starts), []
        for r in range(len(own.blocks)):
            part = own_runs[cuts[r] : cuts[r + 1]].astype(np.uint32)
            part[:, 0] = holder[cuts[r] : cuts[r + 1]] - own.starts[r]
            out.append(part.tobytes())
        return pa.table([own.blocks, [entries["slice"][0].as_py()] * len(out), out], schema=schema)
    return find


def _repeated_strings(text: bytes, begins: np.ndarray, sizes: np.ndarray, copied: np.ndarray, length: int) -> np.ndarray:
    """Runs of strings that start twice or more among these pieces: piece, first string, number of strings."""
    data = np.frombuffer(b"\n".join([*(text[a : a + n] for a, n in zip(begins, sizes)), b""]), dtype=np.uint8)
    matches = RunLengthIndex(data, sizes, length).matches()
    piece = np.repeat(np.arange(len(sizes)), sizes + 1)
    place = np.arange(len(data)) - (np.cumsum(sizes + 1) - sizes - 1)[piece]
    rest = sizes[piece] - place
    hit = np.where(copied[piece], rest, matches) >= length
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    first, end = edges[::2], edges[1::2]
    return np.stack([piece[first], place[first], end - first], axis=1)


def _cutter(schema: pa.Schema, filing: _Filing):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body, found in zip(batch["body"], batch["found"].to_pylist()):
                rows = unpacked(body.as_py())
                pieces = _Pieces(rows, filing)
                steps = np.zeros(len(pieces.data) + 1, dtype=np.int32)
                for x in found or ():
                    runs = np.frombuffer(x["runs"], dtype=np.uint32).reshape(-1, 3).astype(np.int64)
                    kind = runs[:, 0] + pieces.bounds[x["slice"]]
                    copies = pieces.copies[kind]
                    place = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                    first = pieces.first[np.repeat(pieces.heads[kind], copies) + place] + np.repeat(runs[:, 1], copies)
                    np.add.at(steps, first, 1)
                    np.add.at(steps, first + np.repeat(runs[:, 2], copies) + filing.length - 1, -1)
                gone = np.cumsum(steps[:-1]) > 0
                spans = np.diff(np.concatenate([[False], gone]).astype(np.int8)) > 0
                removed, n_spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[pieces.begins]) for x in (gone, spans))
                kept = [
                    (pieces.data[a : b - 1][~gone[a : b - 1]] if r else pieces.data[a : b - 1]).tobytes()
                    for a, b, r in zip(pieces.begins, pieces.begins[1:], removed)
                ]
                rows = rows.set_column(rows.schema.get_field_index(filing.text), filing.text, pa.array(kept, pa.binary()))
                sizes = np.diff(pieces.begins) - 1
                yield from pa.Table.from_arrays([*rows.columns, *map(pa.array, (sizes, removed, n_spans))], schema=schema).to_batches(max_chunksize=2000)
    return cut


def _written(rows: DataFrame, job: str) -> DataFrame:
    path = run_folder(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def remove_repeated_bytes(docs: DataFrame, length: int = 200, text: str = "text", index_bytes: int = INDEX_BYTES) -> DataFrame:
    """``docs`` without the UTF-8 bytes covered by a ``length``-byte string that also starts elsewhere.

    ``text`` becomes binary, since a cut may fall inside a character. Adds
    ``n_bytes``, ``n_removed`` and ``n_spans``, the number of stretches removed.

    - A null text counts as empty and gives empty bytes; so do texts that repeat as a whole.
    - Repeated rows are copies of each other, so both lose their texts. Ids play no part.
    - A column already called ``n_bytes``, ``n_removed`` or ``n_spans`` is replaced.
    - An empty table gives an empty result.
    """
    added = ("n_bytes", "n_removed", "n_spans")
    docs = docs.drop(*added)
    blocks = write_blocks(docs, "suffix_dedup", _BLOCK_BYTES)
    filing = _Filing(text, length, slice_count(blocks, _SLICE_BYTES))
    most = index_bytes // length

    def filed() -> DataFrame:
        return _written(blocks.select("block", "body").mapInArrow(_entries(filing), _ENTRIES), "suffix_pieces")

    def picked(entries: DataFrame, most: int) -> DataFrame:
        picks = entries.groupBy("slice").applyInArrow(_picks(most), "block long, slice int, pieces binary, crowded boolean")
        return _written(picks, "suffix_picks")

    entries = filed()
    sizes = entries.groupBy("slice").agg(F.sum("n").alias("total"))
    full = sizes.where(F.col("total") > _CROWDED)
    picks = picked(entries.join(full, "slice", "left_anti"), most)
    # Slice numbers only: a crowded slice holds many pieces, so there are far fewer of them than blocks.
    crowded = full.select("slice").union(picks.where("crowded").select("slice")).join(sizes, "slice").collect()
    if crowded:
        strings = sum(r.total for r in crowded) * (length - length * 2 // 5)
        filing = replace(filing, crowded=tuple(r.slice for r in crowded), spread=1 + strings // _CROWDED)
        entries = filed()
        picks = picked(entries, np.iinfo(np.int64).max)
    texts = with_findings(blocks, picks, ["slice", "pieces"]).mapInArrow(_senders(filing), "slice int, block long, pieces binary, sizes binary, bytes binary")
    runs = entries.groupBy("slice").cogroup(texts.groupBy("slice")).applyInArrow(_repeats(length, index_bytes), "block long, slice int, runs binary")
    fields = [T.StructField(text, T.BinaryType()) if f.name == text else f for f in docs.schema.fields]
    out = T.StructType([*fields, *(T.StructField(c, T.LongType()) for c in added)])
    found = with_findings(blocks, runs.where(F.length("runs") > 0), ["slice", "runs"])
    return found.mapInArrow(_cutter(to_arrow_schema(out), filing), out)


def repeated_byte_report(spark, tables_dir: str) -> DataFrame:
    """Per document: its bytes, how many repeat elsewhere and in how many stretches, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
