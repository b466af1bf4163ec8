"""Remove passages that occurred earlier in the corpus.

A window of consecutive words counts as repeated if the same words also start
at an earlier place: in a document with a smaller id, or further up in the
same document. Finding them takes two passes:

1. Every block of documents counts its windows in a sparse count-min sketch.
   The sketches are merged slice by slice, so an estimate is never below the
   true count. A window is counted under the smallest hash of the short word
   runs inside it. Equal windows have equal ones, and neighbouring windows
   mostly share theirs, so the sketch has a seventh as many entries.
2. Only windows with an estimate of two or more are grouped by their exact
   128-bit keys, where the earliest occurrence is kept.

Every count reaches a task in one entry per block at most, however often a
passage occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pollwise.llm import rolling
from pollwise.llm.blocks import slice_count, unpacked, with_findings, write_blocks

_NO_ID = np.iinfo(np.int64).max
#: Counters per row of one slice's sketch, and block bytes that share a slice.
_CELLS = 23
_SLICE_BYTES = 48 << 20
_KEY_SLICE_BYTES = 24 << 20
#: Bytes of text stored together, and hashed at a time.
_BLOCK, _STRETCH = 4 << 20, 1 << 17


class _Words:
    """The words of one block, with the documents they belong to."""

    def __init__(self, rows: pa.Table, text: str, window: int) -> None:
        self.data, begins = rolling.joined(rows[text])
        self.starts, self.ends = rolling.word_bounds(self.data)
        self.hashes = rolling.word_hashes(self.data, self.starts, self.ends, stretch=_STRETCH)
        self.first = np.searchsorted(self.starts, begins)
        self.doc = np.repeat(np.arange(rows.num_rows), np.diff(self.first))
        self.window = window
        n = max(0, len(self.hashes) - window + 1)
        self.whole = self.doc[:n] == self.doc[len(self.doc) - n :]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Smallest short-run hash of every window, and those hashes once per place."""
        run = max(1, self.window * 2 // 5)
        short = rolling.window_hashes(self.hashes, run)
        reach = self.window - run + 1
        least = rolling.sliding(short, reach, np.minimum)
        edge = np.zeros(reach - 1, dtype=np.uint64)
        most = rolling.sliding(np.concatenate([edge, np.where(self.whole, least, 0), edge]), reach, np.maximum)
        return least, short[most == short] if len(least) else short[:0]


def _slices(hashes: np.ndarray, n: int) -> np.ndarray:
    return ((hashes >> np.uint64(40)) % np.uint64(n)).astype(np.int32)


def _cells(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of 32-bit values in the two rows of a sketch."""
    low = np.uint32((1 << _CELLS) - 1)
    return values & low, (values * np.uint32(0x9E3779B1)) >> np.uint32(32 - _CELLS)


def _sketches(slices: int, text: str, window: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, body in zip(batch["block"].to_pylist(), batch["body"]):
                _, places = _Words(unpacked(body.as_py()), text, window).anchors()
                part = _slices(places, slices)
                for s in np.unique(part):
                    values, counts = np.unique(places[part == s].astype(np.uint32), return_counts=True)
                    yield pa.record_batch(
                        [[s], [block], [values[counts == 1].tobytes()], [values[counts > 1].tobytes()]],
                        schema=pa.schema([("slice", pa.int32()), ("block", pa.int64()), ("once", pa.binary()), ("more", pa.binary())]),
                    )
    return make


def _merge_sketches(sketches: pa.Table) -> pa.Table:
    """Add up the sketches of one slice; tell each block which of its values reach two."""
    once, more = ([np.frombuffer(b, dtype=np.uint32) for b in sketches[c].to_pylist()] for c in ("once", "more"))
    counted = _cells(np.concatenate([*once, *more, *more]))
    rows = [(np.bincount(cells, minlength=1 << _CELLS) > 1) for cells in counted]
    found = []
    for values, repeated in zip(once, more):
        a, b = _cells(values)
        found.append(np.concatenate([values[rows[0][a] & rows[1][b]], repeated]).tobytes())
    return pa.table({"block": sketches["block"], "slice": sketches["slice"], "values": pa.array(found, pa.binary())})


_KEYED = pa.schema(
    [("part", pa.int32()), ("block", pa.int64()), ("high", pa.binary()), ("low", pa.binary()), ("place", pa.binary()),
     ("first_place", pa.binary()), ("doc_id", pa.binary()), ("again", pa.binary())]
)


def _candidates(slices: int, parts: int, text: str, doc_id: str, window: int):
    """Exact keys of the windows estimated repeated; of equal ones in a block only the earliest."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, body, found in zip(batch["block"].to_pylist(), batch["body"], batch["found"].to_pylist()):
                if not found:
                    continue
                rows = unpacked(body.as_py())
                words = _Words(rows, text, window)
                least, _ = words.anchors()
                maybe, part = np.zeros(len(least), dtype=bool), _slices(least, slices)
                order = np.argsort(part, kind="stable")
                ends = np.searchsorted(part[order], np.arange(slices + 1))
                for x in found:
                    own = order[ends[x["slice"]] : ends[x["slice"] + 1]]
                    maybe[own] = np.isin(least[own].astype(np.uint32), np.frombuffer(x["values"], dtype=np.uint32))
                place = np.flatnonzero(maybe & words.whole)
                high = rolling.window_hashes(words.hashes, window)[place]
                low = rolling.window_hashes(rolling.mixed(words.hashes), window)[place]
                ids = rows[doc_id].cast(pa.int64()).fill_null(_NO_ID).to_numpy()
                order = np.lexsort([place, ids[words.doc[place]], low, high])
                place, high, low = place[order], high[order], low[order]
                again = np.zeros(len(place), dtype=bool)
                again[1:] = (high[1:] == high[:-1]) & (low[1:] == low[:-1])
                part = _slices(high, parts)
                order = np.lexsort([place, part])
                ends = np.searchsorted(part[order], np.arange(parts + 1))
                for p in np.flatnonzero(np.diff(ends)):
                    own = order[ends[p] : ends[p + 1]]
                    new = own[~again[own]]
                    docs = np.unique(words.doc[place[new]])
                    columns = [high[new], low[new], place[new].astype(np.uint32), words.first[docs].astype(np.uint32), ids[docs], place[own[again[own]]].astype(np.uint32)]
                    yield pa.record_batch([[p], [block], *([c.tobytes()] for c in columns)], schema=_KEYED)
    return make


def _later_copies(keyed: pa.Table) -> pa.Table:
    """Places of all windows but the earliest of each key, by block."""
    def numbers(column: str, kind: type) -> list[np.ndarray]:
        return [np.frombuffer(b, dtype=kind) for b in keyed[column].to_pylist()]

    places = numbers("place", np.uint32)
    row = np.repeat(np.arange(len(places)), [len(p) for p in places])
    ids = [i[np.searchsorted(f, p, side="right") - 1] for p, f, i in zip(places, numbers("first_place", np.uint32), numbers("doc_id", np.int64))]
    high, low, place, ids = (np.concatenate(x) for x in (numbers("high", np.uint64), numbers("low", np.uint64), places, ids))
    blocks = keyed["block"].to_numpy()
    order = np.lexsort([place, blocks[row], ids, low, high])
    later = order[1:][(high[order[1:]] == high[order[:-1]]) & (low[order[1:]] == low[order[:-1]])]
    later = later[np.lexsort([place[later], row[later]])]
    cuts = np.searchsorted(row[later], np.arange(1, len(places)))
    found = [np.concatenate([a, b]).tobytes() for a, b in zip(np.split(place[later], cuts), numbers("again", np.uint32))]
    return pa.table({"block": keyed["block"], "places": pa.array(found, pa.binary())})


def _remover(schema: pa.Schema, text: str, window: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body, found in zip(batch["body"], batch["found"].to_pylist()):
                rows = unpacked(body.as_py())
                words = _Words(rows, text, window)
                places = np.concatenate([np.zeros(0, dtype=np.uint32), *(np.frombuffer(x["places"], dtype=np.uint32) for x in found or ())])
                gone = rolling.covered(places.astype(np.int64), window, len(words.hashes))
                removed = np.add.reduceat(np.concatenate([gone, [False]]).astype(np.int64), words.first[:-1]) * (np.diff(words.first) > 0) if rows.num_rows else np.zeros(0, dtype=np.int64)
                texts = rows[text].to_pylist()
                for d in np.flatnonzero(removed):
                    texts[d] = _without(words, gone, words.first[d], words.first[d + 1])
                rows = rows.set_column(rows.schema.get_field_index(text), text, pa.array(texts, rows.schema.field(text).type))
                out = pa.Table.from_arrays([*rows.columns, pa.array(np.diff(words.first)), pa.array(removed)], schema=schema)
                yield from out.to_batches(max_chunksize=2000)
    return remove


def _without(words: _Words, gone: np.ndarray, first: int, end: int) -> str:
    """The text of one document without its repeated words and the white space after each."""
    kept = np.flatnonzero(~gone[first:end]) + first
    breaks = np.flatnonzero(np.diff(kept) > 1) + 1
    runs = [r for r in np.split(kept, breaks) if len(r)]
    cut = [words.starts[r[-1] + 1] if r[-1] + 1 < end else words.ends[r[-1]] for r in runs]
    return b"".join(words.data[words.starts[r[0]] : c].tobytes() for r, c in zip(runs, cut)).decode()


def remove_repeated_passages(docs: DataFrame, window: int = 20, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without the words covered by a window that also starts earlier.

    Adds ``n_words`` and ``n_removed``; every row stays, even if no word of it
    does. Texts without repeated words stay exactly as they are.

    - A null text stays null and has no words; texts shorter than a window have nothing to remove.
    - Rows with a null id come last; of rows with equal ids, the one stored first counts as earlier.
    - A column already called ``n_words`` or ``n_removed`` is replaced.
    - An empty table gives an empty result.
    """
    docs = docs.drop("n_words", "n_removed")
    blocks = write_blocks(docs, "substring_dedup", _BLOCK)
    slices, parts = (slice_count(blocks, x) for x in (_SLICE_BYTES, _KEY_SLICE_BYTES))
    sketches = blocks.select("block", "body").mapInArrow(_sketches(slices, text, window), "slice int, block long, once binary, more binary")
    repeated = sketches.groupBy("slice").applyInArrow(_merge_sketches, "block long, slice int, values binary")
    keyed = with_findings(blocks, repeated.where(F.length("values") > 0), ["slice", "values"]).mapInArrow(
        _candidates(slices, parts, text, doc_id, window),
        "part int, block long, high binary, low binary, place binary, first_place binary, doc_id binary, again binary",
    )
    later = keyed.groupBy("part").applyInArrow(_later_copies, "block long, places binary")
    out = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    found = with_findings(blocks, later.where(F.length("places") > 0), ["places"])
    return found.mapInArrow(_remover(to_arrow_schema(out), text, window), out)


def repeated_passage_report(spark, tables_dir: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier passage, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
