"""A byte-level convolutional network that scores the quality of whole texts.

Filters eight bytes wide slide over every text. Their strongest answers are
taken in overlapping chunks, the chunks' answers are averaged and maximised
over the document, and a small dense layer turns both into one probability.
The network is fitted in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pollwise.llm.rolling import joined

#: Filter width and step, bytes of a cell, and cells of a chunk (the last is shared with the next chunk).
WIDTH, STEP, CELL, CHUNK = 8, 2, 128, 4
EMBEDDED, FILTERS, HIDDEN = 6, 24, 16
#: Bytes of text scored at a time, and cells that the filters slide over at a time.
_SHARE, _CELLS = 1 << 20, 1024


class Layout:
    """Texts padded to whole cells, and which cells and chunks are whose."""

    def __init__(self, texts: pa.Array) -> None:
        data, begins = joined(texts)
        size = np.diff(begins) - 1
        cells = (size + WIDTH + CELL - 1) // CELL
        first = np.concatenate([[0], np.cumsum(cells)])
        self.bytes = np.zeros(first[-1] * CELL + WIDTH, dtype=np.uint8)
        for a, n, c in zip(begins.tolist(), size.tolist(), first.tolist()):
            self.bytes[c * CELL : c * CELL + n] = data[a : a + n]
        chunks = np.maximum(1, -(-(cells - 1) // (CHUNK - 1)))
        self.first_chunk = np.concatenate([[0], np.cumsum(chunks)])[:-1]
        self.chunks = chunks
        self.doc = np.repeat(np.arange(len(cells)), chunks)
        start = first[self.doc] + (np.arange(len(self.doc)) - self.first_chunk[self.doc]) * (CHUNK - 1)
        self.cells = np.minimum(start[:, None] + np.arange(CHUNK), first[self.doc + 1][:, None] - 1)


class QualityNet:
    """Weights, scores and gradients."""

    def __init__(self, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        shapes = {"bytes": (256, EMBEDDED), "filters": (WIDTH, EMBEDDED, FILTERS), "bias": (FILTERS,), "dense": (2 * FILTERS, HIDDEN), "dense_bias": (HIDDEN,), "out": (HIDDEN,), "out_bias": (1,)}
        scale = {"bytes": 1.0, "filters": 0.2, "dense": 0.25, "out": 0.3}
        self.w = {k: (rng.normal(size=s) * scale.get(k, 0)).astype(np.float32) for k, s in shapes.items()}

    def _answers(self, data: np.ndarray) -> np.ndarray:
        """Filter answers at every step, by cell."""
        n = (len(data) - WIDTH) // STEP
        table = np.einsum("be,oef->obf", self.w["bytes"], self.w["filters"])
        out = np.take(table[0], data[0 : n * STEP : STEP], axis=0)
        for o in range(1, WIDTH):
            out += np.take(table[o], data[o : o + n * STEP : STEP], axis=0)
        return out.reshape(-1, CELL // STEP, FILTERS)

    def _strongest(self, data: np.ndarray) -> np.ndarray:
        """The strongest answer of every filter in each cell, a stretch of cells at a time."""
        out = np.empty(((len(data) - WIDTH) // CELL, FILTERS), dtype=np.float32)
        for i in range(0, len(out), _CELLS):
            part = data[i * CELL : (i + _CELLS) * CELL + WIDTH]
            out[i : i + _CELLS] = self._answers(part).max(axis=1)
        return out

    def _head(self, x: Layout, cells: np.ndarray) -> tuple[np.ndarray, ...]:
        groups = cells[x.cells]
        chunk = np.maximum(groups.max(axis=1) + self.w["bias"], 0)
        mean = np.add.reduceat(chunk, x.first_chunk) / x.chunks[:, None]
        top = np.maximum.reduceat(chunk, x.first_chunk)
        seen = np.concatenate([mean, top], axis=1)
        hidden = np.maximum(seen @ self.w["dense"] + self.w["dense_bias"], 0)
        score = 1 / (1 + np.exp(-np.clip(hidden @ self.w["out"] + self.w["out_bias"], -30, 30)))
        return groups, chunk, top, seen, hidden, score

    def score(self, texts: pa.Array) -> np.ndarray:
        x = Layout(texts)
        return self._head(x, self._strongest(x.bytes))[-1].astype(np.float64)

    def gradient(self, texts: pa.Array, labels: np.ndarray) -> dict[str, np.ndarray]:
        x = Layout(texts)
        answers = self._answers(x.bytes)
        groups, chunk, top, seen, hidden, score = self._head(x, answers.max(axis=1))
        error = ((score - labels) / len(labels)).astype(np.float32)
        g = {"out": hidden.T @ error, "out_bias": error.sum(keepdims=True)}
        d_hidden = np.outer(error, self.w["out"]) * (hidden > 0)
        g["dense"], g["dense_bias"] = seen.T @ d_hidden, d_hidden.sum(axis=0)
        d_seen = d_hidden @ self.w["dense"].T
        d_chunk = (d_seen[:, :FILTERS] / x.chunks[:, None])[x.doc] + d_seen[x.doc, FILTERS:] * (chunk == top[x.doc])
        d_chunk *= chunk > 0
        g["bias"] = d_chunk.sum(axis=0)
        # only the strongest place of each chunk and filter has a share in the result
        filters = np.broadcast_to(np.arange(FILTERS), d_chunk.shape)
        cell = np.take_along_axis(x.cells, groups.argmax(axis=1), axis=1)
        at = (cell * (CELL // STEP) + answers.argmax(axis=1)[cell, filters]) * STEP
        g["filters"], g["bytes"] = np.zeros_like(self.w["filters"]), np.zeros_like(self.w["bytes"])
        for o in range(WIDTH):
            byte = x.bytes[at + o]
            for f in range(FILTERS):
                weight = np.bincount(byte[:, f], weights=d_chunk[:, f], minlength=256).astype(np.float32)
                g["filters"][o, :, f] += weight @ self.w["bytes"]
                g["bytes"] += np.outer(weight, self.w["filters"][o, :, f])
        return g


def fit(texts: list[str | None], labels: list[int], steps: int = 400, batch: int = 64, rate: float = 0.01, seed: int = 1) -> QualityNet:
    """A network fitted by Adam on log loss."""
    net, rng = QualityNet(seed), np.random.default_rng(seed)
    data, labels = pa.array(texts, pa.large_string()), np.asarray(labels, dtype=np.float32)
    mean, square = ({k: np.zeros_like(v) for k, v in net.w.items()} for _ in range(2))
    order = np.zeros(0, dtype=np.int64)
    for t in range(1, steps + 1):
        if len(order) < min(batch, len(labels)):
            order = rng.permutation(len(labels))
        own, order = order[:batch], order[batch:]
        for k, g in net.gradient(data.take(pa.array(own)), labels[own]).items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            step = rate * (1 - t / (steps + 1)) * (mean[k] / (1 - 0.9**t)) / (np.sqrt(square[k] / (1 - 0.99**t)) + 1e-8)
            net.w[k] = (net.w[k] - step).astype(np.float32)
    return net


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> tuple[list[str | None], list[int]]:
    """Up to ``max_rows`` labelled texts, picked by a hash of their ids. ``labels`` has doc_id and quality."""
    picked = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").dropDuplicates(["doc_id"])
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select("doc_id", "quality")
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").orderBy("doc_id").limit(max_rows).toArrow()
    return rows["text"].to_pylist(), rows["quality"].to_pylist()


def score_quality(docs: DataFrame, net: QualityNet, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is of good quality.

    - Null and empty texts get the score of an empty text.
    - A column already called like ``score`` is replaced; an empty table gives an empty result.
    """
    docs = docs.drop(score)
    out = T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())])
    schema, column = to_arrow_schema(out), docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, int(batch.num_rows * min(1, _SHARE / max(1, batch.nbytes))))
            for i in range(0, batch.num_rows, step):
                part = batch.slice(i, step)
                found = pa.array(net.score(part[column]))
                yield pa.record_batch([c.cast(f.type) for c, f in zip([*part.columns, found], schema)], schema=schema)

    return docs.mapInArrow(run, out)


def _fold(doc_id: str) -> F.Column:
    return F.crc32(F.col(doc_id).cast("string")) % 5


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = 3000) -> QualityNet:
    """A network fitted on labelled documents; a fifth of all ids is held out.

    Without any labels, every text counts as good.
    """
    texts, quality = labelled_sample(docs, labels.where(_fold("doc_id") != 0), max_rows)
    if texts:
        return fit(texts, quality)
    net = QualityNet()
    net.w["out"], net.w["out_bias"] = np.zeros_like(net.w["out"]), np.full(1, 30, dtype=np.float32)
    return net


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, with held-out ones marked."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    net = fit_on_labels(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_quality(docs, net).select(
        "doc_id", (_fold("doc_id") == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
