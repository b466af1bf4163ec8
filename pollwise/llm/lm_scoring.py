"""Log probability of whole texts under a small causal self-attention model.

Texts become subword ids and hashes of their words once; all later steps read
those. Counts of ids and words come from the whole corpus. The model starts
from weights fitted on one block of texts, then every task goes on from there
over its own training texts, and the mean of all tasks' weights, by how much
each has read, is the model. So every training text takes part, and what
leaves a task doesn't grow with the corpus. Long texts are scored in
overlapping windows, each id once.

Beside it stands a plain word-frequency score, the base to compare with.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.llm import rolling
from pollwise.llm.attention import AttentionModel
from pollwise.llm.blocks import slice_count, unpacked, with_findings, write_blocks
from pollwise.llm.tokenizer_files import SPLIT_PATTERN, read_ranks, tokenizer_file
from pollwise.session import run_folder

#: Coded texts take about twice the bytes of plain ones.
_SLICE_BYTES = 96 << 20
#: Subword ids whose counts are added up together, and weights whose means are.
_ID_RANGE, _WEIGHT_RANGE = 1024, 4096
#: Windows of the first block that give the starting weights, and how often each is read.
_START_WINDOWS, _START_PASSES = 40_000, 3


_CODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("words", pa.binary())])
#: Text bytes coded at a time.
_PART_BYTES = 2 << 20


def _coder(tokens: list[bytes]):
    """Subword ids and word hashes of every text, with A-Z in lower case and one space before every word; an end follows."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = tiktoken.Encoding("subwords", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens) if t}, special_tokens={})
        for batch in batches:
            step = max(1, int(batch.num_rows * min(1, _PART_BYTES / max(1, batch.nbytes))))
            for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
                data, begins = rolling.joined(part["text"])
                starts, ends = rolling.word_bounds(data)
                hashes, first = rolling.word_hashes(data, starts, ends, lower=True), np.searchsorted(starts, begins)
                plain = (b" ".join([b"", *data[a:b].tobytes().lower().split()]).decode() for a, b in zip(begins, begins[1:]))
                ids = [np.array([*library.encode_ordinary(t), len(tokens)], np.uint16).tobytes() for t in plain]
                words = [hashes[a:b].tobytes() for a, b in zip(first, first[1:])]
                yield pa.record_batch([part["doc_id"], pa.array(ids, pa.binary()), pa.array(words, pa.binary())], schema=_CODED)
    return code


def _joined(rows: pa.Table, column: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Values of all texts in one row, and how many each text has."""
    parts = rows[column].to_pylist()
    return np.frombuffer(b"".join(parts), dtype=kind), np.array([len(x) for x in parts], np.int64) // np.dtype(kind).itemsize


def _held_out(ids: pa.ChunkedArray) -> np.ndarray:
    return np.array([i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i in ids.to_pylist()], dtype=bool)


class _Words:
    """Distinct words of a block in ascending order, which of them stands where, and where each slice of them begins."""

    def __init__(self, rows: pa.Table, slices: int) -> None:
        words, self.sizes = _joined(rows, "words", np.uint64)
        self.words, self.which = np.unique(words, return_inverse=True)
        slice_of = (self.words >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)
        self.slices, begins = np.unique(slice_of, return_index=True)
        self.stretches = list(zip(self.slices.tolist(), begins, [*begins[1:], len(self.words)]))


def _block_counts(slices: int, n_ids: int):
    """Training counts: each block's words by slice, and the task's subword ids by range, as slices -1, -2 and so on."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, block = np.zeros(n_ids, dtype=np.uint32), None
        row = lambda s, words, n: pa.record_batch([pa.array([s], pa.int32()), pa.array([block]), pa.array([words.tobytes()], pa.binary()), pa.array([n.tobytes()], pa.binary())], names=["slice", "block", "words", "counts"])
        for batch in batches:
            for block, body in zip(batch["block"].to_pylist(), batch["body"]):
                rows = unpacked(body.as_py())
                own, train = _Words(rows, slices), ~_held_out(rows["doc_id"])
                counts = np.bincount(own.which[np.repeat(train, own.sizes)], minlength=len(own.words)).astype(np.uint32)
                ids += np.bincount(_joined(rows.filter(pa.array(train)), "ids", np.uint16)[0], minlength=n_ids).astype(np.uint32)
                for s, a, b in own.stretches:
                    yield row(s, own.words[a:b], counts[a:b])
        for i in range(0, len(ids) if block is not None else 0, _ID_RANGE):
            part = ids[i : i + _ID_RANGE]
            yield row(-1 - i // _ID_RANGE, np.arange(i, i + len(part), dtype=np.uint64), part)
    return make


def _totals(counted: pa.Table) -> pa.Table:
    """Counts over all blocks, told to each block for its own words; sums of the slice stand in its first row.

    A range of subword ids gets one row.
    """
    lists = [np.frombuffer(b, dtype=np.uint64) for b in counted["words"].to_pylist()]
    words, which = np.unique(np.concatenate(lists), return_inverse=True)
    total = np.bincount(which, weights=np.concatenate([np.frombuffer(b, dtype=np.uint32) for b in counted["counts"].to_pylist()]), minlength=len(words))
    ends, n = np.cumsum([len(x) for x in lists])[:-1], len(lists)
    sums = ([int(x)] + [0] * (n - 1) for x in ((total > 0).sum(), total.sum()))
    told = pa.table({"block": counted["block"], "slice": counted["slice"], "totals": pa.array([x.tobytes() for x in np.split(total[which], ends)], pa.binary()), **dict(zip(("distinct_words", "n_words"), map(pa.array, sums)))})
    return told if counted["slice"][0].as_py() >= 0 else told.slice(0, 1)


def _trainer(model: AttentionModel, start: bool):
    """Weights after all training texts of a task, by range, with the number of windows read."""
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, block = 0, None
        for batch in batches:
            for block, body in zip(batch["block"].to_pylist(), batch["body"]):
                rows = unpacked(body.as_py())
                ids, sizes = _joined(rows.filter(pa.array(~_held_out(rows["doc_id"]))), "ids", np.uint16)
                read, wanted = model.windows(ids, np.cumsum(sizes) - sizes)
                if start:
                    own = np.random.default_rng(3).permutation(len(read))[:_START_WINDOWS]
                    model.fit(read[own], wanted[own], _START_PASSES, batch=32, rate=0.012)
                else:
                    model.fit(read, wanted, seed=block)
                n += len(read)
        weights = model.weights()
        for i in range(0, len(weights) if n else 0, _WEIGHT_RANGE):
            yield pa.record_batch([pa.array([i], pa.int32()), pa.array([block]), pa.array([float(n)]), pa.array([weights[i : i + _WEIGHT_RANGE].astype(np.float64).tobytes()], pa.binary())], names=["place", "block", "n", "weights"])
    return train


def _mean_weights(rows: pa.Table) -> pa.Table:
    n = rows["n"].to_numpy()
    mean = sum(np.frombuffer(x) * (share / n.sum()) for x, share in zip(rows["weights"].to_pylist(), n))
    return pa.table({"place": rows["place"][:1], "block": rows["block"][:1], "n": [n.sum()], "weights": pa.array([mean.tobytes()], pa.binary())})


def _train(model: AttentionModel, blocks: DataFrame, start: bool = False) -> None:
    """Go on from the model's weights over ``blocks``, each task for itself, and take the mean; it is made in two steps, so no task gets a row from every other."""
    columns = "place int, block long, n double, weights binary"
    means = blocks.select("block", "body").mapInArrow(_trainer(model, start), columns)
    means = means.groupBy("place", F.pmod(F.xxhash64("block"), F.lit(256))).applyInArrow(_mean_weights, columns)
    means = means.groupBy("place").applyInArrow(_mean_weights, columns)
    found = sorted(means.select("place", "weights").collect())
    if found:
        model.set_weights(np.concatenate([np.frombuffer(r.weights) for r in found]))


def _scorer(slices: int, model: AttentionModel, distinct: int, n_train: int, n_ends: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = lambda c: np.log10((c + 0.5) / (n_train + 0.5 * (distinct + 1)))
        for batch in batches:
            for body, found in zip(batch["body"], batch["found"].to_pylist()):
                rows = unpacked(body.as_py())
                own = _Words(rows, slices)
                told = sorted(found or (), key=lambda x: x["slice"])
                total = np.concatenate([np.zeros(0), *(np.frombuffer(x["totals"]) for x in told)])
                ends = np.concatenate([[0], np.cumsum(own.sizes)])
                sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x[own.which])])[ends])
                ids, sizes = _joined(rows, "ids", np.uint16)
                begins = np.cumsum(sizes) - sizes
                scores = np.add.reduceat(model.log_p(ids, begins), begins) / np.log(10)
                yield pa.record_batch(
                    [rows["doc_id"].combine_chunks(), pa.array(_held_out(rows["doc_id"])), pa.array(own.sizes + 1), pa.array(sums((total > 0).astype(np.int64)) + int(n_ends > 0)),
                     pa.array(np.full(len(sizes), n_train)), pa.array(sums(logs(total)) + logs(n_ends)), pa.array(scores)],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )
    return score


def score_texts(docs: DataFrame, ranks_path: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Score every text by the attention model and by word frequencies, both learned from four fifths of the ids.

    The scores of all possible texts, as probabilities, add up to one at most.
    The ranks file may hold up to 65,535 ids.

    - A null or empty text is an end alone.
    - Rows with a null id are learned from; rows with equal ids are scored each.
    - Further columns are ignored; an empty table gives an empty result.
    """
    spark, tokens = docs.sparkSession, read_ranks(ranks_path)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    blocks = write_blocks(docs, "lm_scoring", change=_coder(tokens), schema=_CODED)
    slices = slice_count(blocks, _SLICE_BYTES)
    counted = blocks.select("block", "body").mapInArrow(_block_counts(slices, len(tokens) + 1), "slice int, block long, words binary, counts binary")
    path = run_folder(spark, "word_totals")
    counted.groupBy("slice").applyInArrow(_totals, "block long, slice int, totals binary, distinct_words long, n_words long").write.parquet(path)
    totals = spark.read.parquet(path)

    ranges = totals.where("slice < 0").orderBy(F.desc("slice")).select("totals").collect()
    counts = np.concatenate([np.frombuffer(r.totals) for r in ranges]) if ranges else np.zeros(len(tokens) + 1)
    n_ends = int(counts[-1])
    distinct, n_words = totals.where("slice >= 0").agg(F.sum("distinct_words"), F.sum("n_words")).first()
    model = AttentionModel(counts)
    _train(model, blocks.where(F.col("block") == F.lit(blocks.agg(F.min("block")).first()[0])), start=True)
    _train(model, blocks)
    columns = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    score = _scorer(slices, model, (distinct or 0) + int(n_ends > 0), (n_words or 0) + n_ends, n_ends)
    return with_findings(blocks, totals.where("slice >= 0"), ["slice", "totals"]).mapInArrow(score, columns)


def document_scores(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """Log probability of every document, with held-out ones marked."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers_dir))
