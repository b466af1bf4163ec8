"""Byte-level BPE over a whole share of the corpus at once.

Words repeat, so each task collects the distinct words of its texts and
replays the vocabulary's merges over all of them together. An inverted index
from merge rank to the places where that pair stands gives the next merge and
everywhere it applies; after a merge only the pairs with its two neighbours
change and are filed anew. Texts are then put together from their words' ids.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pollwise.llm.tokenizer_files import SPLIT_PATTERN, read_ranks, tokenizer_file

_NONE = np.iinfo(np.int32).max
#: Bytes of text whose words are merged together, and words remembered between such shares.
_SHARE = 4 << 20
_REMEMBERED = 200_000


class ByteBpe:
    """Encodes and decodes by a list of tokens in order of rank."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> None:
        self.tokens, self.split = tokens, regex.compile(pattern).findall
        rank = {t: i for i, t in enumerate(tokens) if t}
        self.bytes = np.array([rank[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {
            rank[t[:i]] * len(tokens) + rank[t[i:]]: r
            for t, r in rank.items() for i in range(1, len(t)) if t[:i] in rank and t[i:] in rank
        }
        self.pairs = np.array([*sorted(pairs), np.iinfo(np.int64).max], dtype=np.int64)
        self.ranks = np.array([*(pairs[k] for k in self.pairs[:-1].tolist()), _NONE], dtype=np.int32)
        self._forget()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair makes; _NONE where there is none."""
        key = np.where(right >= 0, left * len(self.tokens) + right, -1)
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.ranks[at], _NONE)

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, each merged on its own, and where each word's end."""
        size = np.array([len(w) for w in words], dtype=np.int64)
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        word = np.repeat(np.arange(len(words)), size)
        n = len(data)
        token = np.append(self.bytes[data], -1)  # the last place stands for "no neighbour"
        after = np.append(np.arange(1, n + 1), n)
        before = np.append(np.arange(-1, n - 1), n)
        ends = np.cumsum(size)
        after[ends - 1] = n
        before[ends - size] = n
        rank = np.append(self._rank(token[:n], token[after[:n]]), _NONE)

        places: dict[int, list[np.ndarray]] = {}
        order = np.argsort(rank[:n], kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(rank[order])) + 1):
            if len(own) and rank[own[0]] != _NONE:
                places[int(rank[own[0]])] = [own]
        due = sorted(places)

        while due:
            r = heapq.heappop(due)
            at = np.concatenate(places.pop(r))
            at = np.sort(at[rank[at] == r])
            if not len(at):
                continue
            at = at[np.append(True, at[1:] != at[:-1])]
            at, later = self._apart(at, after, before, token, rank, word, r)
            gone = after[at]
            token[at] = r
            token[gone], rank[gone] = -1, _NONE
            after[at] = after[gone]
            before[after[at]] = at
            before[n] = n
            changed = np.concatenate([at, before[at]])
            changed = changed[changed != n]
            rank[changed] = self._rank(token[changed], token[after[changed]])
            changed = np.concatenate([changed, later])
            changed = changed[rank[changed] != _NONE]
            order = changed[np.argsort(rank[changed], kind="stable")]
            for own in np.split(order, np.flatnonzero(np.diff(rank[order])) + 1) if len(order) else ():
                key = int(rank[own[0]])
                if key not in places:
                    places[key] = []
                    heapq.heappush(due, key)
                places[key].append(own)

        kept = np.flatnonzero(token[:n] >= 0)
        return token[kept].astype(np.int32), np.searchsorted(word[kept], np.arange(1, len(words) + 1))

    def _apart(self, at, after, before, token, rank, word, r) -> tuple[np.ndarray, np.ndarray]:
        """Places to merge now, and places to look at again.

        Equal pairs can share a token ("aaa"): of each such row every second
        place is taken, from the left. In a word where a merge would open a
        pair of lower rank, only the leftmost place is taken.
        """
        linked = np.zeros(len(at), dtype=bool)
        linked[1:] = after[at[:-1]] == at[1:]
        if linked.any():
            first = np.maximum.accumulate(np.where(linked, 0, np.arange(len(at))))
            odd = (np.arange(len(at)) - first) % 2 == 1
            at = at[~odd]
        new = np.full(len(at), r)
        right = after[after[at]]
        opened = np.minimum(self._rank(token[before[at]], new), self._rank(new, token[right]))
        opened = np.where(token[before[at]] >= 0, opened, self._rank(new, token[right]))
        if (opened < r).any():
            careful = np.isin(word[at], word[at[opened < r]])
            leftmost = np.append(True, word[at[1:]] != word[at[:-1]])
            return at[~careful | leftmost], at[careful & ~leftmost]
        return at, at[:0]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and where each text's begin and end."""
        if len(self.number) > _REMEMBERED:
            self._forget()
        words = [np.fromiter(map(self.number.__getitem__, self.split(t or "")), dtype=np.int32) for t in texts]
        new = [w.encode() for w in islice(self.number, len(self.ends) - 1, None)]
        if new:
            found = self.replay(new)
            self.ends = np.concatenate([self.ends, self.ends[-1] + found[1]])
            self.ids = np.concatenate([self.ids, found[0]])
        own = np.concatenate([np.zeros(0, dtype=np.int32), *words])
        size = self.ends[own + 1] - self.ends[own]
        so_far = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.ends[own] - so_far[:-1], size) + np.arange(so_far[-1])]
        return ids, so_far[np.cumsum([0, *map(len, words)])]

    def _forget(self) -> None:
        """Start anew with numbering words, which a word gets when first looked up."""
        self.number: dict[str, int] = defaultdict(count().__next__)
        self.ids, self.ends = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)


@lru_cache(maxsize=2)
def _bpe(packed: bytes) -> ByteBpe:
    return ByteBpe(pa.ipc.open_stream(packed).read_all()["token"].to_pylist())


def _packed(tokens: list[bytes]) -> bytes:
    sink, table = pa.BufferOutputStream(), pa.table({"token": pa.array(tokens, pa.binary())})
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def encode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each text in an array column.

    - Special tokens are not recognised: their strings are ordinary text.
    - A null or empty text gives an empty array.
    - A column already called like ``ids`` is replaced; an empty table gives an empty result.
    """
    docs = docs.drop(ids)
    packed = _packed(read_ranks(ranks_path))
    out = T.StructType([*docs.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))])
    schema, column = to_arrow_schema(out), docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(packed)
        for batch in batches:
            step = max(1, int(batch.num_rows * min(1, _SHARE / max(1, batch.nbytes))))
            for i in range(0, batch.num_rows, step):
                part = batch.slice(i, step)
                flat, ends = bpe.encode(part[column].to_pylist())
                found = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat))
                yield pa.record_batch([c.cast(f.type) for c, f in zip([*part.columns, found], schema)], schema=schema)

    return docs.mapInArrow(run, out)


def decode(rows: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``rows`` with the bytes that each array of token ids stands for (null ids: null)."""
    rows = rows.drop(decoded)
    packed = _packed(read_ranks(ranks_path))
    out = T.StructType([*rows.schema.fields, T.StructField(decoded, T.BinaryType())])
    schema, column = to_arrow_schema(out), rows.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.ipc.open_stream(packed).read_all()["token"].combine_chunks()
        for batch in batches:
            lists = batch[column]
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy())]).astype(np.int32)
            spelled = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), tokens.take(lists.flatten())), b"")
            found = pc.if_else(lists.is_valid(), spelled, pa.scalar(None, pa.binary()))
            yield pa.record_batch([c.cast(f.type) for c, f in zip([*batch.columns, found], schema)], schema=schema)

    return rows.mapInArrow(run, out)


def encoded_documents(spark, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """Per document: how many tokens it has, and digests of its ids and of the text they decode to."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers_dir)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    rows = decode(encode(docs, path).drop("text"), path)
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
