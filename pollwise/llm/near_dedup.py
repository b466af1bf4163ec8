"""Near-duplicate documents by a similarity join over chosen minwise paths.

Documents with equal shingle sets are one class from the start. Every class
gets minwise hashes, and each of several independent trees sends it down a
path: the node reached so far chooses which minwise hash decides the next
branch. Similar sets stay together for long. Sorting a tree by path puts similar
classes side by side, and each one's most similar neighbour, confirmed on full
sets, soon joins most of every group by few pairs.

Then every node of a fixed level is compared completely, except for pairs that
are in one group already. Pairs of small nodes are confirmed one by one. Large
nodes are cut into tiles, and each pair of tiles is a task of its own, which
counts on full sets and gives only links that join two groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.llm import rolling
from pollwise.llm.blocks import unpacked, with_findings, write_blocks
from pollwise.operators.components import connected_components
from pollwise.session import run_folder

#: Minwise hashes of a set, branches of a path, trees, and members that one is compared with.
HASHES, DEPTH, TREES, NEIGHBOURS = 128, 8, 16, 24
#: Branches that lead to a node compared completely; members of a small node and of a tile.
LEVEL, SMALL, TILE = 4, 64, 2048
#: Bytes of text stored together and read at a time, and bytes or words hashed at a time.
_BLOCK, _SHARE, _STRETCH = 2 << 20, 1 << 20, 1 << 16
_MEMBER = np.dtype([("node", "i8"), ("group", "i8"), ("id", "i8"), ("sketch", "u8", HASHES // 32)])
_FACTORS = np.random.default_rng(11).integers(1, 1 << 62, size=HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words, from word hashes, a stretch at a time."""
    out = np.empty(max(0, len(hashes) - width + 1), dtype=np.uint64)
    for i in range(0, len(out), _STRETCH):
        out[i : i + _STRETCH] = rolling.window_hashes(hashes[i : i + _STRETCH + width - 1], width)
    return out


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of every text's runs of ``width`` words; a shorter text is one run.

    Texts are read in portions, so memory grows with the longest text, not with all of them.
    """
    step = max(1, int(len(texts) * min(1, _SHARE / max(1, texts.nbytes))))
    for i in range(0, len(texts), step):
        data, begins = rolling.joined(texts[i : i + step])
        starts, ends = rolling.word_bounds(data)
        hashes = rolling.word_hashes(data, starts, ends, lower=True, stretch=_STRETCH)
        first = np.searchsorted(starts, begins)
        del data, starts, ends
        runs = _runs(hashes, width)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            yield np.unique(runs[a : b - width + 1] if b - a >= width else rolling.window_hashes(hashes[a:b], max(1, b - a)))


def minwise_hashes(own: np.ndarray) -> np.ndarray:
    """The upper half of the least value of every hash function over a set."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(own), 4096):
        np.minimum(least, (own[i : i + 4096, None] * _FACTORS).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def _signatures(width: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, body in zip(batch["block"].to_pylist(), batch["body"]):
                sizes, digests, minwise = [], [], []
                docs = unpacked(body.as_py())
                for own in shingle_sets(docs["text"], width):
                    sizes.append(len(own))
                    digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                    minwise.append(minwise_hashes(own).tobytes() if len(own) else None)
                n = len(sizes)
                yield pa.record_batch(
                    [pa.array([block] * n, pa.int64()), pa.array(range(n), pa.int32()), docs["doc_id"].combine_chunks(), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(minwise, pa.binary())],
                    names=["block", "row", "doc_id", "n_shingles", "digest", "minwise"],
                )
    return make


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each class and tree: its path and two bits of every minwise hash."""
    for batch in batches:
        n = batch.num_rows
        minwise = np.frombuffer(b"".join(batch["minwise"].to_pylist()), dtype=np.uint32).reshape(n, HASHES)
        bits = rolling.mixed(minwise.astype(np.uint64))
        sketch = np.concatenate([np.packbits((bits >> np.uint64(s)) & np.uint64(1), axis=1) for s in (0, 1)], axis=1)
        sketches = pa.array([x.tobytes() for x in sketch], pa.binary())
        for tree in range(TREES):
            node, path = np.full(n, tree + 1, dtype=np.uint64), np.zeros((n, DEPTH + 1), dtype=">u4")
            path[:, 0] = tree
            for level in range(1, DEPTH + 1):
                chosen = (rolling.mixed(node) % np.uint64(HASHES)).astype(np.int64)
                node = rolling.mixed(node * np.uint64(0x9E3779B97F4A7C15) + minwise[np.arange(n), chosen])
                path[:, level] = node >> np.uint64(32)
            yield pa.record_batch([pa.array([x.tobytes() for x in path], pa.binary()), batch["id"], sketches], names=["path", "id", "sketch"])


def _least_equal(similarity: float, deviations: float) -> float:
    """Equal places of two sketches at the limit, so many standard deviations above the mean."""
    equal = similarity + (1 - similarity) / 4
    return HASHES * equal + deviations * (HASHES * equal * (1 - equal)) ** 0.5


def _equal_places(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    differ = x ^ y
    return HASHES - np.bitwise_count(differ[..., : HASHES // 64] | differ[..., HASHES // 64 :]).sum(axis=-1, dtype=np.int32)


def _neighbours(similarity: float):
    """Each member's most similar neighbour, and (with ``same`` 0) the smallest id among those that are surely similar.

    Members of a large group then agree on a few ids.
    """
    # a pair exactly at the limit falls four standard deviations below once in 30,000 times
    least, sure = _least_equal(similarity, -4), _least_equal(similarity, 1)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sketches = np.zeros(0, dtype=np.int64), np.zeros((0, HASHES // 32), dtype=np.uint64)
        for batch in batches:
            old = len(ids)
            ids = np.concatenate([ids, batch["id"].to_numpy()])
            sketches = np.concatenate([sketches, np.frombuffer(b"".join(batch["sketch"].to_pylist()), dtype=np.uint64).reshape(-1, HASHES // 32)])
            top, other, low = np.zeros((2, len(ids)), dtype=np.int32), np.zeros((2, len(ids)), dtype=np.int64), ids.copy()
            for lag in range(1, min(NEIGHBOURS, len(ids) - 1) + 1):
                first = max(0, old - lag)
                a, b = np.arange(first, len(ids) - lag), np.arange(first + lag, len(ids))
                same = _equal_places(sketches[a], sketches[b])
                near = np.flatnonzero((same >= least) & (ids[a] != ids[b]))
                a, b, same = a[near], b[near], same[near]
                for side, x, y in ((0, a, b), (1, b, a)):
                    more = same > top[side, x]
                    top[side, x[more]], other[side, x[more]] = same[more], ids[y[more]]
                    near = same >= sure  # each x occurs once
                    low[x[near]] = np.minimum(low[x[near]], ids[y[near]])
            found = [(ids[x := np.flatnonzero(top[side])], other[side, x], top[side, x]) for side in (0, 1)]
            x = np.flatnonzero(low < ids)
            found.append((ids[x], low[x], np.zeros(len(x), dtype=np.int32)))
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], names=["a", "b", "same"])
            ids, sketches = ids[-NEIGHBOURS:], sketches[-NEIGHBOURS:]
    return pairs


def _near_pairs(paths: DataFrame, percent: int) -> DataFrame:
    in_order = paths.select("path", "id", "sketch").repartitionByRange("path", "id").sortWithinPartitions("path", "id")
    return in_order.mapInArrow(_neighbours(percent / 100), "a long, b long, same int")


def _alike(x: np.ndarray, y: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Which members of ``x`` and of ``y`` look similar to one of the other side in another group."""
    in_x, in_y = np.zeros(len(x), dtype=bool), np.zeros(len(y), dtype=bool)
    for i in range(0, len(x), 64):
        part = x[i : i + 64]
        near = (_equal_places(part["sketch"][:, None], y["sketch"]) >= least) & (part["group"][:, None] != y["group"])
        in_x[i : i + 64] = near.any(axis=1)
        in_y |= near.any(axis=0)
    return in_x, in_y


def _node_parts(similarity: float):
    """Similar pairs of small nodes, and the tiles of others, from members in the order of nodes and groups."""
    least = _least_equal(similarity, -4)
    names = ["a", "b", "node", "tile", "low", "high", "members"]

    def small(rows: np.ndarray, left: np.ndarray) -> pa.RecordBatch:
        """``left`` counts the members that follow in the same node."""
        found, at, lag = [], np.flatnonzero(left), 1
        while len(at):
            x, y = rows[at], rows[at + lag]
            near = (x["group"] != y["group"]) & (_equal_places(x["sketch"], y["sketch"]) >= least)
            found.append(np.stack([x["id"][near], y["id"][near]]))
            lag += 1
            at = at[left[at] >= lag]
        a, b = np.concatenate([np.zeros((2, 0), dtype=np.int64), *found], axis=1)
        return pa.record_batch([pa.array(a), pa.array(b), *(pa.nulls(len(a), t) for t in [pa.int64()] * 4 + [pa.binary()])], names=names)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, shared = TaskContext.get().partitionId() << 32, np.zeros(0, dtype=_MEMBER), None

        def tile(rows: np.ndarray) -> pa.RecordBatch:
            nonlocal number
            number += 1
            values = [None, None, int(rows["node"][0]), number, int(rows["group"].min()), int(rows["group"].max()), rows.tobytes()]
            return pa.record_batch([pa.array([v], t) for v, t in zip(values, [pa.int64()] * 6 + [pa.binary()])], names=names)

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.zeros(batch.num_rows, dtype=_MEMBER)
            for name in ("node", "group", "id"):
                rows[name] = batch[name].to_numpy()
            rows["sketch"] = np.frombuffer(b"".join(batch["sketch"].to_pylist()), dtype=np.uint64).reshape(len(rows), -1)
            shared = rows["node"][0] if shared is None else shared  # this node may have begun in another task
            held = np.concatenate([held, rows])
            last = np.searchsorted(held["node"], held["node"][-1])
            done, held = held[:last], held[last:]
            starts = np.flatnonzero(np.diff(done["node"], prepend=done["node"][:1] - 1))
            sizes = np.diff(starts, append=len(done))
            whole = (sizes <= SMALL) & (done["node"][starts] != shared)
            left = np.repeat(starts + sizes, sizes) - np.arange(len(done)) - 1
            yield small(done, np.where(np.repeat(whole, sizes), left, 0))
            for start, size in zip(starts[~whole].tolist(), sizes[~whole].tolist()):
                own = done[start : start + size]
                if size <= TILE and own["node"][0] != shared:
                    own = own[np.logical_or(*_alike(own, own, least))]
                for i in range(0, len(own), TILE):
                    yield tile(own[i : i + TILE])
            while len(held) > TILE:
                shared = held["node"][0]
                yield tile(held[:TILE])
                held = held[TILE:]
        if len(held):
            yield tile(held)
    return parts


def _tile_members(similarity: float):
    """Those members of two tiles that look similar to one of the other tile."""
    least = _least_equal(similarity, -4)

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, second, x, y in zip(*(batch[name].to_pylist() for name in ("first", "second", "x", "y"))):
                x, y = np.frombuffer(x, dtype=_MEMBER), np.frombuffer(y, dtype=_MEMBER)
                in_x, in_y = _alike(x, y, least)
                sides = [(first, x[in_x | in_y])] if first == second else [(first, x[in_x]), (second, y[in_y])]
                for number, own in sides:
                    n = len(own)
                    yield pa.record_batch([pa.array(np.full(n, v)) for v in (first, second, number)] + [pa.array(own["id"]), pa.array(own["group"])], names=["first", "second", "tile", "id", "group"])
    return members


def _joining(percent: int):
    """Links between members of two tiles by their full sets, as few as join all groups that belong together."""
    def join(rows: pa.Table) -> pa.Table:
        ids, tile, group = (rows[name].to_numpy().copy() for name in ("id", "tile", "group"))
        sets = [_unpacked_set(s.as_py()) for s in rows["shingles"]]
        sizes = np.array([len(s) for s in sets])
        shingles = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes)[:-1])
        x, y = (np.flatnonzero(tile == rows[name][0].as_py()) for name in ("first", "second"))
        links, mark = [], np.zeros(sizes.sum(), dtype=np.int32)
        if len(y):
            others, begins = np.concatenate([shingles[i] for i in y]), np.cumsum([0, *sizes[y][:-1]])
            for i in x.tolist():
                if (group[y] == group[i]).all():
                    continue
                mark[shingles[i]] = 1
                both = np.add.reduceat(mark[others], begins)
                mark[shingles[i]] = 0
                near = y[(100 * both >= percent * (sizes[i] + sizes[y] - both)) & (group[y] != group[i])]
                for joined, at in zip(*np.unique(group[near], return_index=True)):
                    links.append((ids[i], ids[near[at]]))
                    group[group == joined] = group[i]
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})
    return join


def _packed_set(own: np.ndarray) -> bytes:
    """The upper 40 bits of sorted hashes, byte by byte."""
    return own.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :5].T.tobytes()


def _unpacked_set(body: bytes) -> np.ndarray:
    planes = np.frombuffer(body, dtype=np.uint8).reshape(5, -1).astype(np.uint64)
    return sum(plane << np.uint64(8 * (4 - i)) for i, plane in enumerate(planes))


def _sets(width: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body, found in zip(batch["body"], batch["found"].to_pylist()):
                if found:
                    found.sort(key=lambda x: x["row"])
                    texts = unpacked(body.as_py())["text"].take(pa.array([x["row"] for x in found]))
                    for i in range(0, len(found), 500):
                        sets = [_packed_set(s) for s in shingle_sets(texts[i : i + 500], width)]
                        yield pa.record_batch([pa.array([x["id"] for x in found[i : i + 500]], pa.int64()), pa.array(sets, pa.binary())], names=["id", "shingles"])
    return make


def _confirmed(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = _unpacked_set(x.as_py()), _unpacked_set(y.as_py())
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return confirm


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` whose full sets are similar enough."""
    with_x = pairs.select("a", "b").join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
    with_both = with_x.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b").select("a", "b", "x", "y")
    return _stored(with_both.mapInArrow(_confirmed(percent), "a long, b long"), "near_links")


def _once(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _tile_pairs(tiles: DataFrame) -> DataFrame:
    """Every two tiles of a node, and each with itself, unless all their members are in one group."""
    x, y = (tiles.select("node", F.col("tile").alias(name), F.col("low").alias(f"{name}_low"), F.col("high").alias(f"{name}_high")) for name in ("first", "second"))
    apart = F.least("first_low", "second_low") < F.greatest("first_high", "second_high")
    pairs = x.join(y, "node").where((F.col("first") <= F.col("second")) & apart).select("first", "second")
    with_x = pairs.join(tiles.select(F.col("tile").alias("first"), F.col("members").alias("x")), "first")
    return with_x.join(tiles.select(F.col("tile").alias("second"), F.col("members").alias("y")), "second")


def _best_pairs(found: DataFrame) -> DataFrame:
    """Over all trees, each member with its most similar neighbour and with its surely similar one of smallest id."""
    sides = F.array(F.struct("a", "b", "same"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "same"))
    sides = found.select(F.explode(F.when(F.col("same") > 0, sides).otherwise(F.slice(sides, 1, 1))).alias("side")).select("side.*")
    nearest, low = F.max(F.when(F.col("same") > 0, F.struct("same", "b")))["b"], F.min(F.when(F.col("same") == 0, F.col("b")))
    return _once(sides.groupBy("a").agg(F.array(nearest, low).alias("b")).select("a", F.explode("b").alias("b")).where("b IS NOT NULL"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    Sets are the distinct runs of ``width`` words, A-Z in lower case. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group)
    and ``kept`` (whether that is the document itself), one row per row of ``docs``.

    - Texts that are null or have no words link with nothing.
    - Rows with a null id link with nothing and are kept.
    - Rows with equal ids are judged by their own texts.
    - Further columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    blocks = write_blocks(docs, "near_dedup", _BLOCK)
    columns = "block long, row int, doc_id long, n_shingles long, digest binary, minwise binary"
    rows = _stored(blocks.select("block", "body").mapInArrow(_signatures(width), columns), "signatures")

    usable = rows.where("digest IS NOT NULL AND doc_id IS NOT NULL")
    least = usable.groupBy("digest").agg(F.min(F.struct("doc_id", "block", "row", "minwise")).alias("least"))
    classes = _stored(least.select(F.xxhash64("digest").alias("id"), "digest", "least.*"), "classes")

    def sets_of(ids: DataFrame) -> DataFrame:
        pointers = classes.join(ids, "id", "left_semi").select("block", "row", "id")
        return _stored(with_findings(blocks, pointers, ["row", "id"]).mapInArrow(_sets(width), "id long, shingles binary"), "shingle_sets")

    paths = _stored(classes.select("id", "minwise").mapInArrow(_paths, "path binary, id long, sketch binary"), "paths")
    best = _stored(_best_pairs(_near_pairs(paths, percent)), "best_pairs")
    similar = best.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = sets_of(similar)
    links = _links(best, sets, percent)

    groups = connected_components(links).withColumnRenamed("node", "id")
    node = F.xxhash64(F.substring("path", 1, 4 * (LEVEL + 1))).alias("node")
    grouped = paths.join(groups, "id", "left").select(node, F.coalesce("component", "id").alias("group"), "id", "sketch")
    in_order = grouped.repartitionByRange("node", "group", "id").sortWithinPartitions("node", "group", "id")
    parts = _stored(in_order.mapInArrow(_node_parts(percent / 100), "a long, b long, node long, tile long, low long, high long, members binary"), "node_parts")
    pairs = _stored(_once(parts.where("a IS NOT NULL")), "node_pairs")
    tiled = _stored(_tile_pairs(parts.where("tile IS NOT NULL")).mapInArrow(_tile_members(percent / 100), "first long, second long, tile long, id long, group long"), "tile_members")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).unionByName(tiled.select("id")).distinct()
    sets = sets.unionByName(sets_of(needed.join(similar, "id", "left_anti")))
    joining = tiled.join(sets, "id").groupBy("first", "second").applyInArrow(_joining(percent), "a long, b long")
    groups = connected_components(links.unionByName(_links(pairs, sets, percent)).unionByName(_stored(joining, "tile_links")))

    members = classes.select("id", "digest", "doc_id").join(groups, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id"))
    smallest = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = members.join(smallest, "component").select(F.col("digest").alias("d"), "component_id")
    same = (F.col("digest") == F.col("d")) & F.col("doc_id").isNotNull()
    component = F.coalesce("component_id", "doc_id")
    return rows.join(labels, same, "left").select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), width=2)
