"""Embeddings whose cosine is high, by a pigeonhole join over subspaces.

For unit vectors a cosine of at least c means a squared distance of at most
2 - 2c. Vectors are rotated and split into blocks of equal width, and each
block gets its share of that distance: if every block of a pair exceeded its
share, so would the whole. So a range join per block, on a grid over its first
two coordinates, finds every such pair in at least one block. Candidates are
confirmed in double precision. Equal vectors are joined once, as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.operators.components import connected_components
from pollwise.session import run_folder

#: Subspaces, and vectors compared at a time.
BLOCKS, _TILE = 4, 1024
#: A cell meets itself and these neighbours; the others meet it.
_AHEAD = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))
_ROW = "size int, block int, x int, y int, visits boolean, id long, vector binary"


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _widths(size: int, cosine: float) -> list[tuple[slice, float]]:
    """Columns of every block and the distance that is its share."""
    edges = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)
    return [(slice(a, b), float(np.sqrt((2 - 2 * cosine) * (b - a) / size)) + 1e-7) for a, b in zip(edges, edges[1:])]


def _cells(cosine: float):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch["embedding"]])
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                vectors = own["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
                turned, body = _units(vectors) @ _rotation(size), pa.array([v.tobytes() for v in vectors], pa.binary())
                for block, (columns, reach) in enumerate(_widths(size, cosine)):
                    part = turned[:, columns]
                    x, y = (np.floor(part[:, min(i, part.shape[1] - 1)] / reach).astype(np.int32) for i in (0, 1))
                    for dx, dy in _AHEAD:
                        n = len(x)
                        yield pa.record_batch(
                            [pa.array(np.full(n, size, np.int32)), pa.array(np.full(n, block, np.int32)), pa.array(x + np.int32(dx)), pa.array(y + np.int32(dy)),
                             pa.array(np.full(n, (dx, dy) != (0, 0))), own["id"], body],
                            names=["size", "block", "x", "y", "visits", "id", "vector"],
                        )
    return make


def _pairs(cosine: float):
    def find(cell: pa.Table) -> pa.Table:
        size, block = cell["size"][0].as_py(), cell["block"][0].as_py()
        columns, reach = _widths(size, cosine)[block]
        order = np.argsort(cell["visits"].to_numpy(), kind="stable")  # those who live here come first
        here = int((~cell["visits"].to_numpy()).sum())
        ids = cell["id"].to_numpy()[order]
        units = _units(np.frombuffer(b"".join(cell["vector"].to_pylist()), dtype=np.float64).reshape(-1, size)[order])
        part = (units @ _rotation(size))[:, columns].astype(np.float32)
        square, found = (part**2).sum(axis=1), [np.zeros((0, 2), dtype=np.int64)]
        for i in range(0, here, _TILE):
            a = slice(i, min(i + _TILE, here))
            for j in range(i, len(ids), _TILE):
                b = slice(j, j + _TILE)
                apart = square[a][:, None] + square[b] - 2 * part[a] @ part[b].T
                near = np.argwhere(apart <= reach**2 + 1e-5) + (i, j)
                near = near[near[:, 0] < near[:, 1]]
                near = near[np.einsum("ij,ij->i", units[near[:, 0]], units[near[:, 1]]) >= cosine]
                found.append(np.sort(ids[near], axis=1))
        pairs = np.concatenate(found)
        return pa.table({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})
    return find


def link_embeddings(vectors: DataFrame, cosine: float = 0.95, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    - Vectors that are null, empty, all zero, or hold a null or non-finite number link with nothing.
    - Vectors of different lengths don't link.
    - Rows with equal ids count as vectors of their own; a null id links by its vector, and has the smallest other id as component.
    - Further columns are ignored; an empty table gives an empty result.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    equal = rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("least"), F.count("*").alias("n"))
    path = run_folder(vectors.sparkSession, "embeddings")
    # numbers of distinct vectors, not of rows: different vectors may share a row id
    equal.withColumn("id", F.monotonically_increasing_id()).write.parquet(path)
    equal = vectors.sparkSession.read.parquet(path)

    cells = equal.select("id", "embedding").mapInArrow(_cells(cosine), _ROW)
    pairs = cells.groupBy("size", "block", "x", "y").applyInArrow(_pairs(cosine), "a long, b long").distinct().checkpoint()
    counts = equal.select(F.col("id").alias("b"), "n")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = both.join(counts, "b").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    groups = connected_components(pairs).withColumnRenamed("node", "id")
    found = equal.join(linked, "id", "left").join(groups, "id", "left").withColumn("group", F.coalesce("component", "id"))
    smallest = found.groupBy("group").agg(F.min("least").alias("smallest"))
    found = found.join(smallest, "group").select(
        F.col("embedding").alias("same"), (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.col("smallest").alias("component")
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(found, usable & (F.col("embedding") == F.col("same")), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept")
    )


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all stored embeddings with a cosine of 0.95 or more."""
    return link_embeddings(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
