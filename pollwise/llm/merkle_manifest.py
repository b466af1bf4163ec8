"""A manifest that proves of every row that it belongs to a dataset, unchanged.

Rows of one source form a tree of digests: every ``FAN`` neighbours are hashed
together until one digest is left. The sources' digests form a tree of their
own, whose last digest stands for the whole dataset. A row's proof holds the
digests beside its way up; whoever has the row and its proof can compute the
dataset's digest again.

Proofs are made by pointer jumping. Every node starts with the digests beside
it and a pointer to its parent. Joining the nodes with themselves along their
pointers doubles the distance that each has covered, so a tree of height h
takes about log2(h) joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwise.llm.places import number_rows, place_in_groups
from pollwise.session import run_folder

#: Neighbours hashed together.
FAN = 3
#: A node's number holds its level above these bits and the first row below it in them.
_LEVEL = 48
#: Added to the numbers of nodes above the sources.
_ABOVE = 1 << 60
#: Sides of a join up to this size are sent to all executors.
BROADCAST_BYTES = 16 << 20

_PATH = "array<struct<before: binary, after: binary>>"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value led by its length in bytes and a colon; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _runs(nodes: DataFrame, level: int, base: int = 0) -> DataFrame:
    """Parents of ``nodes`` (tree, size, place, node, digest): each has up to FAN ``kids``."""
    run = F.floor(F.col("place") / FAN).cast("long")
    kid = F.struct("place", *[c for c in nodes.columns if c not in ("tree", "size", "place")])
    runs = nodes.groupBy("tree", "size", run.alias("run")).agg(F.array_sort(F.collect_list(kid)).alias("kids"))
    hashed = F.sha2(F.array_join("kids.digest", ""), 256)
    node = F.lit(base + (level << _LEVEL)) + F.col("tree") + F.col("run") * FAN**level
    return runs.select("tree", "size", "run", "kids", node.alias("node"), F.when(F.col("size") > 1, hashed).otherwise(F.col("kids.digest")[0]).alias("digest"))


def _parents(runs: DataFrame) -> DataFrame:
    size = F.ceil(F.col("size") / FAN).cast("long")
    return runs.select("tree", size.alias("size"), F.col("run").alias("place"), "node", "digest")


def _grow(nodes: DataFrame, folder: str, levels: range, base: int = 0) -> list[str]:
    """Store the runs of each level above ``nodes`` until every tree has its root; returns where."""
    paths = []
    for level in levels:
        paths.append(f"{folder}/{level}")
        _runs(nodes.where("size > 1"), level, base).write.parquet(paths[-1])
        nodes = _parents(nodes.sparkSession.read.parquet(paths[-1]))
    return paths


def _beside(kids: Column, kid: Column) -> Column:
    def joined(keep) -> Column:
        return F.unhex(F.array_join(F.transform(F.filter(kids, keep), lambda k: k["digest"]), ""))

    return F.struct(joined(lambda k: k["place"] < kid["place"]).alias("before"), joined(lambda k: k["place"] > kid["place"]).alias("after"))


def _links(runs: DataFrame, subroots: DataFrame) -> DataFrame:
    """Every child with a pointer to its parent and the digests beside it; roots of sources say so."""
    kids = runs.select(F.col("node").alias("up"), "kids", F.explode("kids").alias("kid"))
    beside = F.array(_beside(F.col("kids"), F.col("kid"))).cast(_PATH)
    links = kids.select(F.col("kid.node").alias("node"), "up", beside.alias("path"))
    return links.join(subroots.select("node", F.col("digest").alias("subroot")), "node", "left")


def _height(size: int | None) -> int:
    height, reach = 0, 1
    while reach < (size or 1):
        height, reach = height + 1, reach * FAN
    return height


def _jump(links: DataFrame, folder: str, height: int) -> DataFrame:
    """Follow the pointers of the lowest nodes to the root; ``links`` has one step of each node."""
    spark, distance = links.sparkSession, 1
    links.write.parquet(f"{folder}/1")
    reached = spark.read.parquet(f"{folder}/1")
    while distance < height:
        # whatever lies this far above another node has at least this level
        far = reached.where(F.col("node") >= (distance + 1) << _LEVEL)
        far = far.select(F.col("node").alias("at"), F.col("up").alias("next"), F.col("path").alias("onward"), F.col("subroot").alias("passed"))
        if far.count() * (64 + 160 * distance) <= BROADCAST_BYTES:
            far = F.broadcast(far)
        distance *= 2
        still_needed = (F.col("node") < 2 << _LEVEL) | (F.col("node") >= (distance + 1) << _LEVEL)
        doubled = reached.where(still_needed).join(far, F.col("up") == F.col("at"), "left").select(
            "node", F.coalesce("next", "up").alias("up"),
            F.when(F.col("at").isNull(), F.col("path")).otherwise(F.concat("path", "onward")).alias("path"),
            F.coalesce("subroot", "passed").alias("subroot"),
        )
        doubled.write.parquet(f"{folder}/{distance}")
        reached = spark.read.parquet(f"{folder}/{distance}")
    return reached


def prove(rows: DataFrame, source: str = "source", order: str = "doc_id", digest: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot`` (digest of the row's source), ``root`` (of the dataset) and ``path``.

    ``digest`` is a column of hexadecimal digests. Rows of a source are taken
    in the order of ``order``, sources in that of their names. ``path`` holds,
    from the lowest level up, the digests ``before`` and ``after`` the one to prove.

    - Rows without a source form a source, which comes first. Rows with an
      equal or null ``order`` are put in the order of their digests.
    - A source with one row has that row's digest. A single source's digest is the root.
    - Columns already called subroot, root or path are replaced. An empty table gives an empty result.
    """
    spark, out = rows.sparkSession, run_folder(rows.sparkSession, "manifest")
    rows = rows.drop("subroot", "root", "path")
    keyed = rows.select(F.col(source).alias("source"), F.col(order).alias("order"), F.col(digest).alias("digest"), F.struct(*rows.columns).alias("row"))
    leaves = place_in_groups(keyed, "source", ["order", "digest"]).select(F.col("first").alias("tree"), "size", "place", "digest", "row")
    _runs(leaves, 1).write.parquet(f"{out}/leaves")
    lowest = spark.read.parquet(f"{out}/leaves")

    parents, read = _parents(lowest), spark.read.parquet
    paths = _grow(parents, f"{out}/sources", range(2, 1 + _height(lowest.agg(F.max("size")).first()[0])))
    ends = [parents, *(_parents(read(p)) for p in paths)]
    reduce(DataFrame.unionByName, ends).where("size = 1").select("tree", "node", "digest").write.parquet(f"{out}/subroots")
    subroots = read(f"{out}/subroots")

    sources = subroots.count()
    top = number_rows(subroots, ["tree"]).select(F.lit(0).cast("long").alias("tree"), F.lit(sources).alias("size"), F.col("id").alias("place"), "node", "digest")
    top_paths = _grow(top, f"{out}/dataset", range(1, 1 + _height(sources)), _ABOVE)
    last = (read(top_paths[-1]) if top_paths else subroots).select("digest").first()
    root = F.lit(last and last[0]).cast("string")

    own = F.when(F.col("size") > 1, F.array(_beside(F.col("kids"), F.col("kid")))).otherwise(F.array()).cast(_PATH)
    proved = lowest.select("node", "size", "kids", F.col("digest").alias("parent"))
    if paths or top_paths:
        reached = _jump(_links(read(*paths, *top_paths), subroots), f"{out}/paths", len(paths) + len(top_paths))
        proved = proved.join(reached, "node", "left")
    else:
        proved = proved.withColumn("path", F.lit(None).cast(_PATH)).withColumn("subroot", F.lit(None).cast("string"))
    proved = proved.withColumn("kid", F.explode("kids"))
    return proved.select("kid.row.*", F.coalesce("subroot", root).alias("subroot"), root.alias("root"), F.concat(own, F.coalesce("path", F.array().cast(_PATH))).alias("path"))


def siblings(path: Column) -> Column:
    """All digests of a proof, joined from the lowest level up."""
    return F.array_join(F.transform(path, lambda p: F.lower(F.hex(F.concat(p["before"], p["after"])))), "")


def climb(digest: Column, path: Column) -> Column:
    """The dataset's digest that follows from a row's digest and its proof."""
    return F.aggregate(path, digest, lambda d, p: F.sha2(F.concat(F.lower(F.hex(p["before"])), d, F.lower(F.hex(p["after"]))), 256))


def check_rows(proved: DataFrame, received: str, found: str = "folded_root") -> DataFrame:
    """``proved`` with the root that follows from the digests in ``received``, and whether it is the dataset's."""
    return proved.withColumn(found, climb(F.col(received), F.col("path"))).withColumn("verified", F.col(found).eqNullSafe(F.col("root")))
