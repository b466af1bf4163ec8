"""Proofs against trees built row by row, and on odd rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from pollwise.llm import merkle_manifest
from pollwise.llm.merkle_manifest import check_rows, prove, row_digest, siblings

COLUMNS = "doc_id long, source string, text string, path string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(digests: list[str]) -> tuple[str | None, list[str]]:
    """The root over ``digests`` and, for each, the digests beside its way up."""
    beside, groups = [""] * len(digests), [[i] for i in range(len(digests))]
    while len(digests) > 1:
        above, joined = [], []
        for a in range(0, len(digests), 3):
            run = digests[a : a + 3]
            for k in range(len(run)):
                for i in groups[a + k]:
                    beside[i] += "".join(run[:k] + run[k + 1 :])
            above.append(sha(*run))
            joined.append([i for g in groups[a : a + 3] for i in g])
        digests, groups = above, joined
    return (digests[0] if digests else None), beside


def plain_proofs(rows):
    def leaf(r):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:3]))

    names = sorted({r[1] for r in rows}, key=lambda n: (n is not None, (n or "").encode()))
    trees = []
    for name in names:
        leaves = sorted((r[0] is not None, r[0] or 0, leaf(r)) for r in rows if r[1] == name)
        trees.append((leaves, *plain_tree([x[2] for x in leaves])))
    root, above = plain_tree([t[1] for t in trees])
    out = [(x[2], t[1], root, b + up) for t, up in zip(trees, above) for x, b in zip(t[0], t[2])]
    return sorted(out)


def got_proofs(frame):
    rows = frame.withColumn("leaf", row_digest([F.col(c) for c in ("doc_id", "source", "text")]))
    proved = check_rows(prove(rows), "leaf").withColumn("beside", siblings(F.col("path"))).collect()
    assert all(r.verified for r in proved)
    return sorted((r.leaf, r.subroot, r.root, r.beside) for r in proved)


def made_up_rows(sizes):
    return [(i * 7 % 100_003, name, f"text\n{i}" if i % 5 else None, "x") for name, n in sizes.items() for i in range(n)]


MANY = {"a": 200, "b": 1, "B": 2, "": 3, None: 10, "ü": 9, "c": 27, "d": 28}


@pytest.mark.parametrize(("sizes", "broadcast"), [({"a": 1}, 0), ({"a": 4}, 0), ({"a": 1, None: 1}, 0), (MANY, 0), (MANY, 16 << 20)], ids=str)
def test_same_proofs_as_a_plain_tree(spark, monkeypatch, sizes, broadcast):
    monkeypatch.setattr(merkle_manifest, "BROADCAST_BYTES", broadcast)
    rows = made_up_rows(sizes)
    assert got_proofs(spark.createDataFrame(rows, COLUMNS).repartition(3)) == plain_proofs(rows)


def test_repeated_and_null_ids(spark):
    rows = [(None, "a", "x", None), (1, "a", None, None), (1, "a", None, None), (1, "a", "", None), (None, None, None, None)]
    assert got_proofs(spark.createDataFrame(rows, COLUMNS)) == plain_proofs(rows)


def test_changed_rows_fail_and_no_rows_give_none(spark):
    frame = spark.createDataFrame(made_up_rows({"a": 20, "b": 5}), COLUMNS)
    rows = frame.withColumn("leaf", row_digest([F.col("text")])).withColumn("received", row_digest([F.replace("text", F.lit("\n"), F.lit(""))]))
    for r in check_rows(prove(rows), "received").collect():
        assert r.verified == (r.text is None)
    assert prove(rows.limit(0)).collect() == []
