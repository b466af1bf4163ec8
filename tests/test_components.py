"""Connected components, long chains included."""

from __future__ import annotations

import random

from pollwise.operators import components
from pollwise.operators.components import connected_components


def test_long_chain_in_random_name_order_takes_few_rounds(spark, monkeypatch):
    names = [f"n{i:04d}" for i in range(1000)]
    random.Random(2).shuffle(names)
    rounds = []
    step = components._toward_least
    monkeypatch.setattr(components, "_toward_least", lambda links, both: rounds.append(both) or step(links, both))
    links = spark.createDataFrame([*zip(names, names[1:]), ("x", "x"), ("x", None)], "a string, b string")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(names, "n0000"), "x": "x"}
    assert rounds.count(True) <= 20


def test_random_links_equal_union_find(spark):
    rng = random.Random(9)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    parent = list(range(300))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {x: root(x) for pair in pairs for x in pair}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
