"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random

from pollwise.llm.near_dedup import near_duplicates


def by_all_pairs(rows, width, percent):
    sets = {}
    for doc, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        sets[doc] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {d: d for d in sets}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    docs = sorted(d for d in sets if sets[d])
    for i, a in enumerate(docs):
        for b in docs[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {d: (len(sets[d]), root(d)) for d in sets}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(6)
    vocabulary = [f"Wé{i}" for i in range(500)] + ["the"] * 200
    originals = [[rng.choice(vocabulary) for _ in range(rng.choice([1, 3, 40, 200]))] for _ in range(150)]
    rows = []
    for i in range(900):
        words = list(rng.choice(originals[: 150 if i % 3 else 2]))
        for _ in range(rng.randint(0, 1 + len(words) // 14)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        rows.append((i * 11 % 900, " ".join(words).upper().replace("É", "é") if i % 7 == 0 else "\n".join(words)))
    rows += [(1000, None), (1001, ""), (1002, " ")]
    want = by_all_pairs(rows, 2, 80)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert 100 < len({c for _, c in want.values()}) < 800


def test_null_and_repeated_ids_and_no_rows(spark):
    rows = [(None, "a b c"), (None, "a b c"), (5, "a b c"), (5, "a b c"), (7, "A b  c"), (7, "x y")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS block", "'r' AS row")
    got = sorted(((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(frame, width=2).collect()))
    assert got == [(0, 0, True), (0, 0, True), (5, 5, True), (5, 5, True), (7, 5, False), (7, 7, True)]
    assert near_duplicates(frame.limit(0)).count() == 0


def test_a_text_keeps_its_many_copies_that_differ_from_each_other(spark):
    rng = random.Random(3)
    original = [f"w{i}" for i in range(300)]
    rows = [(5000, " ".join(original))]
    for i in range(3000):
        words = list(original)
        for at in rng.sample(range(0, 300, 2), 13):  # some 273 of 325 word pairs are common to both
            words[at] = f"n{i}x{at}"
        rows.append((i, " ".join(words)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), width=2).collect()
    assert {r.component_id for r in got} == {0}


def test_copies_among_thousands_of_pages_of_one_template(spark):
    rng = random.Random(4)
    template = [f"t{i}" for i in range(240)]
    own = [[f"p{i}x{j}" for j in range(40)] for i in range(3000)]  # two pages share 239 of 319 word pairs
    rows = [(i, " ".join(template + words)) for i, words in enumerate(own)]
    for i in range(0, 3000, 100):
        rows.append((10_000 + i, " ".join(template + own[i][:30] + [f"c{i}x{rng.random()}" for _ in range(10)])))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), width=2).collect()
    assert {r.doc_id: r.component_id for r in got} == {doc: doc - 10_000 if doc >= 10_000 else doc for doc, _ in rows}
