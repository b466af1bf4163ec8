"""Repeated passages against a plain search over all windows."""

from __future__ import annotations

import random

import pytest

from pollwise.llm.substring_dedup import remove_repeated_passages


def by_search(rows, width):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - width + 1):
            key = tuple(words[i : i + width])
            if key in seen:
                gone.update(range(i, i + width))
            seen.add(key)
        kept = [w for i, w in enumerate(words) if i not in gone]
        out[doc_id] = (len(words), len(gone), b" ".join(kept).decode())
    return out


@pytest.mark.parametrize("seed", range(3))
def test_same_words_go_as_in_a_plain_search(spark, seed):
    rng = random.Random(seed)
    words = [f"w{i}é" for i in range(40)]
    passages = [[rng.choice(words) for _ in range(rng.randint(15, 60))] for _ in range(6)]
    rows = []
    for i in range(120):
        parts = [rng.choice(passages) if rng.random() < 0.4 else [rng.choice(words) for _ in range(rng.randint(0, 50))] for _ in range(4)]
        rows.append((i * 7 % 120, rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p)))
    rows += [(500, None), (501, ""), (502, "a " * 300), (503, " \x0b\n")]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, " ".join((r.text or "").split())) for r in got} == by_search(rows, 20)


def test_repeated_and_null_ids_extra_columns_and_no_rows(spark):
    text = " ".join(map(str, range(30)))
    rows = [(1, text, "x", 5), (1, text, None, 6), (None, text, "y", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string, n_words int")
    got = remove_repeated_passages(docs).collect()
    assert sorted(r.n_removed for r in got) == [0, 30, 30]
    assert {r.block for r in got} == {"x", None, "y"}
    assert remove_repeated_passages(docs.limit(0)).count() == 0
