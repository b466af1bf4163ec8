"""Passages of benchmark items against a plain search."""

from __future__ import annotations

import random
import re

from pollwise.llm.decontamination import find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_search(docs, items, width=10):
    passages = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - width + 1) if w else 0):
            passages.setdefault(tuple(w[i : i + width]), set()).add(str(item))
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(p) for p in passages}:
            for i in range(len(w) - n + 1):
                if items_of := passages.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= items_of
        out.append((doc, len(w), len(hit), tuple(sorted(found))))
    return sorted(out, key=str)


def test_hits_equal_a_plain_search(spark):
    rng = random.Random(5)
    vocabulary = ["the", "of", "É", "é", "x1", "A-b", "日本"] + [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.choice([1, 2, 7, 10, 25])))) for i in range(30)] + [(98, None), (99, "..."), (3, "the")]
    docs = []
    for i in range(150):
        parts = [rng.choice(items)[1] or "" if rng.random() < 0.3 else " ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 30))) for _ in range(4)]
        docs.append((i, ", ".join(parts).upper() if i % 9 == 0 else "\n".join(parts)))
    docs += [(200, None), (201, ""), (None, docs[0][1]), (1, docs[2][1]), (1, docs[2][1])]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    bench = spark.createDataFrame(items, "item_id int, text string")
    got = [(r.doc_id, r.n_words, r.n_hit, tuple(sorted({i for h in r.hits for i in h["items"]}))) for r in find_passages(frame, bench).collect()]
    assert sorted(got, key=str) == by_search(docs, items)
    assert {r.n_hit for r in find_passages(frame, bench.limit(0)).collect()} == {0}
    assert find_passages(frame.limit(0), bench).count() == 0


def test_near_matches_allow_words_between(spark):
    bench = spark.createDataFrame([(1, "a b c d e")], "item_id int, text string")
    rows = [(1, "x a b c d e"), (2, "a b x c d e"), (3, "a b x x x x x x x x c d e"), (4, "a b c d")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: len(r.hits) > 0 for r in find_passages(frame, bench, slop=2).collect()}
    assert found == {1: True, 2: True, 3: False, 4: False}
