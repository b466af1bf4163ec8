"""Repeated bytes against a plain search over all strings of the length."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from pollwise.llm.run_length_index import RunLengthIndex
from pollwise.llm.suffix_dedup import remove_repeated_bytes


def by_search(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = len([s for s in bytes(gone).split(b"\0") if s])
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def longest_matches(strings):
    suffixes = [s[i:] for s in strings for i in range(len(s) + 1)]

    def common(a, b):
        return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

    return [max((common(a, b) for j, b in enumerate(suffixes) if j != i), default=0) for i, a in enumerate(suffixes)]


@pytest.mark.parametrize("shortest", [1, 4])
def test_matching_statistics_equal_a_comparison_of_all_suffixes(shortest):
    for seed in range(60):
        rng = random.Random(seed)
        parts = [bytes(rng.choices(b"ab\x00\xff"[: rng.randint(1, 4)], k=rng.randint(0, 25))) for _ in range(3)]
        strings = [rng.choice(parts)[rng.randint(0, 3) :] + rng.choice(parts) for _ in range(rng.randint(1, 5))]
        data = np.frombuffer(b"\n".join([*strings, b""]), dtype=np.uint8)
        got = RunLengthIndex(data, np.array([len(s) for s in strings]), shortest).matches()
        assert [m if m >= shortest else 0 for m in got] == [m if m >= shortest else 0 for m in longest_matches(strings)]


@pytest.mark.parametrize("index_bytes", [2 << 20, 6000, 400])
def test_same_bytes_go_as_in_a_plain_search(spark, index_bytes):
    rng = random.Random(index_bytes)
    line = "".join(rng.choices("abcdé ", k=130))
    passages = ["".join(rng.choices("abcdefgé \n", k=rng.randint(150, 700))) for _ in range(6)]
    texts = []
    for _ in range(150):
        parts = [rng.choice([line, *passages]) if rng.random() < 0.5 else "".join(rng.choices("xyzü ", k=rng.randint(0, 300))) for _ in range(4)]
        texts.append("".join(p[rng.randint(0, 40) :] for p in parts))
    texts += [None, "", "a" * 199, "b" * 200, "c" * 201, "d" * 1000, "ef" * 400, "ghi" * 67, "\0" * 450, texts[0], texts[1] + "!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.text)) for r in remove_repeated_bytes(docs, index_bytes=index_bytes).collect()}
    assert got == dict(enumerate(by_search(texts, 200)))


def test_repeated_rows_clashing_columns_and_no_rows(spark):
    text = " ".join(map(str, range(80)))
    docs = spark.createDataFrame([(1, text, "x", 5), (1, text, None, 6), (None, "short", "y", None)], "doc_id long, text string, block string, n_bytes int")
    got = remove_repeated_bytes(docs).collect()
    assert sorted(r.n_removed for r in got) == [0, len(text), len(text)]
    assert {r.block for r in got} == {"x", None, "y"}
    assert remove_repeated_bytes(docs.limit(0)).count() == 0
