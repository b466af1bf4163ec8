"""Word-frequency scores against plain counting, and the model on held-out texts."""

from __future__ import annotations

import itertools
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pollwise.llm.attention import MEMBERS, SCORED, SEEN, START, AttentionModel
from pollwise.llm.blocks import _packed
from pollwise.llm.lm_scoring import _block_counts, _coder, _totals, document_scores, score_texts
from pollwise.llm.tokenizer_files import read_ranks, tokenizer_file
from tests.support import tables_dir

RANKS = "byte_bpe_multi_50k.tiktoken"


def test_scores_of_whole_tables(spark):
    docs = spark.read.parquet(f"{tables_dir('odd')}/documents.parquet")
    words = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in docs.collect()}
    counts = Counter(w for i, ws in words.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in ws)
    n, v = sum(counts.values()), len(counts)
    got = score_texts(docs, tokenizer_file(RANKS)).collect()
    assert len(got) == len(words)
    for r in got:
        own = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own))
    assert score_texts(docs.limit(0), tokenizer_file(RANKS)).count() == 0


def test_held_out_texts_are_likelier_than_by_word_frequency(spark):
    held = document_scores(spark, tables_dir("sf0.1")).where("held_out").selectExpr("sum(score) AS score", "sum(base_score) AS base").first()
    assert held.score > held.base


def _ids(rng, n, size):
    return rng.integers(0, size, n).astype(np.uint16)


def test_probabilities_sum_to_one_and_gradients_are_right():
    rng = np.random.default_rng(1)
    model = AttentionModel(rng.integers(0, 50, 1000).astype(float))
    first = model.log_p(np.arange(1000), np.arange(1000))
    assert np.exp(first).sum() == pytest.approx(1, abs=1e-5)
    ids = _ids(rng, 70, 1000)
    read, wanted = model.windows(ids, np.array([0, 50]))
    model.w = {k: v.astype(np.float64) for k, v in model.w.items()}
    flat = lambda: model.log_p(ids, np.array([0, 50])) - model.within[ids]
    for name, g in model.gradient(read, wanted).items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        model.w[name][at] += 1e-5
        up = -flat().mean()
        model.w[name][at] -= 2e-5
        assert (up + flat().mean()) / 2e-5 == pytest.approx(g[at], rel=1e-2)
        model.w[name][at] += 1e-5


def test_all_texts_together_have_a_probability_of_at_most_one():
    model = AttentionModel(np.array([5.0, 3, 1, 4]))  # the last id ends a text
    read, wanted = model.windows(np.array([0, 1, 3, 0, 0, 2, 3]), np.array([0, 3]))
    model.fit(read, wanted, passes=50, rate=0.01)
    texts = [[*x, 3] for n in range(8) for x in itertools.product(range(3), repeat=n)]
    begins = np.cumsum([0, *map(len, texts)])[:-1]
    total = np.exp(np.add.reduceat(model.log_p(np.concatenate(texts), begins), begins)).sum()
    assert 0.5 < total <= 1 + 1e-6


def test_windows_score_like_a_plain_loop_over_one_text():
    rng = np.random.default_rng(4)
    model = AttentionModel(rng.integers(0, 50, 700).astype(float))
    model.w["distance"] = rng.normal(size=SEEN + SCORED).astype(np.float32)
    ids, w = _ids(rng, 100, 700), model.w
    got = model.log_p(np.concatenate([ids, ids[:3]]), np.array([0, 100]))
    line = [START, *(int(model.kind[i]) for i in ids)]
    share = lambda logits, own: math.exp(logits[own]) / sum(math.exp(x) for x in logits)
    for i, one in enumerate(ids):
        begin = i // SCORED * SCORED - SEEN
        seen = [START if j < 0 else line[j] for j in range(begin, i + 1)]
        pull = [math.exp(w["query"][line[i]] @ w["key"][c] + w["distance"][i - begin - j]) for j, c in enumerate(seen)]
        mixed = sum(p * w["value"][c] for p, c in zip(pull, seen)) / sum(pull)
        h, (group, member) = np.maximum(w["own"][line[i]] + mixed, 0), divmod(int(model.kind[one]), MEMBERS)
        p = share(w["group"] @ h + w["group_bias"][:, 0], group) * share(w["member"][group] @ h + w["member_bias"][group][:, 0], member)
        assert got[i] == pytest.approx(math.log(p) + model.within[one], abs=1e-3)
    assert got[100:] == pytest.approx(got[:3], abs=1e-4)


def _coded(tokens, texts):
    rows = pa.record_batch([pa.array([None] * len(texts), pa.int64()), pa.array(texts, pa.string())], names=["doc_id", "text"])
    return pa.Table.from_batches(_coder(tokens)([rows])).combine_chunks().to_batches()[0]


def test_texts_are_coded_by_words_and_keep_long_ones_whole():
    tokens = read_ranks(tokenizer_file(RANKS))
    texts = ["A b  don't\t1234 b", None, "", "\u4f60\u597d\u3000 b", "\u00c4B " * 400_000, "x"]
    for text, ids in zip(texts, _coded(tokens, texts)["ids"].to_pylist()):
        *ids, end = np.frombuffer(ids, np.uint16)
        plain = "".join(f" {w}" for w in re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert b"".join(tokens[i] for i in ids) == plain.encode().lower()
        assert end == len(tokens)


def test_subword_counts_are_added_up_by_task_and_range():
    tokens = read_ranks(tokenizer_file(RANKS))
    rows = _coded(tokens, ["a b", "b the c"])
    counted = [b for b in _block_counts(1, len(tokens) + 1)(_packed([rows], n, 0) for n in range(3)) if b["slice"][0].as_py() < 0]
    assert len({b["slice"][0].as_py() for b in counted}) == len(counted) > 40
    totals = [_totals(pa.Table.from_batches([b, b])) for b in counted]
    assert {t.num_rows for t in totals} == {1}
    counts = np.concatenate([np.frombuffer(t["totals"][0].as_py()) for t in totals])
    ids = np.frombuffer(b"".join(rows["ids"].to_pylist()), np.uint16)
    assert counts.tolist() == (6 * np.bincount(ids, minlength=len(tokens) + 1)).tolist()
