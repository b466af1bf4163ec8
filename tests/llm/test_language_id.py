"""Predicted languages against a plain ranking of letter sequences, and on odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from pollwise.llm import language_id
from pollwise.llm.language_id import count_sequences, document_languages, identify_languages, language_profiles
from tests.support import tables_dir

COLUMNS = "doc_id long, text string, lang string, score string, place string"


def plain_order(texts, most):
    counts = Counter()
    for text in texts:
        words = "".join(c if c.isalpha() else " " for c in (text or "").lower()).split()
        line = f" {' '.join(words)} " if words else ""
        counts.update(g for n in (1, 2, 3) for i in range(len(line) - n + 1) if (g := line[i : i + n])[1:2] != " " or n == 2)
    del counts[" "]
    return sorted(counts, key=lambda g: (-counts[g], sum(ord(c) << 21 * (len(g) - 1 - i) for i, c in enumerate(g))))[:most]


def plain_answer(text, profiles, most):
    order = plain_order([text], most)
    if not order or not profiles:
        return "und", 0.0
    away = {k: sum(abs(p.index(g) - i) if g in p else most for i, g in enumerate(order)) for k, p in profiles.items()}
    best = min(sorted(away), key=away.get)
    return best, 1 - away[best] / most / len(order)


def made_up_documents():
    # invented words from two alphabets, in random order
    rng = random.Random(5)
    words = {"aa": ["stone", "river", "over", "hill"], "bb": ["стол", "река", "über", "straße"], "cc": ["stol", "reka", "ober"]}
    rows = [(i, " ".join(rng.choices(words[k], k=rng.randint(1, 40))), k, "x", "y") for i, k in enumerate(["aa", "bb", "cc"] * 12)]
    odd = [None, "", " \n", "12 %", "É", "漢字 かな", "stone\x00река", "A" * 50_000 + " stone" * 9_000]
    return rows + [(100 + i, t, None, None, None) for i, t in enumerate(odd)] + rows[:2]


@pytest.mark.parametrize("most", [30, 400])
def test_same_answers_as_a_plain_ranking(spark, most):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, COLUMNS).repartition(3)
    profiles = language_profiles(docs, most=most)
    plain = {k: plain_order([" ".join(r[1] for r in rows if r[2] == k)], most) for k in ("aa", "bb", "cc")}
    got = identify_languages(docs, profiles, most=most).collect()
    assert len(got) == len(rows)
    for r in got:
        name, near = plain_answer(r.text, plain, most)
        assert (r.lang_pred, round(r.score, 9)) == (name, round(near, 9)), r.doc_id


def test_counts_do_not_depend_on_the_stretch(monkeypatch):
    text = " stone river " + "abc " * 50
    whole = [x.tolist() for x in count_sequences(text)]
    for stretch in (1, 2, 7, len(text) - 1, len(text)):
        monkeypatch.setattr(language_id, "_STRETCH", stretch)
        assert [x.tolist() for x in count_sequences(text)] == whole


def test_words_count_alone():
    codes, counts = count_sequences(" a  b ")
    assert (len(codes), set(counts.tolist())) == (8, {1})  # a, b, each with either edge and with both


def test_no_profiles_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "word", None, None, None)], COLUMNS)
    none = language_profiles(docs)
    assert none.count() == 0
    assert [(r.lang_pred, r.score) for r in identify_languages(docs, none).collect()] == [("und", 0.0)]
    assert identify_languages(docs.limit(0), none).count() == 0


def test_held_out_documents_get_their_language(spark):
    tables = tables_dir("sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang").collect()}
    held = [r for r in document_languages(spark, tables).collect() if r.held_out]
    assert len(held) > 100
    assert sum(truth[r.doc_id] == r.lang_pred for r in held) >= 0.98 * len(held)
