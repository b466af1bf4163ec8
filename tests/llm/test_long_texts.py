"""Long texts need memory in proportion to their length, and little more than that."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
import pytest

from pollwise.llm import near_dedup, quality_classifier


@pytest.fixture(scope="module")
def long_text():
    rng = random.Random(2)
    words = [f"w{rng.getrandbits(20):x}" for _ in range(20_000)]
    return " ".join(rng.choices(words, k=700_000))


def peak_of(work) -> int:
    work("a short text first")
    tracemalloc.start()
    work(None)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak


def test_shingles_of_a_long_text(long_text):
    def work(text):
        for own in near_dedup.shingle_sets(pa.array([text or long_text, None]), 5):
            near_dedup.minwise_hashes(own)

    assert peak_of(work) < 24 * len(long_text)


def test_quality_of_a_long_text(long_text):
    net = quality_classifier.QualityNet()
    assert peak_of(lambda text: net.score(pa.array([text or long_text, None]))) < 12 * len(long_text)


def test_without_labels_every_text_is_good(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    net = quality_classifier.fit_on_labels(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert all(r.score > 0.99 for r in quality_classifier.score_quality(docs, net).collect())
