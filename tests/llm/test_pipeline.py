"""The pipeline over tables with nulls and repeated rows, and over planted cases."""

from __future__ import annotations

import random

import corpus_pipeline
from pollwise.llm.quality_classifier import document_quality, fit_on_labels, score_quality
from tests.support import tables_dir


def test_every_stage_keeps_the_columns_and_the_last_has_ids(spark):
    folder = tables_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumnRenamed("source", "block")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert corpus_pipeline.run(spark, folder).where("n_tokens > 0").count() > 300


def test_each_stage_acts_on_planted_documents_only(spark):
    folder = tables_dir("sf0.001")
    rng = random.Random(8)
    # invented documents of random words
    clean = {i: [f"word{rng.randrange(10**6)}" for _ in range(200)] for i in range(20)}
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    near = clean[0][:100] + ["other"] + clean[0][101:]
    texts = {i: " ".join(w) for i, w in clean.items()} | {100: " ".join(near), 101: " ".join(clean[1][50:120] + clean[2][:5]), 102: texts_with(item)}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    ids = lambda df: {r.doc_id for r in df.collect()}
    assert ids(corpus_pipeline.keep_one_of_each_group(spark, docs, folder)) == {*texts} - {100}
    assert ids(corpus_pipeline.drop_benchmark_passages(spark, docs, folder)) == {*texts} - {102}
    cut = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, folder).collect()}
    assert cut[101].split() == clean[2][:5]
    assert all(cut[i] == texts[i] for i in range(20))


def texts_with(item: str) -> str:
    return f"before {item} after"


def test_quality_of_held_out_documents(spark):
    folder = tables_dir("sf0.01")
    scored = document_quality(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    right = sum(r.predicted == r.quality for r in scored)
    assert right >= 0.93 * len(scored)
    rows = spark.createDataFrame([(1, None, 1.0), (1, "", 2.0), (None, "x " * 300000, None)], "doc_id long, text string, score double")
    net = fit_on_labels(rows, spark.createDataFrame([], "doc_id long, quality int"))
    got = [r.score for r in score_quality(rows, net).collect()]
    assert got[0] == got[1] and all(0 <= s <= 1 for s in got)
