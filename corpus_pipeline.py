"""From raw documents to token ids for training, in five stages.

Every stage takes (spark, docs, tables_dir) and works on all documents that the
stage before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.llm.byte_bpe import encode
from pollwise.llm.decontamination import find_passages
from pollwise.llm.near_dedup import near_duplicates
from pollwise.llm.quality_classifier import fit_on_labels, score_quality
from pollwise.llm.substring_dedup import remove_repeated_passages
from pollwise.llm.tokenizer_files import tokenizer_file
from pollwise.session import run_folder

#: Documents less likely than this to be of good quality are dropped.
LEAST_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier, fitted on the labelled ones, rejects."""
    net = fit_on_labels(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = score_quality(docs, net, score="_score")
    return scored.where(F.col("_score") >= LEAST_QUALITY).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word runs, keep the one with the smallest id."""
    groups = near_duplicates(docs)
    gone = groups.groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where("NOT kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that an earlier document has; no document is dropped."""
    cut = remove_repeated_passages(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item."""
    found = find_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.where("n_hit = 0").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text that is left."""
    rows = encode(docs.select("doc_id", "text"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return rows.select("doc_id", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = run_folder(spark, name.replace(" ", "_"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
