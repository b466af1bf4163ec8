"""Token counts of texts, kept by content so that no text is encoded twice.

Counts live in a stored table keyed by the digest of the text and the digest
of the tokenizer's file. A run looks its texts up there, encodes one copy of
each missing text, and appends the new counts. Copies of a text, within one
run or across runs, cost a lookup.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.llm.tokenizer_files import tokenizer_file
from pollwise.session import run_folder
from pollwise.sources.sinks import read_if_present

_CACHE = "digest binary, tokenizer string, n_tokens long"
#: Texts handed to the tokenizer library at a time.
_BATCH = 500


@lru_cache(maxsize=2)
def _encoder(kind: str, model: bytes):
    """A function from texts to token counts; one per worker and tokenizer."""
    if kind == ".model":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    if kind == ".json":
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model.decode())
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return lambda texts: [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    raise ValueError(f"no tokenizer library for {kind} files")


def _count(kind: str, model: bytes):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(kind, model)
        for batch in batches:
            for i in range(0, batch.num_rows, _BATCH):
                part = batch.slice(i, _BATCH)
                counts = pa.array(encode(part["text"].to_pylist()), pa.int64())
                yield pa.record_batch([part["digest"], counts], names=["digest", "n_tokens"])
    return count


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """``docs`` with ``n_tokens``, the length of each text under the tokenizer at ``tokenizer_path``.

    ``cache_path`` is the stored table of counts; it is created if absent and
    grows by the texts not seen before. ``row_id`` only picks which copy of a
    repeated text is encoded.

    - A null text counts as empty.
    - Rows may repeat, with equal or null ids.
    - A column already called ``n_tokens`` is replaced; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    model = Path(tokenizer_path).read_bytes()
    version = hashlib.sha256(model).hexdigest()
    content = F.coalesce(F.col(text), F.lit(""))
    docs = docs.drop("n_tokens")
    keyed = docs.select(F.unhex(F.sha2(content, 256)).alias("digest"), F.col(row_id).alias("row_id"), content.alias("text"))

    known = read_if_present(spark, cache_path, _CACHE)
    one_each = keyed.groupBy(F.col("digest").alias("missing")).agg(F.min("row_id").alias("holder"))
    if known is not None:
        one_each = one_each.join(known.where(F.col("tokenizer") == version), F.col("digest") == F.col("missing"), "left_anti")
    same = (F.col("digest") == F.col("missing")) & F.col("row_id").eqNullSafe(F.col("holder"))
    missing = keyed.join(one_each, same, "left_semi").select("digest", "text")
    counted = missing.mapInArrow(_count(Path(tokenizer_path).suffix, model), "digest binary, n_tokens long")
    counted.dropDuplicates(["digest"]).select("digest", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache_path)

    counts = spark.read.schema(_CACHE).parquet(cache_path).where(F.col("tokenizer") == version)
    counts = counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))  # runs side by side may both append a text
    digest = F.unhex(F.sha2(content, 256))
    return docs.withColumn("_digest", digest).join(counts.withColumnRenamed("digest", "_digest"), "_digest").drop("_digest")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    docs = docs.select("doc_id", "text", n_bytes.alias("n_bytes"))
    counted = count_tokens(docs, tokenizer_file("piece_bpe_32k.model", tokenizers_dir), run_folder(spark, "token_counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
