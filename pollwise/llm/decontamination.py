"""Find passages of benchmark items in training documents with a positional index.

The index holds, for terms of the benchmark, every place in every document
(postings). A passage is looked up by its two rarest terms: both lists are
shifted by the term's offset in the passage, and only where they point at the
same beginning is the document's text compared word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.session import run_folder

#: Word characters: digits, letters, and everything beyond ASCII.
_WORD = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"
#: Rows of a lookup table that may be sent to every executor (some tens of MB); larger ones are joined by a shuffle.
_SENT_ROWS = 500_000


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case (null: none)."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.regexp_extract_all(lower, F.lit(_WORD), F.lit(1)), F.array().cast("array<string>"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _small_side(df: DataFrame) -> DataFrame:
    """A stored table, marked for sending to every executor if it is known to be small."""
    return F.broadcast(df) if df.count() <= _SENT_ROWS else df


def passages(benchmark: DataFrame, width: int, text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Every distinct stretch of ``width`` words (terms) with the items it occurs in; shorter items are one passage."""
    words = benchmark.select(F.col(item_id).cast("string").alias("item"), words_of(F.col(text)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    each = words.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, F.lit(width)))).alias("terms"))
    return each.groupBy("terms").agg(F.collect_set("item").alias("items"))


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Places (from 1) of the given terms in all documents, stored."""
    words = docs.select("doc", "content", F.posexplode(words_of(F.col("text"))).alias("place", "term"))
    return _stored(words.join(terms, "term").select("term", "doc", "content", (F.col("place") + 1).alias("place")), "postings")


def candidates(index: DataFrame, rarest: DataFrame, slop: int) -> DataFrame:
    """Documents and beginnings where both of a passage's rarest terms stand where the passage has them.

    Passages go by their hash until the lists are intersected. Should two share
    one, both become candidates.
    """
    width = slop + 1
    found, rarest = [], rarest.withColumn("passage", F.xxhash64("terms"))
    for n in (1, 2):
        own = rarest.select("passage", F.col("rarest")[n - 1]["term"].alias("term"), F.col("rarest")[n - 1]["offset"].alias("offset"))
        found.append(index.join(_small_side(own), "term").withColumn("begin", F.col("place") - F.col("offset")))
    near = F.floor(F.col("begin") / width)
    first = found[0].select("doc", "content", "passage", "begin", near.alias("near"))
    nears = F.array(near) if slop == 0 else F.array(near - 1, near, near + 1)
    second = found[1].select(F.col("doc").alias("d"), F.col("content").alias("c"), F.col("passage").alias("p"), F.col("begin").alias("b"), F.explode(nears).alias("n"))
    same = F.col("doc").eqNullSafe(F.col("d")) & (F.col("content") == F.col("c")) & (F.col("near") == F.col("n")) & (F.col("passage") == F.col("p"))
    return first.join(second, same & (F.abs(F.col("begin") - F.col("b")) <= slop), "left_semi").drop("near").join(_small_side(rarest.select("passage", "terms", "items")), "passage").drop("passage")


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 0, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with what they share with ``benchmark`` (item_id, text).

    Adds ``n_words``, ``hits`` (begin from 1, length and items of every match)
    and ``n_hit``, the number of words inside a match. With ``slop`` 0 a match is
    the exact phrase. Otherwise it is a place where all terms of a passage stand
    within the passage's length and ``slop`` words on either side.

    - Null texts, and texts or items without words, match nothing.
    - Rows with equal or null ids are told apart by their texts.
    - Columns already called like the added ones are replaced.
    - An empty table on either side gives documents without hits, or no rows.
    """
    docs = docs.drop("n_words", "hits", "n_hit")
    keyed = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("content"), F.col(text).alias("text"))
    wanted = _stored(passages(benchmark, width), "passages")

    terms = _stored(wanted.select(F.explode("terms").alias("term")).distinct(), "terms")
    seen = keyed.select(F.explode(words_of(F.col("text"))).alias("term")).join(_small_side(terms), "term").groupBy("term").agg(F.count("*").alias("n"))
    placed = wanted.select("terms", "items", F.posexplode("terms").alias("place", "term")).join(seen, "term")
    ranked = placed.groupBy("terms").agg(
        F.first("items").alias("items"), F.slice(F.array_sort(F.collect_list(F.struct("n", "term", (F.col("place") + 1).alias("offset")))), 1, 2).alias("rarest"), F.count("*").alias("found")
    )
    # a passage with a term that no document has can't occur; one of a single term is its own pair
    ranked = ranked.where(F.col("found") == F.size("terms")).withColumn("rarest", F.when(F.size("rarest") == 1, F.concat("rarest", "rarest")).otherwise(F.col("rarest")))
    rarest = _stored(ranked.drop("found"), "rarest_terms")

    index = postings(keyed, _small_side(_stored(rarest.select(F.explode("rarest.term").alias("term")).distinct(), "indexed_terms")))
    begins = candidates(index, rarest, slop).withColumn("begin", F.col("begin") + 1)
    lists = begins.groupBy("doc", "content").agg(F.collect_set(F.struct("begin", "terms", "items")).alias("_found"))
    lists = lists.withColumnsRenamed({"doc": "_doc", "content": "_content"})

    def matches(c: Column) -> Column:
        if slop == 0:
            return (c["begin"] > 0) & (F.slice("_words", F.greatest(c["begin"], F.lit(1)), F.size(c["terms"])) == c["terms"])
        near = F.slice("_words", F.greatest(c["begin"] - slop, F.lit(1)), F.size(c["terms"]) + 2 * slop)
        return F.size(F.array_except(c["terms"], near)) == 0

    def places(h: Column) -> Column:
        return F.sequence(F.greatest(h["begin"], F.lit(1)), F.least(h["begin"] + h["length"] - 1, F.size("_words")))

    joined = docs.join(lists, F.col(doc_id).eqNullSafe(F.col("_doc")) & (F.xxhash64(text) == F.col("_content")), "left").drop("_doc", "_content")
    hits = F.transform(F.filter("_found", matches), lambda c: F.struct(c["begin"].alias("begin"), F.size(c["terms"]).alias("length"), c["items"].alias("items")))
    return (
        joined.withColumn("_words", words_of(F.col(text)))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("hits", F.when(F.col("_found").isNull(), F.array().cast("array<struct<begin:int,length:int,items:array<string>>>")).otherwise(hits))
        .withColumn("n_hit", F.when(F.size("hits") == 0, F.lit(0)).otherwise(F.size(F.array_distinct(F.flatten(F.transform("hits", places))))).cast("long"))
        .drop("_words", "_found")
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many of its words repeat ten or more in a row of a benchmark item, and which items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct(F.flatten("hits.items")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
