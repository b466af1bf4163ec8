"""The language of whole texts, by rank-order profiles of their letter sequences.

Every language is described by its most frequent sequences of one to three
letters, in order of frequency. A text is ranked in the same way, and belongs
to the language whose order differs least: each sequence adds how many places
it is out of, or the length of the profile if the language lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Sequences kept of every language and of every text.
PROFILE = 400
#: The answer for a text without letters.
UNDETERMINED = "und"
#: Bytes of text handled at a time, and characters of one text counted at a time.
_SHARE, _STRETCH = 1 << 20, 1 << 20
_SPACE = ord(" ")


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        step = max(1, int(batch.num_rows * min(1, _SHARE / max(1, batch.nbytes))))
        for i in range(0, batch.num_rows, step):
            yield batch.slice(i, step)


def letters_only(texts: pa.Array) -> pa.Array:
    """Lower-cased texts in which one space stands for everything between letters, and around them."""
    words = pc.replace_substring_regex(pc.utf8_lower(texts.fill_null("")), r"\P{L}+", " ")
    return pc.binary_join_element_wise("", pc.utf8_trim(words, " "), "", " ")


def count_sequences(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Sequences of one to three letters, packed into numbers, and how often ``text`` has them.

    A space marks the edge of a word, so no sequence reaches from one word into another.
    """
    points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.int64)
    found, times = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for a in range(0, len(points) - 1, _STRETCH):
        part = points[a : a + _STRETCH + 2]
        pairs = part[:-1] << 21 | part[1:]
        triples = pairs[:-1] << 21 | part[2:]
        own = min(_STRETCH, len(part))  # what starts in the next stretch is counted there
        within = triples[:own][part[1:-1][:own] != _SPACE]
        codes, counts = np.unique(np.concatenate([part[:own], pairs[:own], within]), return_counts=True)
        found, place = np.unique(np.concatenate([found, codes]), return_inverse=True)
        times = np.bincount(place, weights=np.concatenate([times, counts]), minlength=len(found)).astype(np.int64)
    known = (found != _SPACE) & (found != _SPACE << 21 | _SPACE)
    return found[known], times[known]


def ranked(codes: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """The most frequent codes, most frequent first; equally frequent ones by code."""
    return codes[np.argsort(-counts, kind="stable")[:most]]


def language_profiles(docs: DataFrame, lang: str = "lang", text: str = "text", most: int = PROFILE) -> DataFrame:
    """``lang, place, code``: the most frequent letter sequences of every language in ``docs``.

    All texts count whole. Rows without a language are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _portions(batches):
            for name in part["lang"].unique():
                own = letters_only(part["text"].filter(pc.equal(part["lang"], name)))
                codes, counts = count_sequences("".join(own.to_pylist()))
                yield pa.record_batch([pa.array([name.as_py()] * len(codes), pa.string()), pa.array(codes), pa.array(counts)], names=["lang", "code", "times"])

    rows = docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    counted = rows.mapInArrow(count, "lang string, code long, times long").groupBy("lang", "code").agg(F.sum("times").alias("times"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "code"))
    return counted.withColumn("place", place).where(F.col("place") <= most).select("lang", "place", "code")


class Profiles:
    """Ranks of all known sequences in every language, for comparing texts with them."""

    def __init__(self, rows: pa.Table, most: int = PROFILE) -> None:
        self.most = most
        self.names = sorted(set(rows["lang"].to_pylist()))
        self.codes, at = np.unique(rows["code"].to_numpy(), return_inverse=True)
        self.places = np.full((len(self.codes) + 1, len(self.names)), -1, dtype=np.int64)  # the last row is for unknown sequences
        self.places[at, [self.names.index(n) for n in rows["lang"].to_pylist()]] = rows["place"].to_numpy() - 1

    def distances(self, top: np.ndarray) -> np.ndarray:
        """Mean out-of-place distance of a ranked text to every language, from 0 to 1."""
        at = np.searchsorted(self.codes, top)
        at[(at == len(self.codes)) | (self.codes[np.minimum(at, len(self.codes) - 1)] != top)] = len(self.codes)
        places = self.places[at]
        out = np.abs(places - np.arange(len(top))[:, None])
        return np.where(places < 0, self.most, out).mean(axis=0) / self.most

    def predict(self, text: str) -> tuple[str, float]:
        """The nearest language and how near it is, for a text made by ``letters_only``."""
        if not self.names or not text.strip(" "):
            return UNDETERMINED, 0.0
        away = self.distances(ranked(*count_sequences(text), self.most))
        return self.names[int(away.argmin())], float(1 - away.min())


def identify_languages(docs: DataFrame, profiles: DataFrame, text: str = "text", most: int = PROFILE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the nearness to that language (0 to 1).

    ``profiles`` comes from ``language_profiles`` and is gathered whole: ``most``
    rows for each language.

    - A null text, one without letters and, if there are no profiles, any text is ``und`` with score 0.
    - Languages equally near: the first by name. Rows may repeat; long texts count whole.
    - Columns already called ``lang_pred`` or ``score`` are replaced; an empty table gives an empty result.
    """
    known = Profiles(profiles.toArrow(), most)
    docs = docs.drop("lang_pred", "score")
    out = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    schema, column = to_arrow_schema(out), docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _portions(batches):
            found = [known.predict(t) for t in letters_only(part[column]).to_pylist()]
            columns = [*part.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.record_batch([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.mapInArrow(run, out)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; profiles come from four fifths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    profiles = language_profiles(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), profiles).select("doc_id", "held_out", "lang_pred", "score")
