"""Encoding, decoding and counting against the public tokenizer libraries."""

from __future__ import annotations

import random

import numpy as np
import pytest
import sentencepiece
import tiktoken

from pollwise.llm.byte_bpe import ByteBpe, decode, encode
from pollwise.llm.token_counts import count_tokens
from pollwise.llm.tokenizer_files import SPLIT_PATTERN, read_ranks, tokenizer_file
from tests.support import tables_dir

RANKS = "byte_bpe_multi_50k.tiktoken"
ODD = [
    None, "", " ", "   \n\n  x", "a" * 5000, "ab" * 3000, " " * 3001, "<|endoftext|> it's we'LL 12345 ½", "日本語のテキスト🙂🙂‍🙂", "\u0000\u0007", "é" * 777,
    "-" * 999 + "=" * 500, "мир! ¿qué? الله", "\r\n\t\x0b",
]


def library(name=RANKS):
    ranks = {t: i for i, t in enumerate(read_ranks(tokenizer_file(name))) if t}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def texts(spark):
    return ODD + [r.text for r in spark.read.parquet(f"{tables_dir('odd')}/documents.parquet").collect()]


@pytest.mark.parametrize("name", [RANKS, "byte_bpe_50k.tiktoken"])
def test_random_words_merge_as_in_the_library(name):
    rng, own, lib = random.Random(4), ByteBpe(read_ranks(tokenizer_file(name))), library(name)
    alphabet = ["e", "n", "t", "a", "s", "é", "ing", "-", "=", "日", "0", "th", "\n", "ver"]
    words = list({"".join(rng.choice(alphabet[: rng.randint(1, 14)]) for _ in range(rng.randint(1, 40))) for _ in range(20000)})
    ids, ends = own.replay([w.encode() for w in words])
    got = [x.tolist() for x in np.split(ids, ends[:-1])]
    assert got == [lib._core_bpe.encode_single_piece(w.encode()) for w in words]


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    rows, lib = list(enumerate(texts(spark))), library()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    path = tokenizer_file(RANKS)
    got = {r.doc_id: r for r in decode(encode(docs, path), path).collect()}
    for i, text in rows:
        assert got[i].ids == lib.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode()
    assert encode(docs.limit(0), path).count() == 0


def test_counts_equal_the_library_and_are_kept(spark, tmp_path):
    rows = list(enumerate(texts(spark))) + [(None, "twice"), (None, "twice"), (3, "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("doc_id", "digest")
    path, cache = tokenizer_file("piece_bpe_32k.model"), str(tmp_path / "counts")
    lib = sentencepiece.SentencePieceProcessor(model_file=path)
    for _ in range(2):
        got = count_tokens(docs, path, cache, row_id="digest").collect()
        assert len(got) == len(rows)
        assert all(r.n_tokens == len(lib.encode(r.text or "")) for r in got)
        assert spark.read.parquet(cache).count() == len({t or "" for _, t in rows})
    other = tokenizer_file("byte_bpe_50k.json")
    assert count_tokens(docs, other, cache, row_id="digest").where("text = 'twice'").count() == 3
    assert count_tokens(docs.limit(0), path, str(tmp_path / "none"), row_id="digest").count() == 0
