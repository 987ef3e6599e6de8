"""Token counts against tokenising whole texts. All texts are made up for these tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pinstrain.llm import tally, token_counts

ODD = [
    None, "", " ", "\n", "a", " a", "a ", "it's  he'll\n\n 's", "a  b", "a   b", "a\u00a0 b", "a\u00a0  b", "a \u2003 b\u2028  c \u3000 d", "x\x85 y", "x\x1c y",
    "\t\ttab\tend\t", "…  dots …  ", "日本語 の テキスト  です。 次", "<|endoftext|>", "a <|endoftext|>  b<|endoftext|><|endoftext|>\n<|endoftext", "1234 5,6  7.8", "é" * 300,
    "x" * 30_000, " " * 5000, "ab cd\n" * 4000, "🙂 🙂🏽  👩‍👩‍👧", "\x00 \x7f\x0b\x0c\r\n",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))


def mixed_texts(count: int) -> list[str]:
    parts = [" ", "  ", "\n", "\t", "\u00a0", "\u2003", "\u3000", "\u0085", "\u200b", "word", "Ünï", "'s", "'", "...", "“q”", "12", "漢字", "ー", "€", "Â", "<|endoftext|>", "\x1f"]
    chance = random.Random(5)
    return ["".join(chance.choices(parts, k=chance.randrange(1, 25))) for _ in range(count)]


@pytest.mark.parametrize("head", [1, token_counts.HEAD_CHUNKS])
def test_equals_tokenising_whole_texts(spark, sf0001, tokenizer, monkeypatch, head):
    monkeypatch.setattr(token_counts, "HEAD_CHUNKS", head)
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()] + ODD + mixed_texts(1500)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs).collect()}
    whole = tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert found == {i: (len((t or "").encode()), len(whole[i].ids)) for i, t in enumerate(texts)}


def test_repeated_rows_clashing_names_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "one two", 5, "x"), (1, "one two", 5, "x"), (None, "one", 6, None)], "doc_id long, text string, n_tokens int, _row string")
    rows = sorted(token_counts.count_tokens(docs).collect(), key=lambda r: r.n_tokens)
    assert [(r.doc_id, r._row, r.n_bytes, r.n_tokens) for r in rows] == [(None, None, 3, 1), (1, "x", 7, 2), (1, "x", 7, 2)]
    assert token_counts.count_tokens(docs.limit(0)).collect() == []


def test_document_tokens_marks_long_texts(spark, tmp_path):
    spark.createDataFrame([(1, " a" * 512), (2, " a" * 513), (3, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id: r.over_limit for r in token_counts.document_tokens(spark, str(tmp_path)).collect()} == {1: False, 2: True, 3: False}


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        token_counts.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_chunks_are_counted_once_when_memory_is_short(spark, monkeypatch):
    texts = [f"common rare{i}" for i in range(3000)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    counts = {bytes(r.chunk).decode(): r["count"] for r in token_counts.count_chunks(docs).where(F.col("count") > 1).collect()}
    assert counts == {"common": 3000, " rare": 3000}
    monkeypatch.setattr(tally, "HELD_BYTES", 100)
    own, seen = tally.Tally(), {}
    for word in (b"ab", b"cde", b"ab") * 5:
        own.add(np.frombuffer(word, np.uint8), np.array([len(word)]), np.array([len(word)], np.uint64))
        for batch in own.drain("text") if own.is_full() else ():
            for row in batch.to_pylist():
                seen[row["text"]] = seen.get(row["text"], 0) + row["count"]
    for row in (row for batch in own.drain("text") for row in batch.to_pylist()):
        seen[row["text"]] = seen.get(row["text"], 0) + row["count"]
    assert seen == {b"ab": 10, b"cde": 5}
