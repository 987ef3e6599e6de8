"""Phrases against a plain count in Python. All texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pinstrain.llm import phrases

ODD = [None, "", ".", " \t ", "a", "A a a a a a a a a a a a a a", "é É é\x00 x", "one two\nthree", "x" * 20_000, "new york. new york city, new york city\x0bnew\tyork  city" * 4]


def expected(rows, top=phrases.TOP):
    """lang, rank, phrase, a, l, r, n and score of every phrase that stays."""
    total, found = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", folded):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            found[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    result = []
    for lang, count in found.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= 10}
        kept = []
        for p, a in candidates.items():
            cuts = [(1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            within = [c for q, c in candidates.items() if len(q) > len(p) and (q[:2] == p or q[1:] == p)]
            if not any(100 * c >= 50 * a for c in within):
                kept.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(result)


def made_up_rows(count: int) -> list[tuple[str | None, str | None]]:
    chance = random.Random(3)
    words = [f"w{i}" for i in range(40)] + ["New", "york", "city", "ß", "日本", "a"]
    pieces = ["New york city", "new York", " ", ". ", "\n", "\t", ", "]
    rows = [(chance.choice(["en", "de", None, "und"]), " ".join(chance.choice(pieces) if chance.random() < 0.2 else chance.choice(words) for _ in range(60))) for _ in range(count)]
    return rows + [(lang, text) for text in ODD for lang in ("en", None)]


@pytest.fixture(params=["roomy", "short of memory"])
def memory(request, monkeypatch):
    if request.param != "roomy":
        monkeypatch.setattr(phrases, "HELD_PHRASES", 300)
        monkeypatch.setattr(phrases, "CONTAINER_PHRASES", 20)
        monkeypatch.setattr(phrases, "HELD_BYTES", 100)


def test_trie_counts_in_bounded_memory(memory):
    chance = np.random.default_rng(1)
    words = chance.integers(0, 1 << 63, 30, dtype=np.uint64)
    trie, counted, runs = phrases.PhraseTrie(), Counter(), []
    for _ in range(60):
        own = [words[chance.zipf(1.3, 100) % 30] for _ in range(2)]
        for pair in zip(*own, strict=True):
            counted[tuple(map(int, pair))] += 1
        trie.add(np.stack([phrases.phrase_codes(own), np.ones(100, np.uint64), *own]))
        if trie.size > phrases.HELD_PHRASES:
            runs += trie.spill(phrases.HELD_PHRASES // 2)
            assert trie.size <= phrases.HELD_PHRASES // 2
    runs += trie.spill()
    found = Counter()
    for run in runs:
        pairs = [tuple(map(int, p)) for p in run[2:].T]
        assert pairs == sorted(pairs) and len(set(pairs)) == len(pairs)
        found.update(dict(zip(pairs, map(int, run[1]), strict=True)))
    assert found == counted and trie.size == 0


def test_equals_plain_count(spark):
    rows = made_up_rows(400)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    assert sorted(map(tuple, phrases.find_phrases(docs).collect())) == expected(rows)


def test_equals_plain_count_on_documents(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("lang", "text").collect()]
    assert sorted(map(tuple, phrases.document_phrases(spark, sf0001).collect())) == expected(rows)


def test_keeps_the_best_of_each_language(spark):
    rows = made_up_rows(400)
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, phrases.find_phrases(docs, top=7).collect())) == expected(rows, top=7)


def test_products_beyond_64_bits(spark):
    count = 4_000_000_000_000
    rows = [([1], count + 1), ([2], count + 7), ([1, 2], count)]
    (rated,) = phrases.rate_phrases(spark.createDataFrame(rows, "words array<long>, count long")).collect()
    assert rated.score == 1_000_000 * count * count // ((count + 1) * (count + 7))


def test_empty_table_and_further_columns(spark):
    docs = spark.createDataFrame([("en", "a b", 1)] * 12, "lang string, text string, n int")
    assert [(r.phrase, r.a, r.n) for r in phrases.find_phrases(docs).collect()] == [("a b", 12, 24)]
    assert phrases.find_phrases(docs.limit(0)).collect() == []
