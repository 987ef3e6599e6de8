"""Rows that repeat an id, or have none. All texts are made up for these tests."""

from __future__ import annotations

import hashlib
from collections import Counter

import corpus_pipeline
from pinstrain.llm import lines, mixing

SHARED = "One long line that many documents of this made-up corpus share"


def test_shared_lines_of_rows_with_one_id(spark):
    rows = [(i, f"{SHARED}\nown {i}", None) for i in range(1, 7)]
    rows += [(1, "first line that no other document of this made-up corpus has\nsecond", "x"), (2, rows[1][1], None), (None, SHARED, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _dropped string")
    want = Counter((i, text if i in (6, None) else text.replace(f"{SHARED}\n", ""), d) for i, text, d in rows)
    assert Counter((r.doc_id, r.text, r._dropped) for r in lines.drop_shared_lines(docs).collect()) == want


def test_digest_of_kept_lines(spark, tmp_path):
    rows = [(i, f"{SHARED}\n\nown {i}\n") for i in range(1, 7)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in lines.document_lines(spark, str(tmp_path)).collect():
        kept = rows[5][1] if r.doc_id == 6 else f"\nown {r.doc_id}\n"
        assert (r.n_lines, r.n_dropped, r.kept_sha256) == (4, int(r.doc_id != 6), hashlib.sha256(kept.encode()).hexdigest())


def test_mix_takes_repeated_rows_and_rows_without_id_as_often_as_planned(spark):
    rows = [(1, "s", "a b c", 7)] * 3 + [(1, "s", "d e f", 7), (None, "s", "g h", None), (None, "s", "g h", None), (2, None, "i", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    mixed = Counter((r.doc_id, r.source, r.text, r["size"]) for r in mixing.mix_sources(docs).collect())
    assert mixing.mix_sources(docs).columns == ["doc_id", "source", "text", "size", "position"]
    planned = sum(len(r.positions) for r in mixing.plan_mix(docs).collect())
    given = Counter(rows)
    assert sum(mixed.values()) == planned and all(mixed[row] <= 2 * given[row] for row in mixed) and set(mixed) == set(given)


def test_stages_keep_rows_without_id_and_rows_that_repeat_one(spark, sf0001):
    words = [f"w{i}" for i in range(60)]
    texts = {1: " ".join(words), 2: " ".join(words[:59]), 3: "quite another made-up text of some words", 4: "and one more text that nobody else has"}
    rows = [(1, texts[1]), (2, texts[2]), (3, texts[3]), (3, texts[4]), (None, texts[4] + " indeed")]
    docs = spark.createDataFrame([(i, text, "en", "s", len(text)) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, sf0001)
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(row for row in rows if row[0] != 2)
    clean = corpus_pipeline.drop_contaminated(spark, docs, sf0001)
    assert clean.count() == 5 and clean.columns == docs.columns
    whole = corpus_pipeline.remove_shared_lines(spark, docs.limit(0), sf0001)
    assert whole.collect() == [] and whole.columns == docs.columns
