"""Digest columns against hashlib. Texts, addresses and passages are made up for these tests."""

from __future__ import annotations

import hashlib

from pinstrain.llm.benchmark_overlap import document_overlap
from pinstrain.llm.personal_data import document_personal_data


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_digest_of_personal_data(spark, tmp_path):
    rows = [(1, "é 10.0.0.1, a@b.org c@d.org\n+1 555 010 0199, 10.0.0.2"), (2, None), (3, "password = 9f8e7d6c5b4a39281706aa")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in document_personal_data(spark, str(tmp_path)).collect()}
    spans = "email:12:19,email:20:27,ip:2:10,ip:45:53,phone:28:43"
    assert (found[1].spans, found[1].base_sha256) == (spans, digest(spans))
    assert (found[1].n_email, found[1].n_ip, found[1].n_card, found[1].n_phone, found[1].n_secret, found[1].n_number) == (2, 2, 0, 1, 0, 0)
    assert found[2].base_sha256 == found[3].base_sha256 == digest("") and found[3].n_secret == 1


def test_digest_of_benchmark_items(spark, tmp_path):
    passages = {i: " ".join(f"w{i}x{j}" for j in range(13)) for i in (9, 10, 11)}
    spark.createDataFrame(list(passages.items()), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = [(1, f"{passages[9]} and {passages[10]}"), (2, "nothing"), (3, None)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.n_hit, r.n_items, r.items_sha256) for r in document_overlap(spark, str(tmp_path)).collect()}
    assert found == {1: (26, 2, digest("10,9")), 2: (0, 0, digest("")), 3: (0, 0, digest(""))}
