"""The manifest against trees built node by node in Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from pinstrain.llm.manifest import DOCUMENT_COLUMNS, document_proofs, fold_proof, grow_trees, proof_text, prove_documents, row_digest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    texts = [None if row[c] is None else str(row[c]) for c in DOCUMENT_COLUMNS]
    return digest(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over some nodes, and for each of them its siblings before and after it on every level."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for proof, at in zip(proofs, places, strict=True):
            run = runs[at // 3]
            proof.append(("".join(run[: at % 3]), "".join(run[at % 3 + 1 :])))
        nodes, places = [digest(*run) for run in runs], [at // 3 for at in places]
    return nodes[0], proofs


def expected(rows: list[dict]) -> dict[int, tuple]:
    """leaf, subroot, root, digest of the proof, folded root and verdict by document id."""
    sources: dict[str | None, list[dict]] = {}
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        sources.setdefault(row["source"], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    below = {s: climb([leaf_of(r) for r in sources[s]]) for s in order}
    root, above = climb([below[s][0] for s in order])
    result = {}
    for source, steps_above in zip(order, above, strict=True):
        for row, steps in zip(sources[source], below[source][1], strict=True):
            proof = steps + steps_above
            changed = dict(row)
            if zlib.crc32(str(row["doc_id"]).encode()) % 2 == 0 and row["text"] is not None:
                changed["text"] = row["text"].replace("\n", "")
            folded = leaf_of(changed)
            for before, after in proof:
                folded = digest(before, folded, after)
            result[row["doc_id"]] = (
                leaf_of(row), below[source][0], root, digest(*(b + a for b, a in proof)), folded, folded == root,
            )
    return result


def stored(spark, rows: list[dict], folder) -> str:
    data = [tuple(r[c] for c in ("doc_id", "text", "lang", "source", "n_chars")) for r in rows]
    spark.createDataFrame(data, SCHEMA).repartition(5).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.mark.parametrize("hot", [1, 3, 81, 82, 250])
def test_equals_trees_built_in_python(spark, tmp_path, hot):
    texts = ["line\nline", "", None, "ä\n", "word " * 500]
    rows = [{"doc_id": 7 * i - 50, "text": texts[i % 5], "lang": None if i % 4 else "en", "source": "hot", "n_chars": i} for i in range(hot)]
    for i, source in enumerate([None, "a", "Z", "é", "", "b", "b"]):
        rows.append({"doc_id": 10_000 + i, "text": "one\ntwo", "lang": "", "source": source, "n_chars": None})
    found = {r[0]: tuple(r)[1:] for r in document_proofs(spark, stored(spark, rows, tmp_path)).collect()}
    assert found == expected(rows)


def test_single_document_and_empty_table(spark, tmp_path):
    row = {"doc_id": 1, "text": "a\nb", "lang": "en", "source": "s", "n_chars": 3}
    (only,) = document_proofs(spark, stored(spark, [row], tmp_path / "one")).collect()
    assert only.leaf == only.subroot == only.root == leaf_of(row) and only.proof_sha256 == digest()
    assert document_proofs(spark, stored(spark, [], tmp_path / "none")).collect() == []


def test_repeated_ids_null_ids_and_further_columns(spark, tmp_path):
    docs = spark.createDataFrame([(1, "s", "x", 5), (1, "s", "x", 5), (1, "s", "y", 6), (None, "s", "z", 7), (None, None, None, 8)], "doc_id long, source string, text string, place int")
    proven = prove_documents(docs.withColumn("leaf", row_digest("doc_id", "text")), str(tmp_path / "m"))
    rows = proven.select("place", (fold_proof(F.col("leaf"), F.col("proof")) == F.col("root")).alias("ok"), "root").collect()
    assert sorted(r.place for r in rows) == [5, 5, 6, 7, 8] and all(r.ok for r in rows) and len({r.root for r in rows}) == 1


def test_stores_every_fourth_level_only(spark, tmp_path):
    leaves = spark.range(500).selectExpr("0L tree", "id place", "500L nodes", "sha2(string(id), 256) digest")
    levels = grow_trees(leaves, str(tmp_path / "t"))
    assert [level.count() for level in levels] == [500, 7, 1]
    assert levels[-1].first().digest == climb([digest(str(i)) for i in range(500)])[0]


def test_changed_text_fails(spark, tmp_path):
    docs = spark.range(100).selectExpr("id doc_id", "string(id % 3) source", "string(id) text").withColumn("leaf", row_digest("doc_id", "text"))
    proven = prove_documents(docs, str(tmp_path / "m"))
    other = row_digest("doc_id", F.concat("text", F.lit(" ")))
    checks = proven.agg(F.count_if(fold_proof(F.col("leaf"), F.col("proof")) == F.col("root")).alias("whole"), F.count_if(fold_proof(other, F.col("proof")) == F.col("root")).alias("changed"), F.max(F.length(proof_text(F.col("proof")))).alias("siblings")).first()
    assert (checks.whole, checks.changed) == (100, 0) and checks.siblings % 64 == 0
