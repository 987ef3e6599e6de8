"""Removes lines that many documents share.

A line's key is the line without white space at both ends and with A-Z
lower-cased. Keys of at least MIN_CHARS characters that stand in at least
MIN_DOCUMENTS documents lose all their lines except in the document with the
largest id. The other lines keep their order.

Empty cases: a null or empty text is one empty line, which is too short to
be dropped; a row without an id counts as no document and keeps its lines;
rows that repeat an id are one document, but each keeps or loses its own lines.
Keys are compared by 128-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinstrain.sources.tables import read_table

MIN_CHARS = 40
MIN_DOCUMENTS = 5
_SPACE = "\t\n\x0b\x0c\r "
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The hash by which equal lines are found, or null for a line that is too short to be dropped."""
    key = F.btrim(line, F.lit(_SPACE))
    folded = F.translate(key, _UPPER, _LOWER)
    return F.when(F.length(key) >= MIN_CHARS, F.struct(F.xxhash64(folded).alias("a"), F.xxhash64(F.lit(1), folded).alias("b")))


def drop_shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Rewrites the column text of `docs` (with doc_id) without shared lines.

    Adds n_lines, the number of lines before, and n_dropped.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    # Rows with one id may hold different texts, so places belong to an id and a text.
    keyed = docs.where("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("own"), F.transform(lines, line_key).alias("keys"))
    keys = keyed.select("doc_id", "own", F.posexplode("keys").alias("place", "key"))
    placed = keys.where("key IS NOT NULL").select("doc_id", "own", "place", "key.a", "key.b").checkpoint()
    holders = placed.select("a", "b", "doc_id").distinct().groupBy("a", "b").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
    shared = holders.where(F.col("documents") >= min_documents).select("a", "b", "keeper").checkpoint()
    dropped = placed.join(shared, ["a", "b"]).where("doc_id != keeper").groupBy("doc_id", "own").agg(F.collect_set("place").alias("places"))
    place = F.coalesce("dropped.places", F.array().cast("array<int>"))
    # array_except looks places up by hash, so the work grows evenly with a text's lines; the outer transform splits the text once.
    remain = lambda own: F.array_except(F.sequence(F.lit(0), F.size(own) - 1), place)
    kept = F.transform(F.array(lines), lambda own: F.transform(remain(own), lambda i: F.get(own, i)))[0]
    same_row = (F.col("given.doc_id") == F.col("dropped.doc_id")) & (F.xxhash64("given.text") == F.col("dropped.own"))
    return docs.alias("given").join(dropped.alias("dropped"), same_row, "left").select(
        *(F.col(f"given.`{c}`") for c in docs.columns if c not in ("text", "n_lines", "n_dropped")),
        F.when(F.col("dropped.places").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size(lines).cast("long").alias("n_lines"), F.size(place).cast("long").alias("n_dropped"),
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its lines, how many were dropped as shared, and the digest of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
