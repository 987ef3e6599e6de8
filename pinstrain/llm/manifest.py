"""A manifest of a corpus: trees of digests that prove which documents it holds.

The documents of a source, in order of their ids, are the leaves of a tree.
Every three neighbouring nodes are hashed into the node above them, until one is
left, the source's root. The roots of all sources, in order of their names, form one
more tree, whose root stands for the corpus. A document is proven by the
siblings on its way up: hashed together, they must give the corpus root again.

Only every fourth level is stored. That is one node for 81 below it; the levels
between are computed again from the stored nodes when proofs are taken, a
subtree at a time, and not kept. Groups never exceed 81 nodes, whatever the
size of a source.

Empty cases: a null value has a digest of its own, unlike that of an empty
text; documents without a source form the first source. Rows that repeat an id are
separate leaves, in order of their digests. An empty table has no root and no
proofs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinstrain.operators.ranking import with_position
from pinstrain.session import output_path
from pinstrain.sources.tables import read_table

RUN = 3
#: Levels from one stored level to the next, and the nodes below one stored node.
RISE = 4
SPREAD = RUN**RISE
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of some values, each written as its length in bytes, a colon and itself, or as - if it is null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _above(nodes: Column) -> Column:
    """The level above some nodes: the digest of every run of three."""
    runs = F.sequence(F.lit(0), F.ceil(F.size(nodes) / RUN).cast("int") - 1)
    return F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(nodes, run * RUN + 1, F.lit(RUN)), ""), 256))


def _subtrees(level: DataFrame) -> DataFrame:
    """The nodes of a stored level (tree, place, nodes, digest and more) by the stored node above them.

    Returns tree, place of the node above, members (the nodes' rows in order) and levels: the members'
    digests, then each computed level up to the single node at the top.
    """
    row = F.struct("place", *(F.col(f"`{c}`") for c in level.columns if c not in ("tree", "place")))
    grouped = level.groupBy("tree", F.expr(f"place DIV {SPREAD}").alias("above")).agg(F.sort_array(F.collect_list(row)).alias("members"))
    unfinished = F.filter(F.array(*(F.lit(RUN**k) for k in range(RISE))), lambda width: F.col("members")[0]["nodes"] > width)
    levels = F.aggregate(unfinished, F.array("members.digest"), lambda done, _: F.concat(done, F.array(_above(F.element_at(done, -1)))))
    return grouped.select("tree", F.col("above").alias("place"), "members", levels.alias("levels"))


def grow_trees(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """Builds trees over `leaves` and stores every fourth level under `folder`, the last one with a single node for each tree.

    `leaves` has tree, place (from 0 within the tree), nodes (how many leaves the tree has), digest
    and any other columns, which stay with the leaves.
    """
    levels: list[DataFrame] = []
    level = leaves
    while True:
        path = f"{folder}/level_{RISE * len(levels)}"
        level.write.parquet(path)
        levels.append(leaves.sparkSession.read.parquet(path))
        if (levels[-1].agg(F.max("nodes")).first()[0] or 1) == 1:
            return levels
        above = F.ceil(F.col("members")[0]["nodes"] / SPREAD).cast("long")
        level = _subtrees(levels[-1]).select("tree", "place", above.alias("nodes"), F.element_at("levels", -1)[0].alias("digest"))


def _siblings(levels: Column, place: Column) -> Column:
    """For a member of a subtree, the siblings before and after it on every level below the top."""
    def step(nodes: Column, height: Column) -> Column:
        at = F.floor(place % SPREAD / F.pow(F.lit(RUN), height)).cast("int")
        before = at % RUN
        return F.struct(
            F.array_join(F.slice(nodes, at - before + 1, before), "").alias("before"),
            F.array_join(F.slice(nodes, at + 2, RUN - 1 - before), "").alias("after"),
        )

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), step)


def extract_proofs(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves of the trees in `levels`, each with its proof: siblings before and after it, from its own level up.

    `roots` has tree, proof (the steps above the tree's root) and other columns, which every leaf of the tree gets.
    """
    given = [F.col(f"above.`{c}`") for c in roots.columns if c not in ("tree", "proof")]
    proofs = roots.withColumn("place", F.lit(0).cast("long"))
    for level in reversed(levels[:-1]):
        own = F.transform("members", lambda m: F.struct(m.alias("member"), _siblings(F.col("levels"), m["place"]).alias("steps")))
        # Spark takes the proofs for far smaller than they are, so it must not choose a broadcast.
        joined = _subtrees(level).alias("below").join(proofs.alias("above").hint("merge"), ["tree", "place"])
        each = joined.select("tree", "proof", *given, F.explode(own).alias("own"))
        proofs = each.select("tree", "own.member.*", F.concat("own.steps", "proof").alias("proof"), *(F.col(f"`{c}`") for c in roots.columns if c not in ("tree", "proof")))
    if len(levels) == 1:
        proofs = levels[0].join(proofs.drop("place"), "tree")
    return proofs


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_text(proof: Column) -> Column:
    """All sibling digests of a proof in a row."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def prove_documents(docs: DataFrame, folder: str) -> DataFrame:
    """Builds the manifest of `docs` (source, doc_id, leaf and other columns) under `folder` and proves every row.

    Adds subroot, root and proof. `leaf` is the row's digest, see `row_digest`.
    """
    order = [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf").asc()]
    ranked = with_position(docs.select("source", "doc_id", "leaf", F.struct("*").alias("_row")), order, "_at")
    sources = ranked.groupBy("source").agg(F.min("_at").alias("tree"), F.count("*").alias("nodes"))
    leaves = ranked.alias("r").join(sources.alias("s"), F.expr("r.source <=> s.source")).select(
        "tree", (F.col("_at") - F.col("tree")).alias("place"), "nodes", F.col("leaf").alias("digest"), "_row"
    )
    levels = grow_trees(leaves, f"{folder}/sources")
    subroots = with_position(levels[-1].select(F.col("tree").alias("source_tree"), F.col("digest").alias("subroot")), [F.col("source_tree").asc()], "_at")
    corpus = subroots.select(
        F.lit(0).cast("long").alias("tree"), (F.col("_at") - 1).alias("place"), F.lit(subroots.count()).cast("long").alias("nodes"),
        F.col("subroot").alias("digest"), "source_tree",
    )
    top = grow_trees(corpus, f"{folder}/corpus")
    root = top[-1].select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("proof"))
    roots = extract_proofs(top, root).select(F.col("source_tree").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return extract_proofs(levels, roots).select("_row.*", "subroot", "root", "proof")


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its leaf, proof and roots, and whether a copy that may have lost its line breaks still passes.

    Half of the documents, chosen by a hash of their id, are checked without their line breaks.
    """
    docs = read_table(spark, tables_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    copies = docs.select("source", "doc_id", row_digest(*DOCUMENT_COLUMNS).alias("leaf"), row_digest("doc_id", "source", "lang", "n_chars", text).alias("copy"))
    proven = prove_documents(copies, output_path(spark, "manifests", uuid.uuid4().hex))
    folded = proven.withColumn("folded_root", fold_proof(F.col("copy"), F.col("proof")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof_text(F.col("proof")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
