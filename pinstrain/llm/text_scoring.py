"""Language-model scores of texts by prediction by partial matching (PPM).

The model is a trie of byte contexts: the counts of every byte after the five
bytes before it, after four, and so on down to the byte on its own. A byte's
probability comes from the longest known context; an escape, as likely as the
context has different followers, passes to the next shorter one, where the
bytes already ruled out are left out of the counts. A text's score is the
log10 probability of its bytes and its end.

The trie grows with the corpus, so it stays a distributed table of leaves (a
context and the byte after it). The probabilities of its most frequent leaves
are broadcast, at most HEAD_LEAVES of them. The other leaves that texts hold,
learnt or not, are worked out where the table lies and joined.

Beside it stands a word model with additive smoothing: the sum over the
words of a text and its end of log10((c + 0.1) / (N + 0.1 (V + 1))), with c the
word's count, N all counts and V the number of different words learnt. Words
that make up a fixed share of the corpus are broadcast (there are at most
HEAD_WORDS of them); all others are joined.

Empty cases: a null text counts as empty, which has only its end. Without a
text to learn from, words score 0 and every byte is equally likely. Repeated
rows get equal scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinstrain.llm.byte_text import WHITE_SPACE, find_words, is_separator, pieces
from pinstrain.sources.tables import read_table

HEAD_WORDS = 1 << 22
HEAD_LEAVES = 1 << 22
#: Bytes of the longest context.
DEPTH = 5
#: Leaves with contexts of so many bytes, at most 2^24, are known to every task; longer ones lie with their last three bytes.
SHORT = 2
#: Stands before and after a text; no byte of UTF-8 has this value.
EDGE = 0xFF
END_WORD = 0
#: Different codes that a task holds before it passes its counts on.
HELD_CODES = 4_000_000
#: Leaves that a task rates at once, and more only where they share the end of their context.
BLOCK_LEAVES = 1_000_000
SMOOTHING = 0.1


def leaf_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte and text end with the DEPTH bytes before it, as one number; and where each text's codes begin."""
    at = np.arange(len(offsets) - 1)
    starts = offsets[:-1] + (DEPTH + 1) * at
    framed = np.full(len(data) + (DEPTH + 1) * len(at), EDGE, dtype=np.uint64)
    body = np.ones(len(framed), dtype=bool)
    for k in range(DEPTH):
        body[starts + k] = False
    inner = body.copy()
    inner[offsets[1:] + (DEPTH + 1) * at + DEPTH] = False
    framed[inner] = data
    codes = framed.copy()
    for k in range(1, DEPTH + 1):
        codes[k:] |= framed[:-k] << np.uint64(8 * k)
    return codes[body], starts - DEPTH * at


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return codes, np.bincount(place, weights=np.concatenate([p[1] for p in parts])).astype(np.int64)


def count_codes(texts: DataFrame) -> DataFrame:
    """Counts of all words (kind 0) and trie leaves (kind 1) in the column text: kind, code, count."""
    separator = is_separator(WHITE_SPACE)

    def count(batches):
        held: list[list] = [[], []]

        def flush():
            for kind in (0, 1):
                if held[kind]:
                    codes, counts = _merge(held[kind])
                    for at in range(0, len(codes), 1 << 17):
                        part = slice(at, at + (1 << 17))
                        code = pa.array(codes[part].astype(np.uint64).view(np.int64))
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(code), kind, np.int32)), code, pa.array(counts[part])], names=["kind", "code", "count"])
                held[kind] = []

        for _, data, offsets in pieces(batches):
            words = np.unique(find_words(data, offsets, separator).code, return_counts=True)
            held[0] += [words, (np.array([END_WORD], np.uint64), np.array([len(offsets) - 1]))]
            held[1].append(np.unique(leaf_codes(data, offsets)[0], return_counts=True))
            if sum(len(codes) for part in held for codes, _ in part) > HELD_CODES:
                held = [[_merge(part)] for part in held]
                if sum(len(part[0][0]) for part in held) > HELD_CODES // 2:
                    yield from flush()
        yield from flush()

    counts = texts.select("text").mapInArrow(count, "kind int, code long, count long")
    return counts.groupBy("kind", "code").agg(F.sum("count").alias("count"))


def leaf_chances(codes: np.ndarray, counts: np.ndarray, short_codes: np.ndarray, short_counts: np.ndarray) -> np.ndarray:
    """The probability of every leaf in `codes`; leaves that were not learnt have a count of 0.

    `codes` holds all learnt leaves whose contexts share their last SHORT + 1 bytes with one in it. The
    short leaves are those of the whole corpus, cut to contexts of SHORT bytes.
    """
    levels, part, weights = [], codes, counts
    for k in range(DEPTH, -1, -1):
        part = part & np.int64((1 << 8 * (k + 1)) - 1)
        if k == SHORT:
            part, weights = np.concatenate([part, short_codes]), np.concatenate([np.zeros(len(part)), short_counts])
        part, place = np.unique(part, return_inverse=True)
        weights = np.bincount(place, weights, len(part))
        context = np.unique(part >> 8, return_inverse=True)[1]
        levels.append((place, weights, context, np.bincount(context, weights), np.bincount(context, weights > 0)))
    place, count, context, total, kinds = levels.pop()
    chance = np.full(len(count), 1 / max(256 - kinds.sum(), 1))  # of bytes that the corpus lacks
    while levels:
        shorter = place, count, total[context], kinds[context]
        place, count, context, total, kinds = levels.pop()
        parent = shorter[0][: len(count)]
        seen, seen_total, seen_kinds = (column[parent] for column in shorter[1:])
        # Followers of the longer context are ruled out in the shorter one.
        left = seen_total - np.bincount(context, seen * (count > 0))[context]
        kinds_left = seen_kinds - kinds[context]
        whole = np.maximum(left + kinds_left, 1)
        chance = np.where(seen > 0, seen / whole, np.where(left > 0, kinds_left / whole, 1) * chance[parent])
    total, kinds = total[context], kinds[context]
    whole = np.maximum(total + kinds, 1)
    return np.where(count > 0, count / whole, np.where(total > 0, kinds / whole, 1) * chance)[place]


def leaf_logs(leaves: DataFrame, wanted: DataFrame) -> DataFrame:
    """The log10 probabilities of the different leaves `wanted` (code) under the trie `leaves` (code, count)."""
    short = leaves.groupBy(F.col("code").bitwiseAND((1 << 8 * (SHORT + 1)) - 1).alias("code")).agg(F.sum("count").alias("count")).toArrow()
    shared = leaves.sparkSession.sparkContext.broadcast((short["code"].to_numpy(), short["count"].to_numpy()))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def rated(_, codes, counts):
            asked = counts == 0
            chance = leaf_chances(codes, counts, *shared.value)[asked]
            return pa.RecordBatch.from_arrays([pa.array(codes[asked]), pa.array(np.log10(chance))], names=["code", "log"])

        for batch in batches:
            held.append(tuple(batch.column(name).to_numpy() for name in ("near", "code", "count")))
            if sum(len(part[0]) for part in held) >= BLOCK_LEAVES and held[0][0][0] != held[-1][0][-1]:
                rows = [np.concatenate(column) for column in zip(*held)]
                last = np.searchsorted(rows[0], rows[0][-1])  # the last context may go on in the next batch
                yield rated(*(column[:last] for column in rows))
                held = [tuple(column[last:] for column in rows)]
        if held:
            yield rated(*(np.concatenate(column) for column in zip(*held)))

    near = F.shiftright("code", 8).bitwiseAND((1 << 8 * (SHORT + 1)) - 1)
    rows = leaves.select("code", "count").unionByName(wanted.select("code", F.lit(0).cast("long").alias("count"))).withColumn("near", near)
    return rows.repartition("near").sortWithinPartitions("near").mapInArrow(rate, "code long, log double")


def frequent_leaves(leaves: DataFrame) -> DataFrame:
    """The most frequent leaves down to a power of two, at most HEAD_LEAVES of them."""
    sizes = leaves.groupBy(F.floor(F.log2("count")).alias("power")).agg(F.count("*").alias("n")).collect()  # at most 63 rows
    held, least = 0, 63
    for power, n in sorted(sizes, reverse=True):
        held += n
        if held > HEAD_LEAVES:
            break
        least = power
    return leaves.where(F.floor(F.log2("count")) >= least)


def _lookup(table: pa.Table, value: str) -> tuple[np.ndarray, np.ndarray]:
    """The codes of a table in order, and their values."""
    codes = table["code"].to_numpy().view(np.uint64)
    order = np.argsort(codes)
    return codes[order], table[value].to_numpy()[order]


def _look_up(wanted: np.ndarray, codes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted codes are known, and their values; 0 for the others."""
    if not len(codes):
        return np.zeros(len(wanted), dtype=bool), np.zeros(len(wanted))
    place = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
    known = codes[place] == wanted
    return known, np.where(known, values[place], 0)


def _lists(code: np.ndarray, chosen: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """The chosen codes of every text as a list."""
    ends = np.concatenate(([0], np.cumsum(chosen)))[bounds].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(code[chosen].view(np.int64)))


def _rare(scored: DataFrame, column: str) -> DataFrame:
    """How often every row holds each of the codes in an array column."""
    return scored.select("_row", F.explode(column).alias("code")).groupBy("_row", "code").agg(F.count("*").alias("n"))


def score_texts(docs: DataFrame, learn_from: DataFrame) -> DataFrame:
    """Adds word counts and scores to every row of `docs`, learning from the texts of `learn_from`.

    New columns: n_tokens (words and the end), n_known (of those, the learnt ones), train_tokens,
    base_score (word model) and score (PPM).
    """
    counts = count_codes(learn_from).checkpoint()
    words = counts.where("kind = 0").select("code", "count")
    size = words.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("total"), F.count("*").alias("kinds")).first()
    least = max(1, -(-size.total // HEAD_WORDS))
    head = words.where(F.col("count") >= least).toArrow()
    leaves = counts.where("kind = 1").select("code", "count")
    known_leaves = leaf_logs(leaves, frequent_leaves(leaves)).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast((_lookup(head, "count"), _lookup(known_leaves, "log")))
    whole = size.total + SMOOTHING * (size.kinds + 1)
    separator = is_separator(WHITE_SPACE)
    new = "n_tokens long, n_head long, head_score double, score double, rare array<long>, rare_leaves array<long>"
    kept = docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    rows = kept.select(F.monotonically_increasing_id().alias("_row"), F.struct("*").alias("_given"), "text")
    schema = f"_row long, _given {kept.select(F.struct('*').alias('g')).schema['g'].dataType.simpleString()}, {new}"

    def score(batches):
        (codes, seen), (leaf, leaf_log) = shared.value
        for given, data, offsets in pieces(batches):
            found = find_words(data, offsets, separator)
            code = np.insert(found.code, found.bounds[1:], np.uint64(END_WORD))
            bounds = found.bounds + np.arange(len(offsets))
            known, count = _look_up(code, codes, seen)
            logs = np.where(known, np.log10((count + SMOOTHING) / whole), 0)
            rare = _lists(code, ~known, bounds)
            sizes = np.diff(bounds)
            code, starts = leaf_codes(data, offsets)
            different, place = np.unique(code, return_inverse=True)
            known_leaf, bits = (column[place] for column in _look_up(different, leaf, leaf_log))
            yield pa.RecordBatch.from_arrays(
                [
                    given.column("_row"), given.column("_given"), pa.array(sizes), pa.array(sizes - rare.value_lengths().to_numpy()),
                    pa.array(np.add.reduceat(logs, bounds[:-1])), pa.array(np.add.reduceat(bits, starts)),
                    rare, _lists(code, ~known_leaf, np.append(starts, len(code))),
                ],
                names=["_row", "_given", "n_tokens", "n_head", "head_score", "score", "rare", "rare_leaves"],
            )

    scored = rows.mapInArrow(score, schema).checkpoint()
    words = words.where(F.col("count") < least).select("code", "count", F.log10((F.col("count") + SMOOTHING) / whole).alias("log"))
    tail = _rare(scored, "rare").join(words, "code", "left").groupBy("_row").agg(
        F.sum(F.when(F.col("count").isNotNull(), F.col("n")).otherwise(0)).alias("n_tail"),
        F.sum(F.col("n") * F.coalesce("log", F.lit(math.log10(SMOOTHING / whole)))).alias("tail_score"),
    )
    rare_leaves = _rare(scored, "rare_leaves")
    logs = leaf_logs(leaves, rare_leaves.select("code").distinct())
    leaf_tail = rare_leaves.join(logs, "code").groupBy("_row").agg(F.sum(F.col("n") * F.col("log")).alias("leaf_score"))
    return scored.drop("rare", "rare_leaves").join(tail, "_row", "left").join(leaf_tail, "_row", "left").select(
        "_given.*", "n_tokens", (F.col("n_head") + F.coalesce("n_tail", F.lit(0))).alias("n_known"),
        F.lit(size.total).cast("long").alias("train_tokens"),
        (F.col("head_score") + F.coalesce("tail_score", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("leaf_score", F.lit(0.0))).alias("score"),
    )


def held_out_tenth(doc_id: Column | str) -> Column:
    """True for the tenth of documents that the models never learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 10 == 0


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document under models learnt from all documents outside the held-out tenth."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", held_out_tenth("doc_id").alias("held_out"), "text")
    return score_texts(docs, docs.where("NOT held_out")).drop("text")
