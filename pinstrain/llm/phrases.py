"""Phrases of words that go together, by language.

Phrases are counted a length at a time, since one that is frequent has only
frequent phrases inside. A task counts in a trie over the digits of the first
word's number, whose leaves are containers of phrases; a container that grows too
large bursts into one for each next digit. When the trie fills the memory,
its largest subtrees are handed over as sorted runs. Spark merges the runs by
their first two words.

A phrase is rated by how often it occurs against its two parts: a * a / (l * r),
with the cut that rates it lowest. Phrases that mostly occur within one longer phrase are dropped.

Texts are lower-cased (A-Z), and no phrase reaches over a punctuation mark or
line break. Documents without a language form the language `und`. A null text is
empty; repeated rows count as often as they stand there. An empty table gives no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinstrain.llm.byte_text import FOLD, find_words, is_separator, pieces, run_codes, scramble
from pinstrain.llm.tally import HELD_BYTES, Tally
from pinstrain.sources.tables import read_table

LONGEST = 3
LEAST_COUNT = 10
#: A phrase is dropped if a longer one makes up this part of its occurrences, in percent.
WITHIN_PERCENT = 50
TOP = 2000
UNKNOWN = "und"
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Phrases that a task holds, and those that a container holds before it bursts.
HELD_PHRASES = 2_000_000
CONTAINER_PHRASES = 100_000
#: Bits of the table that tells which phrases are frequent. Phrases may share a bit, which only costs work.
FILTER_BITS = 1 << 27
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SALTS = 64
#: Digits of 8 bits in a word's number.
_DIGITS = 8
_BREAK = is_separator(BREAKS)


def phrase_codes(words: list[np.ndarray]) -> np.ndarray:
    """A 64-bit code for each phrase; `words` holds the numbers of all first words, then of all second ones and so on."""
    code = words[0]
    for word in words[1:]:
        code = scramble(code * _FACTOR + word)
    return code


class PhraseTrie:
    """Counts phrases in rows of code, count and word numbers. A node is a container or has a child for each digit."""

    def __init__(self, depth: int = 0):
        self.depth, self.size = depth, 0
        self.held: list[np.ndarray] = []
        self.children: dict[int, PhraseTrie] | None = None

    def add(self, rows: np.ndarray) -> None:
        """Adds phrases to the containers that they belong to."""
        if self.children is None:
            self.held.append(rows)
            self.size += rows.shape[1]
            if self.size > 2 * CONTAINER_PHRASES:
                merged = self._take()
                if merged.shape[1] > CONTAINER_PHRASES and self.depth < _DIGITS * (len(rows) - 2):
                    self.children = {}
                    self.add(merged)
                else:
                    self.held, self.size = [merged], merged.shape[1]
            return
        word, place = divmod(self.depth, _DIGITS)
        digit = (rows[2 + word] >> np.uint64(56 - 8 * place)) & np.uint64(255)
        order = np.argsort(digit, kind="stable")
        kinds, first = np.unique(digit[order], return_index=True)
        for kind, part in zip(kinds.tolist(), np.split(order, first[1:]), strict=True):
            self.children.setdefault(kind, PhraseTrie(self.depth + 1)).add(rows[:, part])
        self.size = sum(child.size for child in self.children.values())

    def _take(self) -> np.ndarray:
        """Empties a container; returns its phrases, each once."""
        rows = np.concatenate(self.held, axis=1)
        self.held, self.size = [], 0
        _, first, place = np.unique(rows[0], return_index=True, return_inverse=True)
        merged = rows[:, first]
        merged[1] = np.bincount(place, weights=rows[1]).astype(np.uint64)
        return merged

    def spill(self, keep: int = 0) -> Iterator[np.ndarray]:
        """Takes out the largest subtrees, as runs sorted by word numbers, until at most `keep` phrases are left."""
        if self.children is None:
            if self.size > keep:
                rows = self._take()
                yield rows[:, np.lexsort(rows[:1:-1])]
            return
        for child in sorted(self.children.values(), key=lambda c: -c.size):
            if self.size > keep:
                self.size -= child.size
                yield from child.spill()


def language_codes(lang: pa.Array) -> np.ndarray:
    """A 64-bit code of each row's language."""
    kinds = lang.dictionary_encode()
    names = [f"{name}\n".encode() for name in kinds.dictionary.to_pylist()]
    codes = run_codes(np.frombuffer(b"".join(names), np.uint8), np.array([len(n) for n in names], np.int64))
    return codes[kinds.indices.to_numpy()]


def _read_words(batches: Iterator[pa.RecordBatch]):
    """For every piece of the texts: its rows, bytes, words, the words' numbers and whether each word ends a run without breaks."""
    separator = is_separator(b" \t" + BREAKS)
    for rows, data, offsets in pieces(batches):
        words = find_words(data, offsets, separator)
        number = scramble(words.code + language_codes(rows.column("lang"))[words.document])
        breaks = np.concatenate(([0], np.cumsum(_BREAK[data], dtype=np.int64)))
        last = np.ones(len(number), dtype=bool)
        last[:-1] = (breaks[words.end[:-1]] != breaks[words.start[1:]]) | (words.document[1:] != words.document[:-1])
        yield rows, data, words, number, last


def count_words(texts: DataFrame) -> DataFrame:
    """All words of `texts` (lang, text): lang, word, w1 (the word's number within its language) and count."""

    def count(batches):
        tallies: dict[str, Tally] = {}

        def drain():
            for lang, tally in tallies.items():
                for batch in tally.drain("word"):
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * batch.num_rows, pa.string()), *batch.columns], names=["lang", "w1", "count", "word"])

        for rows, data, words, number, _ in _read_words(batches):
            langs = rows.column("lang").dictionary_encode()
            spoken = langs.indices.to_numpy()[words.document]
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                mine = np.flatnonzero(spoken == i)
                if len(mine):
                    length = (words.end - words.start)[mine]
                    at = np.repeat(words.start[mine] - np.cumsum(length) + length, length) + np.arange(int(length.sum()))
                    tallies.setdefault(lang, Tally()).add(FOLD[data[at]], length, number[mine])
            if sum(tally.held for tally in tallies.values()) > 2 * HELD_BYTES:
                yield from drain()
                tallies.clear()
        yield from drain()

    found = texts.select("lang", "text").mapInArrow(count, "lang string, w1 long, count long, word binary")
    return found.groupBy("lang", "w1", "word").agg(F.sum("count").alias("count")).withColumn("word", F.col("word").cast("string"))


def frequent_filter(phrases: DataFrame, length: int) -> np.ndarray:
    """A table of bits that is set for the codes of all `phrases` (w1, w2 and so on); its size is fixed."""
    words = [f"w{i + 1}" for i in range(length)]

    def places(batches):
        for batch in batches:
            code = phrase_codes([batch.column(w).to_numpy().view(np.uint64) for w in words])
            yield pa.RecordBatch.from_arrays([pa.array((code % np.uint64(FILTER_BITS)).astype(np.int64) + 1)], names=["place"])

    bits = phrases.select(*words).mapInArrow(places, "place long").groupBy(F.bitmap_bucket_number("place").alias("bucket"))
    found = bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).toArrow()
    table = np.zeros((FILTER_BITS // 32768, 4096), dtype=np.uint8)
    for bucket, own in zip(found["bucket"].to_pylist(), found["bits"].to_pylist(), strict=True):
        table[bucket - 1] = np.frombuffer(own, np.uint8)
    return table.reshape(-1)


def count_phrases(texts: DataFrame, length: int, frequent: np.ndarray) -> DataFrame:
    """Phrases of `length` words in `texts` whose parts, one word shorter, are set in `frequent`: w1, w2 and so on, and count."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)
    names = [*(f"w{i + 1}" for i in range(length)), "count"]

    def batches_of(runs):
        for run in runs:
            for at in range(0, run.shape[1], 1 << 17):
                part = run[:, at : at + (1 << 17)].view(np.int64)
                yield pa.RecordBatch.from_arrays([*(pa.array(w) for w in part[2:]), pa.array(part[1])], names=names)

    def count(batches):
        bits, trie = shared.value, PhraseTrie()
        for _, _, _, number, last in _read_words(batches):
            known = np.zeros(len(number) + 1, dtype=bool)
            part = phrase_codes([number[i : len(number) - length + 2 + i] for i in range(length - 1)]) % np.uint64(FILTER_BITS)
            known[: len(part)] = (bits[part >> np.uint64(3)] >> (part & np.uint64(7)).astype(np.uint8)) & 1
            whole = known[:-1] & known[1:]
            for i in range(length - 1):
                whole[: len(last) - i] &= ~last[i:]
            first = np.flatnonzero(whole[: max(len(number) - length + 1, 0)])
            if len(first):
                words = [number[first + i] for i in range(length)]
                code, at, times = np.unique(phrase_codes(words), return_index=True, return_counts=True)
                trie.add(np.stack([code, times.astype(np.uint64), *(w[at] for w in words)]))
                if trie.size > HELD_PHRASES:
                    yield from batches_of(trie.spill(HELD_PHRASES // 2))
        yield from batches_of(trie.spill())

    runs = texts.select("lang", "text").mapInArrow(count, ", ".join(f"{n} long" for n in names))
    return runs.repartition("w1", "w2").groupBy(*names[:-1]).agg(F.sum("count").alias("count"))


def frequent_phrases(texts: DataFrame, words: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """Phrases of up to `longest` words that occur at least `least` times: words, an array of their numbers, and count."""
    level, found = words.where(F.col("count") >= least).select("w1", "count"), None
    for length in range(1, longest + 1):
        if length > 1:
            level = count_phrases(texts, length, frequent_filter(level, length - 1)).where(F.col("count") >= least).checkpoint()
        own = level.select(F.array(*(f"w{i + 1}" for i in range(length))).alias("words"), "count")
        found = own if found is None else found.union(own)
    return found


def rate_phrases(frequent: DataFrame) -> DataFrame:
    """Rates the phrases of at least two words among `frequent` and drops those that mostly occur within longer ones.

    Returns words, a, l, r and score, a * a / (l * r) in millionths. The product may pass 64 bits, so it is a decimal.
    """
    phrases = frequent.where(F.size("words") > 1)
    cut = phrases.select("words", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cut = cut.select("*", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, F.size("words")).alias("right"))
    parts = cut.join(frequent.select(F.col("words").alias("left"), F.col("count").alias("l")), "left").join(
        frequent.select(F.col("words").alias("right"), F.col("count").alias("r")), "right"
    )
    score = F.expr("(cast(1000000 as decimal(7,0)) * (cast(a as decimal(15,0)) * cast(a as decimal(15,0)))) div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")
    rated = parts.withColumn("score", score).groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)
    longer = phrases.where(F.size("words") > 2).select("words", "count", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size"))
    inner = longer.select("count", F.explode(F.transform(starts, lambda at: F.slice("words", at, F.col("size")))).alias("words"))
    inner = inner.groupBy("words").agg(F.max("count").alias("longer"))
    free = rated.join(inner, "words", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < WITHIN_PERCENT * F.col("a")))
    return free.select("words", "a", "cut.l", "cut.r", "cut.score")


def spell_phrases(rated: DataFrame, words: DataFrame) -> DataFrame:
    """Adds lang and phrase, the words joined by spaces, to `rated`."""
    placed = rated.select("*", F.posexplode("words").alias("place", "w1"))
    spelt = placed.join(words.select("w1", "lang", "word"), "w1").groupBy(*rated.columns).agg(
        F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("spelt")
    )
    return spelt.select("*", F.array_join("spelt.word", " ").alias("phrase")).drop("spelt")


def find_phrases(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The best phrases of every language in `docs` (lang, text): lang, rank, phrase, a, l, r, n and score.

    a, l and r count the phrase and its two parts, n all words of the language.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    words = count_words(texts).checkpoint()
    rated = spell_phrases(rate_phrases(frequent_phrases(texts, words)), words.where(F.col("count") >= LEAST_COUNT))
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    # A first round over parts of each language leaves few rows for the last one.
    salted = rated.withColumn("_salt", F.pmod(F.xxhash64("words"), F.lit(_SALTS)))
    ahead = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_salt").orderBy(*best))).where(F.col("rank") <= top)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of every language in the documents table."""
    return find_phrases(read_table(spark, tables_dir, "documents"))
