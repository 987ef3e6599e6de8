"""Finds passages of benchmark items in documents by Wu-Manber search over words.

A benchmark item gives all its runs of RUN_WORDS words as search strings (an
item with fewer words gives one shorter string). The search looks at the
last two words of the place where a string could end: a shift table says how
many words can be skipped since no string has these two words nearer to its
end. Where nothing can be skipped, the strings with that ending are picked
from a bucket table and compared word by word.

Words are runs of a-z, 0-9 and non-ASCII characters after A-Z is lower-cased.
Empty cases: a null text has no words; an item without words or without an
id is left out; repeated items and rows stay as they are.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinstrain.llm.byte_text import find_words, is_separator, pieces, scramble
from pinstrain.sources.tables import read_table

RUN_WORDS = 13
#: All bytes but 0-9, a-z and those of non-ASCII characters.
NO_WORD = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: Characters of benchmark text searched for at once. Their tables take about 0.1 KB each on the driver, so a full block stays below 500 MB.
BLOCK_CHARS = 4_000_000
SHIFT_BITS = 20
STRETCH = 256
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Patterns(NamedTuple):
    """Search strings of equal length with their tables."""

    shift: np.ndarray  # words to skip, by the hash of the last words read
    bucket: np.ndarray  # sorted codes of each string's last and first words
    words: np.ndarray  # (strings, length) word codes in bucket order
    item_bounds: np.ndarray  # items of string i are items[item_bounds[i]:item_bounds[i + 1]]
    items: np.ndarray


def _ending(code: np.ndarray, end: np.ndarray, block: int) -> np.ndarray:
    """A code of the `block` words that end at each place."""
    return scramble(code[end] * _MIX + code[end - 1]) if block == 2 else scramble(code[end])


def build_patterns(items: list[tuple[str, np.ndarray]], run: int = RUN_WORDS) -> list[Patterns]:
    """Tables for every string length that the items (id, word codes) need."""
    by_length: dict[int, dict[bytes, set[str]]] = {}
    for item, code in items:
        length = min(run, len(code))
        for at in range(len(code) - length + 1 if length else 0):
            by_length.setdefault(length, {}).setdefault(code[at : at + length].tobytes(), set()).add(item)
    tables = []
    for length, strings in sorted(by_length.items()):
        words = np.frombuffer(b"".join(strings), np.uint64).reshape(-1, length)
        block = min(2, length)
        shift = np.full(1 << SHIFT_BITS, length - block + 1, dtype=np.uint8)
        for end in range(block - 1, length):
            slot = _ending(words.T, np.array([end]), block)[0] >> np.uint64(64 - SHIFT_BITS)
            shift[slot] = np.minimum(shift[slot], length - 1 - end)
        bucket = _bucket(words, block)
        order = np.argsort(bucket)
        owners = [sorted(o) for o in strings.values()]
        owners = [owners[i] for i in order]
        bounds = np.cumsum([0, *map(len, owners)])
        tables.append(Patterns(shift, bucket[order], words[order], bounds, np.array([i for o in owners for i in o], dtype=object)))
    return tables


def _bucket(words: np.ndarray, block: int) -> np.ndarray:
    return scramble(_ending(words.T, np.array([words.shape[1] - 1]), block)[0] + _ending(words.T, np.array([block - 1]), block)[0] * _MIX)


def search(table: Patterns, code: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All occurrences in documents bounds[i]:bounds[i + 1]: place of the last word, and string."""
    length = table.words.shape[1]
    block = min(2, length)
    room = np.maximum(np.diff(bounds) - length + 1, 0)
    stretches = -(-room // STRETCH)
    document = np.repeat(np.arange(len(room)), stretches)
    at = bounds[document] + length - 1 + STRETCH * (np.arange(len(document)) - np.repeat(np.cumsum(stretches) - stretches, stretches))
    stop = np.minimum(at + STRETCH, bounds[document + 1])
    possible = []
    while len(at):
        skip = table.shift[_ending(code, at, block) >> np.uint64(64 - SHIFT_BITS)]
        possible.append(at[skip == 0])
        at = at + np.maximum(skip, 1)
        at, stop = at[at < stop], stop[at < stop]
    end = np.concatenate(possible) if possible else np.empty(0, np.int64)
    if not len(end):
        return end, end
    here = code[end[:, None] + np.arange(1 - length, 1)]
    key = _bucket(here, block)
    string, last = np.searchsorted(table.bucket, key), np.searchsorted(table.bucket, key, side="right")
    ends, strings = [], []
    while len(end):
        end, string, last, here = (x[string < last] for x in (end, string, last, here))
        same = (table.words[string] == here).all(axis=1)
        ends.append(end[same])
        strings.append(string[same])
        string = string + 1
    return np.concatenate(ends), np.concatenate(strings)


def find_benchmark_overlap(docs: DataFrame, benchmark: DataFrame, run: int = RUN_WORDS) -> DataFrame:
    """Adds to every row of `docs` its word count, the places of hit words, and the items found.

    New columns: n_words, hit_words (array of word numbers inside an occurrence) and items (array of
    item ids as text). `benchmark` has item_id and text. A large benchmark is searched for in blocks of
    BLOCK_CHARS characters, one pass over the documents for each.
    """
    separator = is_separator(NO_WORD)
    usable = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string").alias("item_id"), "text")
    blocks = (usable.agg(F.sum(F.length("text")).alias("chars")).first().chars or 0) // BLOCK_CHARS + 1
    found = docs.drop("n_words", "hit_words", "items").select(
        "*", F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<string>").alias("items")
    )
    for block in range(blocks):
        part = usable.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        items = []
        for rows, data, offsets in pieces(part.to_batches()):
            words = find_words(data, offsets, separator)
            items += [(i, words.code[a:b]) for i, a, b in zip(rows.column("item_id").to_pylist(), words.bounds[:-1], words.bounds[1:], strict=True)]
        found = _search_block(found, build_patterns(items, run), separator)
        if block + 1 < blocks:
            found = found.checkpoint()
    return found


def _search_block(docs: DataFrame, tables: list[Patterns], separator: np.ndarray) -> DataFrame:
    """Adds what one block of search strings finds to the columns hit_words and items."""
    shared = docs.sparkSession.sparkContext.broadcast(tables)
    added = [F.col("n_words").alias("_n"), F.col("hit_words").alias("_hits"), F.col("items").alias("_items")]
    schema = docs.select("*", *added).schema

    def match(batches):
        for rows, data, offsets in pieces(batches):
            words = find_words(data, offsets, separator)
            edge = np.zeros(len(words.code) + 1, dtype=np.int64)
            named = set()
            for table in shared.value:
                end, string = search(table, words.code, words.bounds)
                np.add.at(edge, end - table.words.shape[1] + 1, 1)
                np.add.at(edge, end + 1, -1)
                document = np.searchsorted(words.bounds, end, side="right") - 1
                for d, s in {*zip(document.tolist(), string.tolist(), strict=True)}:
                    named.update((d, i) for i in table.items[table.item_bounds[s] : table.item_bounds[s + 1]])
            hit = np.flatnonzero(np.cumsum(edge[:-1]) > 0)
            place = hit - words.bounds[np.searchsorted(words.bounds, hit, side="right") - 1]
            hits = pa.ListArray.from_arrays(pa.array(np.searchsorted(hit, words.bounds).astype(np.int32)), pa.array(place.astype(np.int32)))
            items: list[list[str]] = [[] for _ in range(rows.num_rows)]
            for d, i in sorted(named):
                items[d].append(i)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(np.diff(words.bounds)), hits, pa.array(items, pa.list_(pa.string()))], names=schema.names
            )

    return docs.mapInArrow(match, schema).select(
        *(F.col(f"`{c}`") for c in docs.columns[:-3]), F.col("_n").alias("n_words"),
        F.array_union("hit_words", "_hits").alias("hit_words"), F.array_union("items", "_items").alias("items"),
    )


def is_contaminated() -> Column:
    """True when at least a twentieth of a document's words lie inside benchmark passages."""
    hits = F.size("hit_words")
    return (hits > 0) & (20 * hits >= F.col("n_words"))


def document_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how much of it repeats the benchmark, which items, and whether it is contaminated."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_overlap(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
    )
