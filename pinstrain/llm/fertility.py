"""Quality rules from tokeniser fertility: how a public vocabulary takes a text.

Texts of a language that a vocabulary knows need few tokens. Broken
encodings, keys and noise need many, fall back to single bytes, or repeat few
tokens. Each text is measured by its characters per token, the share of
tokens that are no whole characters, and the entropy of its tokens; bands for
each script say which values are accepted. How many characters a token should
have follows from all documents in the script, since vocabularies know some
scripts far better than others. Every word is tokenised as it stands after a space.

Simple counts come along: words, characters, symbols, repeated lines and words
in repeated runs. Empty cases: a null text has no words and fails the base
rule; measures of a text without tokens are null. Repeated rows get equal
answers.
"""

from __future__ import annotations

import base64
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinstrain.llm.byte_text import WHITE_SPACE, find_words, is_separator, per_document, pieces, scramble, window_codes
from pinstrain.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5
#: Different words whose tokens a task remembers.
KNOWN_WORDS = 1_000_000


class Band(NamedTuple):
    """Accepted measures for texts mostly in one script."""

    least_chars: float  # characters per token
    most_chars: float
    most_fallback: float  # share of tokens that are no whole characters
    least_evenness: float  # token entropy over that of equally many different tokens


#: Numbers of scripts. Those from INDIC on are blocks of 128 characters from U+0000 on: Devanagari, Bengali, Thai and others.
LATIN, GREEK, CYRILLIC, ARMENIAN, HEBREW, ARABIC, EAST_ASIAN, HANGUL, REST, INDIC = *range(1, 10), 32
#: Latin text has one byte for most characters; other scripts need more tokens for each. Random letters
#: have about 1.45 characters per token in Latin and 1.15 in Cyrillic script.
BANDS = {LATIN: Band(1.5, 9.0, 0.25, 0.6), CYRILLIC: Band(1.3, 9.0, 0.9, 0.5)}
OTHER_BAND = Band(0.3, 9.0, 0.9, 0.5)
#: Least characters per token, as a part of the median over all documents in the script.
LEAST_OF_MEDIAN = 0.7
#: The script that the first byte of a character tells; 0 for bytes that begin no letter.
_SCRIPTS = np.zeros(256, dtype=np.uint8)
for _first, _last, _script in (
    (0x41, 0x5A, LATIN), (0x61, 0x7A, LATIN), (0xC3, 0xC9, LATIN), (0xCE, 0xCF, GREEK), (0xD0, 0xD3, CYRILLIC), (0xD4, 0xD6, ARMENIAN),
    (0xD7, 0xD7, HEBREW), (0xD8, 0xDB, ARABIC), (0xE0, 0xE0, INDIC), (0xE1, 0xE1, REST), (0xE3, 0xE9, EAST_ASIAN), (0xEA, 0xED, HANGUL), (0xF0, 0xF0, REST),
):
    _SCRIPTS[_first : _last + 1] = _script


class _Tokens:
    """Tokens of words, remembered by the word's code."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.broken = np.zeros(max(ranks.values()) + 1, dtype=bool)
        for token, rank in ranks.items():
            try:
                token.decode()
            except UnicodeDecodeError:
                self.broken[rank] = True
        self.forget()

    def forget(self) -> None:
        self.places: dict[int, int] = {}
        self.lists: list[np.ndarray] = []

    def of(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of the words in a row, and how many each word has."""
        if len(self.places) > KNOWN_WORDS:
            self.forget()
        kinds, first, place = np.unique(code, return_index=True, return_inverse=True)
        for k, i in zip(kinds.tolist(), first.tolist(), strict=True):
            if k not in self.places:
                self.places[k] = len(self.lists)
                word = data[start[i] : end[i]].tobytes().decode("utf-8", "replace")
                self.lists.append(np.array(self.encoding.encode_ordinary(" " + word), dtype=np.int32))
        own = [self.lists[self.places[k]] for k in kinds.tolist()]
        sizes = np.array([len(x) for x in own], dtype=np.int64)
        begins, flat = np.cumsum(sizes) - sizes, np.concatenate(own) if own else np.empty(0, np.int32)
        count = sizes[place]
        at = np.repeat(begins[place] - np.cumsum(count) + count, count) + np.arange(int(count.sum()))
        return flat[at], count


def token_entropy(token: np.ndarray, document: np.ndarray, documents: int) -> np.ndarray:
    """Entropy in bits of the tokens of every document."""
    pair, count = np.unique(document.astype(np.int64) << 32 | token, return_counts=True)
    owner = pair >> 32
    total = np.maximum(np.bincount(document, minlength=documents), 1)
    return np.log2(total) - np.bincount(owner, weights=count * np.log2(count), minlength=documents) / total


def repeated_words(code: np.ndarray, bounds: np.ndarray, run: int = REPEAT_WORDS) -> np.ndarray:
    """For each word, whether it lies in a run of `run` words that its document holds more than once."""
    document = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    first = np.flatnonzero(document[: max(len(code) - run + 1, 0)] == document[run - 1 :])
    key = scramble(window_codes(code, run)[first] + scramble(document[first] + 1))
    _, place, count = np.unique(key, return_inverse=True, return_counts=True)
    again = first[count[place] > 1]
    edge = np.zeros(len(code) + 1, dtype=np.int64)
    edge[again] += 1
    np.add.at(edge, again + run, -1)
    return np.cumsum(edge[:-1]) > 0


def repeated_lines(data: np.ndarray, offsets: np.ndarray, word_start: np.ndarray) -> np.ndarray:
    """How many lines with a word equal an earlier line, by document."""
    lines = find_words(data, offsets, is_separator(b"\n"), fold=False)
    full = np.searchsorted(word_start, lines.end) > np.searchsorted(word_start, lines.start)
    document = lines.document[full]
    key = scramble(lines.code[full] + scramble(document + 1))
    first = np.unique(key, return_index=True)[1]
    return np.bincount(document, minlength=len(offsets) - 1) - np.bincount(document[first], minlength=len(offsets) - 1)


def main_scripts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The script of most letters of each document; LATIN if it has none."""
    script = _SCRIPTS[data]
    at = np.flatnonzero(script > LATIN)
    kind = script[at].astype(np.int64)
    block = kind == INDIC
    kind[block] += (data[at[block] + 1] & 0x3F) >> 1
    owner = np.searchsorted(offsets, at, side="right") - 1
    count = np.bincount(owner * 64 + kind, minlength=64 * (len(offsets) - 1)).reshape(-1, 64)
    count[:, LATIN] = per_document(script == LATIN, offsets)
    return count[:, LATIN:].argmax(axis=1) + LATIN


def measure_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Adds counts and token measures to every row of `docs`.

    `vocabulary` is a file of token ranks on the machine that runs the driver; by default VOCABULARY in
    the folder named by TOKENIZER_DIR. New columns: n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_tokens, script, chars_per_token, fallback_share and token_entropy.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens", "script"]
    shares = ["chars_per_token", "fallback_share", "token_entropy"]
    kept = docs.drop(*counts, *shares)
    schema = kept.select("*", *(F.lit(0).cast("long").alias(c) for c in counts), *(F.lit(None).cast("double").alias(c) for c in shares)).schema
    separator, symbol = is_separator(WHITE_SPACE), is_separator(SYMBOLS)

    def measure(batches):
        tokens = _Tokens(shared.value)
        for rows, data, offsets in pieces(batches):
            words = find_words(data, offsets, separator, fold=False)
            documents = rows.num_rows
            chars = per_document(~separator[data] & ((data & 0xC0) != 0x80), offsets)
            token, count = tokens.of(data, words.start, words.end, words.code)
            owner = np.repeat(words.document, count)
            total = np.bincount(owner, minlength=documents)
            none = total == 0
            some = np.maximum(total, 1)
            numbers = [
                np.diff(words.bounds), chars, per_document(symbol[data], offsets), repeated_lines(data, offsets, words.start),
                per_document(repeated_words(words.code, words.bounds), words.bounds), total, main_scripts(data, offsets),
            ]
            measures = [chars / some, np.bincount(owner, weights=tokens.broken[token], minlength=documents) / some, token_entropy(token, owner, documents)]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, *(pa.array(n.astype(np.int64)) for n in numbers), *(pa.array(m, pa.float64(), mask=none) for m in measures)],
                names=schema.names,
            )

    return kept.mapInArrow(measure, schema)


def fails_base_rule() -> Column:
    """True for texts of fewer than ten words or with more than a fifth of their words in repeated runs."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def judge_texts(measured: DataFrame) -> DataFrame:
    """Adds `base_failed` and `kept` to the rows of `measure_texts`.

    A text is kept if it passes the base rule and its measures lie inside the band of its script.
    """
    measured = measured.withColumn("base_failed", fails_base_rule())
    medians = measured.where("NOT base_failed").groupBy("script").agg(F.percentile_approx("chars_per_token", 0.5).alias("median")).collect()
    evenness = F.col("token_entropy") / F.greatest(F.log2(F.least("n_tokens", F.lit(1000))), F.lit(1.0))
    inside = F.lit(False)
    for script, median in medians:
        b = BANDS.get(script, OTHER_BAND)
        least = max(b.least_chars, LEAST_OF_MEDIAN * (median or 0))
        accepted = F.col("chars_per_token").between(least, b.most_chars) & (F.col("fallback_share") <= b.most_fallback) & (evenness >= b.least_evenness)
        inside = F.when(F.col("script") == script, accepted).otherwise(inside)
    return measured.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, token measures and the verdict of the quality rules for every document."""
    measured = measure_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    return judge_texts(measured.checkpoint()).drop("script")
