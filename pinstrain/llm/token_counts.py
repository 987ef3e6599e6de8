"""Counts of tokens under a byte-level vocabulary, without tokenising documents.

No token reaches from a word into the white space or the punctuation behind it. So a
text falls into chunks that can be tokenised on their own, mostly a word with the white
space before it, and most chunks recur all over a corpus. Each different chunk is
tokenised once; a document's tokens are the sum over its chunks.

Chunks that make up a fixed share of the corpus are broadcast with their
number of tokens; there are at most HEAD_CHUNKS of them. All others are joined to
the documents that hold them.

Strings that stand for special tokens count as the tokeniser takes them by
default, as one token. Empty cases: a null or empty text has no tokens; repeated
rows get equal counts.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pinstrain.llm.byte_text import WHITE_SPACE, is_separator, pieces, run_codes
from pinstrain.llm.tally import Tally
from pinstrain.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
HEAD_CHUNKS = 1 << 22
TOKEN_LIMIT = 512
_SPACE = is_separator(WHITE_SPACE)
_LETTER = is_separator(bytes([*range(0x41, 0x5B), *range(0x61, 0x7B)]))
#: What ends a word of letters. The bar also stands inside special tokens, which must stay whole.
_MARK = is_separator(bytes(b for b in range(0x21, 0x7F) if not _LETTER[b] and b != ord("|")))
#: First bytes of the characters beyond ASCII among which there is white space.
_MAYBE_SPACE_2, _MAYBE_SPACE_3 = is_separator(b"\xc2"), is_separator(b"\xe1\xe2\xe3")


def chunk_lengths(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of each chunk in a row, and how many chunks each text has.

    A chunk begins with white space that follows another character, or with a mark that follows a letter.
    Behind a character that may itself be white space beyond ASCII, none begins.
    """
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[1:-1] = _SPACE[data[1:]] & ~_SPACE[data[:-1]]
    begins[2:-1] &= ~_MAYBE_SPACE_2[data[:-2]]
    begins[3:-1] &= ~(_MAYBE_SPACE_3[data[:-3]] & (data[2:-1] >= 0x80))
    begins[1:-1] |= _MARK[data[1:]] & _LETTER[data[:-1]]
    begins[offsets] = True
    edges = np.flatnonzero(begins)
    return np.diff(edges), np.diff(np.searchsorted(edges, offsets))


def read_tokenizer(vocabulary: str) -> Tokenizer:
    """Loads a vocabulary file; raises ValueError unless its tokens stay within chunks."""
    tokenizer = Tokenizer.from_file(vocabulary)
    if tokenizer.normalizer is not None or type(tokenizer.pre_tokenizer).__name__ != "ByteLevel" or tokenizer.pre_tokenizer.add_prefix_space:
        raise ValueError(f"{vocabulary} is no byte-level vocabulary without normalisation")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_chunks(texts: DataFrame) -> DataFrame:
    """All different chunks of the column text: code, chunk and count."""

    def count(batches):
        tally = Tally()
        for _, data, offsets in pieces(batches):
            length, _ = chunk_lengths(data, offsets)
            tally.add(data, length, run_codes(data, length))
            if tally.is_full():
                yield from tally.drain("chunk")
        yield from tally.drain("chunk")

    found = texts.select("text").mapInArrow(count, "code long, count long, chunk binary")
    return found.groupBy("code", "chunk").agg(F.sum("count").alias("count"))


def tokenize_chunks(chunks: DataFrame, vocabulary: str) -> DataFrame:
    """Adds to every row of `chunks` the number of tokens that its chunk has."""
    shared = chunks.sparkSession.sparkContext.broadcast(read_tokenizer(vocabulary).to_str())

    def tokenize(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        tokenizer = Tokenizer.from_str(shared.value)
        for batch in batches:
            texts = [chunk.decode("utf-8", "replace") for chunk in batch.column("chunk").to_pylist()]
            tokens = [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            yield pa.RecordBatch.from_arrays([batch.column("code"), batch.column("count"), pa.array(tokens, pa.int32())], names=["code", "count", "tokens"])

    return chunks.select("code", "count", "chunk").mapInArrow(tokenize, "code long, count long, tokens int")


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Every row of `docs` (text and other columns) without its text, but with n_bytes, the text's length in UTF-8, and n_tokens.

    `vocabulary` is a tokeniser file on the machine that runs the driver; by default VOCABULARY in the
    folder named by TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    chunks = tokenize_chunks(count_chunks(docs), path).checkpoint()
    total = chunks.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    least = max(1, -(-total // HEAD_CHUNKS))
    head = chunks.where(F.col("count") >= least).select("code", "tokens").toArrow()
    codes = head["code"].to_numpy().view(np.uint64)
    order = np.argsort(codes)
    shared = docs.sparkSession.sparkContext.broadcast((codes[order], head["tokens"].to_numpy()[order]))
    given = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_bytes", "n_tokens")))
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), given.alias("_given"), "text")
    schema = rows.select("_row", "_given", F.lit(0).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_head"), F.expr("array(0L)").alias("rare"), F.expr("array(0)").alias("times")).schema

    def add_up(batches):
        codes, tokens = shared.value
        for given, data, offsets in pieces(batches):
            length, chunks_of = chunk_lengths(data, offsets)
            code, document = run_codes(data, length), np.repeat(np.arange(len(offsets) - 1), chunks_of)
            place = np.minimum(np.searchsorted(codes, code), max(len(codes) - 1, 0))
            known = codes[place] == code if len(codes) else np.zeros(len(code), dtype=bool)
            sums = np.bincount(document[known], weights=tokens[place[known]], minlength=len(offsets) - 1)
            rare, owner = code[~known], document[~known]
            order = np.lexsort((rare, owner))
            rare, owner = rare[order], owner[order]
            first = np.flatnonzero(np.concatenate(([True], (rare[1:] != rare[:-1]) | (owner[1:] != owner[:-1])))[: len(rare)])
            times = np.diff(np.append(first, len(rare)))
            lists = np.searchsorted(owner[first], np.arange(len(offsets))).astype(np.int32)
            by_document = [pa.ListArray.from_arrays(pa.array(lists), pa.array(x)) for x in (rare[first].view(np.int64), times.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(
                [given.column("_row"), given.column("_given"), pa.array(np.diff(offsets)), pa.array(sums.astype(np.int64)), *by_document],
                names=["_row", "_given", "n_bytes", "n_head", "rare", "times"],
            )

    counted = rows.mapInArrow(add_up, schema).checkpoint()
    rare = counted.select("_row", F.inline(F.arrays_zip(F.col("rare").alias("code"), F.col("times").alias("times"))))
    tail = rare.join(chunks.where(F.col("count") < least), "code").groupBy("_row").agg(F.sum(F.col("times") * F.col("tokens")).alias("n_tail"))
    tokens = F.col("n_head") + F.coalesce("n_tail", F.lit(0))
    return counted.drop("rare", "times").join(tail, "_row", "left").select("_given.*", "n_bytes", tokens.alias("n_tokens"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than TOKEN_LIMIT tokens."""
    counted = count_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
