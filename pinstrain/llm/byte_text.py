"""Texts as flat byte arrays, for work that numpy does on many documents at once.

Arrow hands each task its texts as one block of UTF-8 bytes with offsets.
The functions here cut such blocks into pieces of bounded size and find the
words of all documents of a piece together, each with a 64-bit code of its
bytes. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 4 << 20
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: A-Z lower-cased, every other byte kept.
FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of a piece in reading order."""

    code: np.ndarray  # 64-bit code of the word's bytes
    start: np.ndarray  # first byte within the piece
    end: np.ndarray  # byte after the last
    bounds: np.ndarray  # words of document i are bounds[i]:bounds[i + 1]

    @property
    def document(self) -> np.ndarray:
        """The index of each word's document."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def scramble(codes: np.ndarray) -> np.ndarray:
    """Mixes 64-bit codes so that all their bits depend on each other."""
    x = codes.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = scramble(np.arange(1, 257, dtype=np.uint64) * _FACTOR)


def pieces(
    batches: Iterator[pa.RecordBatch], limit: int = PIECE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cuts batches with a column `text` into runs of rows of about `limit` bytes of text.

    Yields the rows, their bytes and the offsets of each text in them. A text
    longer than the limit forms a piece of its own, whole.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        column = pc.fill_null(batch.column("text").cast(pa.large_binary()), b"")
        _, offset_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
        at = 0
        while at < len(column):
            to = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
            to = min(max(to, at + 1), len(column))
            yield batch.slice(at, to - at), data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
            at = to


def is_separator(separators: bytes) -> np.ndarray:
    """A table over all bytes that is true at the given ones."""
    table = np.zeros(256, dtype=bool)
    table[list(separators)] = True
    return table


def find_words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray, fold: bool = True) -> Words:
    """Longest runs of bytes that are no separators and lie within one document.

    With `fold`, A-Z count as a-z in the codes. Different words get different
    codes but for chance: one pair in 2^64.
    """
    if fold:
        data = FOLD[data]
    inside = ~separator[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    joined = inside[1:] & inside[:-1] & ~first[1:-1]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~joined
    ends[:-1] &= ~joined
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if not len(start):
        return Words(np.empty(0, np.uint64), start, end, np.zeros(len(offsets), np.int64))
    return Words(run_codes(data[inside], end - start), start, end, np.searchsorted(start, offsets))


def run_codes(data: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A 64-bit code for each of the runs of bytes, none of them empty, that `data` consists of."""
    at = np.cumsum(length) - length
    place = np.arange(len(data), dtype=np.int64) - np.repeat(at, length)
    powers = np.cumprod(np.full(int(length.max(initial=0)), _FACTOR, dtype=np.uint64), dtype=np.uint64)
    return scramble(np.add.reduceat(_BYTE_CODES[data] * powers[place], at)) if len(length) else np.empty(0, np.uint64)


def run_texts(data: np.ndarray, length: np.ndarray) -> pa.Array:
    """The same runs as an Arrow array of bytes."""
    ends = np.concatenate(([0], np.cumsum(length))).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])


def window_codes(code: np.ndarray, width: int) -> np.ndarray:
    """A code for every run of `width` consecutive words, by its first word."""
    count = len(code) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(width):
        total = total * _FACTOR + code[k : k + count]
    return scramble(total)


def per_document(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many places of `mask` are true within each document."""
    running = np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))
    return running[offsets[1:]] - running[offsets[:-1]]
