"""Counts of the different strings that a task meets, in bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pinstrain.llm.byte_text import run_texts

#: Bytes of strings that a task holds before it passes its counts on.
HELD_BYTES = 64 << 20


class Tally:
    """Adds up runs of bytes by their codes; `drain` hands over what has been counted, each string once."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []
        self.held = 0

    def add(self, data: np.ndarray, length: np.ndarray, code: np.ndarray) -> None:
        """Counts the runs that `data` consists of; `code` tells equal ones."""
        kinds, first, count = np.unique(code, return_index=True, return_counts=True)
        self._hold(kinds, count, run_texts(data, length).take(pa.array(first)))

    def _hold(self, code: np.ndarray, count: np.ndarray, text: pa.Array) -> None:
        self.parts.append((code, count, text))
        self.held += text.nbytes + 16 * len(code)

    def is_full(self) -> bool:
        """True once the different strings alone fill half of the memory."""
        if self.held > HELD_BYTES:
            merged = self._merge()
            self.parts, self.held = [], 0
            self._hold(*merged)
            return self.held > HELD_BYTES // 2
        return False

    def _merge(self) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        codes, first, place = np.unique(np.concatenate([p[0] for p in self.parts]), return_index=True, return_inverse=True)
        count = np.bincount(place, weights=np.concatenate([p[1] for p in self.parts])).astype(np.int64)
        return codes, count, pa.concat_arrays([p[2] for p in self.parts]).take(pa.array(first))

    def drain(self, name: str, rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
        """Yields code, count and the strings as column `name`, in bounded batches, and forgets them."""
        if self.parts:
            codes, count, text = self._merge()
            for at in range(0, len(codes), rows):
                part = slice(at, at + rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(codes[part].view(np.int64)), pa.array(count[part]), text.slice(at, rows).cast(pa.binary())], names=["code", "count", name]
                )
        self.parts, self.held = [], 0
