"""Words of whole texts, found and hashed over Arrow buffers without a Python loop per word.

A word is a run of characters other than space and ``\\x09-\\x0D``. Texts are
handled in slices of about a megabyte, so memory doesn't depend on how many
rows an Arrow batch has; one very long text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        out = np.full(size, base, np.uint64)
        out[0] = 1
        both.append(np.cumprod(out, dtype=np.uint64))
    return both[0], both[1]


class Words:
    """The words of some texts: where each begins and ends, and each text's first word.

    The words of text ``i`` are ``first[i]`` to ``first[i + 1]``; ``data`` holds
    the UTF-8 bytes of all texts, with A-Z in lower case if ``lower`` is set.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = pc.fill_null(texts, "") if texts.null_count else texts
        self.count = len(texts)
        offsets = np.frombuffer(texts.buffers()[1], np.int64 if pa.types.is_large_string(texts.type) else np.int32)
        offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
        held = texts.buffers()[2] if len(texts) else None
        data = np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]] if held is not None else np.zeros(0, np.uint8)
        self.text_offsets = offsets - offsets[0]
        self.data = _LOWER[data] if lower else data
        space = _IS_SPACE[self.data]
        before, after = np.ones(len(data), bool), np.ones(len(data), bool)
        before[1:], after[:-1] = space[:-1], space[1:]
        inner = self.text_offsets[:-1][self.text_offsets[:-1] < self.text_offsets[1:]]
        before[inner] = True
        after[inner[inner > 0] - 1] = True
        self.starts = np.flatnonzero(~space & before)
        self.ends = np.flatnonzero(~space & after) + 1
        self.first = np.searchsorted(self.starts, self.text_offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_index(self) -> np.ndarray:
        """For each word the position of its text."""
        return np.repeat(np.arange(self.count), self.counts)

    def _sums(self) -> np.ndarray:
        if not hasattr(self, "_prefix"):
            size = max(2 * SLICE_BYTES, 1 << int(len(self.data) + 1).bit_length())
            self._power, self._inverse = _powers(size)
            self._prefix = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * self._power[: len(self.data)], out=self._prefix[1:])
        return self._prefix

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges; equal bytes have equal hashes everywhere."""
        prefix = self._sums()
        return mix((prefix[ends] - prefix[starts]) * self._inverse[starts])

    def hashes(self) -> np.ndarray:
        return self.hash_ranges(self.starts, self.ends)

    def word(self, i: int) -> str:
        return self.data[self.starts[i] : self.ends[i]].tobytes().decode("utf-8", "replace")


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each piece has about ``limit`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        totals, start = np.cumsum(sizes), 0
        while start < len(sizes):
            spent = totals[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(totals, spent + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end
