"""Words and word n-grams of Arrow text columns as numpy arrays of 64-bit hashes.

The text operators run over whole documents inside Arrow tasks. Splitting and
hashing works on the column's byte buffer at once, so no Python object is made
per word. A block holds a bounded number of text bytes (or one longer text).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Bytes that separate words: the ASCII space and the controls from tab to carriage return.
WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Words:
    """Words of some rows, in order: hash, row number, first byte and end byte in the block."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray  # words per row


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each row's end; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive rows with about `size` bytes together."""
    data, offsets = text_buffer(column)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


class RunHasher:
    """Hashes runs of codes with a rolling polynomial: equal runs get equal hashes wherever they lie."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def __call__(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.powers) <= len(codes):
            size = max(len(codes), BLOCK_BYTES) + 1
            steps = [np.full(size, step, np.uint64) for step in (_STEP, _STEP_INVERSE)]
            for step in steps:
                step[0] = 1
            self.powers, self.inverses = (np.cumprod(step, dtype=np.uint64) for step in steps)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self.powers[: len(codes)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverses[starts])


class Splitter:
    """Finds and hashes the words of a block: runs of bytes that are not separators.

    With `lower`, the letters A-Z count as a-z. Only ASCII bytes may separate
    words, so multi-byte characters stay whole.
    """

    def __init__(self, separators: bytes = WHITESPACE, lower: bool = False):
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        self.codes = _BYTE_CODES[_LOWER] if lower else _BYTE_CODES
        self.hasher = RunHasher()

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        inside = self.inside[data]
        edge = np.zeros(len(data) + 1, bool)  # a row's first byte starts a word anew
        edge[offsets] = True
        before = np.concatenate(([False], inside))
        after = np.concatenate((inside, [False]))
        starts = np.flatnonzero(after & (edge | ~before))
        ends = np.flatnonzero(before & (edge | ~after))
        hashes = self.hasher(self.codes[data], starts, ends)
        counts = np.diff(np.searchsorted(starts, offsets))
        return Words(hashes, np.repeat(np.arange(len(counts)), counts), starts, ends, counts)


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, whole) of the n words from each place on; whole tells whether they lie in one row."""
    size = max(0, len(words.hashes) - n + 1)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total *= np.uint64(_STEP)
        total += words.hashes[k : k + size]
    return mix(total), words.rows[:size] == words.rows[n - 1 : n - 1 + size]


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, rows) of every n consecutive words of one row."""
    hashes, whole = windows(words, n)
    return hashes[whole], words.rows[: len(hashes)][whole]
