"""Word hashes of whole Arrow text columns, computed with array operations.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. Texts are read in blocks of a few megabytes, so
memory stays bounded by a block or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def unit(x: np.ndarray) -> np.ndarray:
    """Map 64-bit hashes to doubles in (0, 1)."""
    return ((x >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0 ** -52


@dataclass
class Words:
    """The words of a run of texts.

    ``hash``, ``start`` and ``end`` (byte positions in ``data``) have one
    entry per word; the words of text i are ``first[i]:first[i + 1]``.
    """

    rows: slice
    data: np.ndarray
    text_start: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 offsets of its texts; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) \
        else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets


def text_blocks(offsets: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Cut a column into runs of texts of about ``block_bytes`` together."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, side="right")) - 1)
        yield slice(at, min(to, n))
        at = to


def hashed_words(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """Split every text of the column into words and hash them."""
    data, offsets = text_buffer(column)
    for rows in text_blocks(offsets, block_bytes):
        bounds = offsets[rows.start:rows.stop + 1] - offsets[rows.start]
        part = data[offsets[rows.start]:offsets[rows.stop]]
        solid = (part != 32) & ((part < 9) | (part > 13))
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        inner = bounds[:-1][bounds[:-1] < len(part)]
        begins[inner] = solid[inner]
        ends = solid.copy()
        ends[:-1] &= ~solid[1:]
        last = bounds[1:][bounds[1:] > 0] - 1
        ends[last] = solid[last]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        yield Words(rows, part, bounds[:-1], _run_hashes(part, start, end), start, end,
                    np.append(np.searchsorted(start, bounds[:-1]), len(start)))


def _run_hashes(part: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A polynomial hash of each byte run, scrambled."""
    if not len(start):
        return np.zeros(0, np.uint64)
    length = end - start
    powers = np.cumprod(np.full(int(length.max()), _FACTOR))
    before = np.cumsum(length) - length
    local = np.arange(int(length.sum())) - np.repeat(before, length)
    values = part[local + np.repeat(start, length)].astype(np.uint64) + np.uint64(1)
    return mix(np.add.reduceat(values * powers[local], before))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the text that each belongs to.

    A text with fewer words has one shingle of all its words; one without
    words has none.
    """
    counts = np.diff(words.first)
    text = np.repeat(np.arange(len(counts)), counts)
    if not len(text):
        return np.zeros(0, np.uint64), text
    total = np.zeros(len(text), np.uint64)
    ends = words.first[1:][text]
    at = np.arange(len(text))
    for j in range(size):
        factor = np.uint64(pow(int(_FACTOR), j + 1, 2 ** 64))
        there = at + j < ends
        total += np.where(there, words.hash[np.minimum(at + j, len(text) - 1)], np.uint64(0)) * factor
    whole = (at + size <= ends) | (at == words.first[:-1][text])
    return mix(total[whole]), text[whole]
