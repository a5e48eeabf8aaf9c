"""Vectorised word hashing of a batch of texts.

Words are runs of bytes other than ASCII white space (space and 0x09 to 0x0D). Texts come as
one Arrow column of strings or binaries; null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_EXACT = np.arange(1, 257, dtype=np.uint64)
_LOWER = _EXACT.copy()
_LOWER[65:91] += np.uint64(32)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that sums of products become usable hashes."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return x ^ (x >> np.uint64(32))


def powers(base: int, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=2)
def both_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse."""
    return powers(_BASE, count), powers(_INVERSE, count)


def portions(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in slices of few rows, so that a task's working arrays stay small."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text starts (with the end appended)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return (data[ends[0] : ends[-1]], ends - ends[0]) if len(ends) else (data[:0], np.zeros(1, np.int64))


def hash_words(data: np.ndarray, cuts: np.ndarray, exact: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and byte positions of all words; no word runs across one of the sorted ``cuts``.

    A-Z count as a-z unless words are to be told apart by their ``exact`` letters.
    Bytes are worked through in blocks that end between words, so working memory stays flat for
    texts of any length.
    """
    hashes, places, at = [], [], 0
    values = _EXACT if exact else _LOWER
    while at < len(data):
        end = _next_cut(data, cuts, at)
        x = data[at:end]
        word = ~_SPACE[x]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        inner = cuts[np.searchsorted(cuts, at, "right") : np.searchsorted(cuts, end)] - at
        first[inner] = word[inner]
        last[inner - 1] = word[inner - 1]
        first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
        power, inverse = both_powers(max(BLOCK, len(x)))
        total = np.zeros(len(x) + 1, np.uint64)
        np.cumsum(values[x] * power[: len(x)], out=total[1:])
        hashes.append(scramble((total[last] - total[first]) * inverse[first] + (last - first).astype(np.uint64)))
        places.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(places)


def _next_cut(data: np.ndarray, cuts: np.ndarray, at: int) -> int:
    """Where a block that starts at ``at`` may end without splitting a word."""
    end = at + BLOCK
    if end >= len(data):
        return len(data)
    back = np.flatnonzero(_SPACE[data[end - 4096 : end]])
    if len(back):
        return end - 4096 + int(back[-1]) + 1
    limit = int(cuts[np.searchsorted(cuts, end)]) if cuts[-1] >= end else len(data)
    while end < limit:
        ahead = np.flatnonzero(_SPACE[data[end : min(end + BLOCK, limit)]])
        if len(ahead):
            return end + int(ahead[0])
        end = min(end + BLOCK, limit)
    return limit


def runs(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words."""
    count = len(words) - width + 1
    total = np.zeros(max(count, 0), np.uint64)
    for k in range(width if count > 0 else 0):
        total = total * np.uint64(_BASE) + words[k : k + count]
    return scramble(total + np.uint64(width))


class Spans:
    """Hash of any span of a sequence of words, in constant time each."""

    def __init__(self, words: np.ndarray):
        self.power, self.inverse = both_powers(max(BLOCK, 1 << (len(words) + 1).bit_length()))
        self.total = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * self.power[: len(words)], out=self.total[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.total[end] - self.total[start]) * self.inverse[start]

    def without(self, start: np.ndarray, gone: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the span from which the word at ``gone`` is deleted."""
        return self.hash(start, gone) + self.hash(gone + 1, end) * self.power[gone - start]


def even_portions(batches: Iterable[pa.RecordBatch], column: str, rows: int = 500, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in slices of at most ``rows`` rows and about ``limit`` bytes of ``column``.

    A single value longer than the limit is a slice of its own.
    """
    for batch in portions(batches, rows):
        _, ends = text_bytes(batch[column])
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
