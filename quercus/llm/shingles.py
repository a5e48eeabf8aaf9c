"""Word shingles and min-wise signatures of whole texts, for use inside Spark tasks.

A text's set holds its distinct runs of ``width`` words as 64-bit hashes; a text with fewer
words has its whole sequence as its only shingle, and a text without words has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from quercus.llm.words import hash_words, runs, scramble, text_bytes


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, starts = text_bytes(texts)
    words, places = hash_words(data, starts)
    cuts = np.searchsorted(places, starts)
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield np.unique(runs(words[a:b], min(width, b - a))) if b > a else words[:0]


class MinHash:
    """Minima of many universal hash functions ``(a * x + b) mod 2**32``, cut into bands."""

    def __init__(self, bands: int, rows: int, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        self.a = draw.integers(0, 2**31, (bands * rows, 1), np.uint32) * np.uint32(2) + np.uint32(1)
        self.b = draw.integers(0, 2**32, (bands * rows, 1), np.uint32)
        self.weights = draw.integers(0, 2**63, rows, np.uint64) * np.uint64(2) + np.uint64(1)
        self.places = draw.integers(0, 2**63, bands, np.uint64)

    def signature(self, shingles: np.ndarray, block: int = 512) -> np.ndarray:
        """The minimum of each function over the set; blocks keep memory flat for long texts."""
        x = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.a), 0xFFFFFFFF, np.uint32)
        for at in range(0, len(x), block):
            np.minimum(least, (self.a * x[at : at + block] + self.b).min(axis=1), out=least)
        return least

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """A signed 64-bit key for each band; two sets agree in a band when its minima are equal."""
        rows = self.signature(shingles).reshape(self.bands, self.rows).astype(np.uint64)
        return scramble((rows * self.weights).sum(axis=1, dtype=np.uint64) + self.places).view(np.int64)
