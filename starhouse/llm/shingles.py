"""Vectorized hashing of words and word shingles over Arrow text columns.

Words are runs of bytes other than space and U+0009 to U+000D, with A-Z
lower-cased. Every word gets a 64-bit polynomial hash computed from prefix sums,
so a column is hashed by a few numpy passes without a Python loop per word. Two
different words of one document collide with a chance of about 1e-19 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in runs of about so many bytes, so the arrays stay in the processor's cache.
RUN_BYTES = 1 << 17

_RNG = np.random.default_rng(20240101)
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_WORD = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_SHINGLE_FACTORS = _RNG.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finalizer: nearby inputs give unrelated outputs; bijective for each seed."""
    x = values ^ np.uint64((seed * 0xD1342543DE82EF95) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordHasher:
    """Hashes the words of text columns; keeps the power tables between batches."""

    def __init__(self) -> None:
        self._grow(2 * RUN_BYTES)

    def _grow(self, n: int) -> None:
        self.powers, self.inverse = _powers(_BASE, n), _powers(_BASE_INVERSE, n)

    def runs(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(first row, end row, word hashes, offsets of each row's words), over all rows; nulls have no words."""
        texts = texts.fill_null("").cast(pa.large_binary())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + RUN_BYTES, "right")) - 1)
            end = min(end, len(texts))
            yield row, end, *self._hash(data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
            row = end

    def _hash(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(data) >= len(self.powers):
            self._grow(len(data) + 1)
        word = _IS_WORD[data]
        edges = np.empty(len(data) + 1, bool)
        edges[:1], edges[-1:] = word[:1], word[-1:]
        np.not_equal(word[1:], word[:-1], out=edges[1:-1])
        inner = bounds[(bounds > 0) & (bounds < len(data))]
        joined = np.unique(inner[word[inner] & word[inner - 1]])  # a text ends and the next begins without a blank
        at = np.flatnonzero(edges)
        if len(joined):
            at = np.sort(np.concatenate([at, joined, joined]))
        first, last = at[::2], at[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self.powers[:len(data)], out=sums[1:])
        return mix((sums[last] - sums[first]) * self.inverse[first]), np.searchsorted(first, bounds)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words inside one text, and each text's offsets.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    counts = np.diff(offsets)
    n_out = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(n_out)])
    first = np.arange(out_offsets[-1]) + np.repeat(offsets[:-1] - out_offsets[:-1], n_out)
    length = np.repeat(np.minimum(counts, width), n_out)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    result = length.astype(np.uint64)
    for k in range(width):
        result += np.where(length > k, padded[first + k], np.uint64(0)) * _SHINGLE_FACTORS[k]
    return mix(result), out_offsets


def shingle_sets(texts: pa.Array, hasher: WordHasher, width: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every row."""
    for row, end, words, offsets in hasher.runs(texts):
        hashes, bounds = shingle_hashes(words, offsets, width)
        for i in range(end - row):
            mine = np.sort(hashes[bounds[i]:bounds[i + 1]])
            if len(mine) > 1:
                mine = mine[np.concatenate([[True], mine[1:] != mine[:-1]])]
            yield row + i, mine
