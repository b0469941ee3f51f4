"""Counting quotient filters over n-grams of 64-bit word ids: exact, compact and mergeable.

An n-gram is n packed ids. One Feistel round mixes the other ids into the first one,
which spreads the n-grams evenly and is undone by the same step. In that order, the
leading bits of an entry (its quotient) are stored as the number of entries per
quotient, in unary; all remaining bits (its remainder) are stored as they are, so
every n-gram can be read back.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starhouse.llm.shingles import mix


def permute(grams: np.ndarray) -> np.ndarray:
    """Permute n-grams, one per row; the same call restores them."""
    out = grams.copy()
    for k in range(1, grams.shape[1]):
        out[:, 0] ^= mix(grams[:, k], k)
    return out


@dataclass
class CountingFilter:
    """Distinct permuted n-grams in ascending order, with their counts."""

    entries: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, entries: np.ndarray, counts: np.ndarray | None = None) -> CountingFilter:
        """Count permuted n-grams; entries that come with ``counts`` weigh as much."""
        order = np.argsort(entries[:, 0], kind="stable")
        rows = entries[order]
        same = rows[1:, 0] == rows[:-1, 0]
        if (rows[1:][same] != rows[:-1][same]).any():  # different n-grams share all 64 leading bits
            order = np.lexsort(entries.T[::-1])
            rows = entries[order]
        starts = np.flatnonzero(np.append(len(rows) > 0, (rows[1:] != rows[:-1]).any(axis=1))) if len(rows) else np.empty(0, np.int64)
        if counts is None:
            totals = np.diff(np.append(starts, len(rows)))
        else:
            totals = np.add.reduceat(counts[order], starts) if len(rows) else counts
        return cls(rows[starts], totals)

    @classmethod
    def merge(cls, filters: list[CountingFilter]) -> CountingFilter:
        """One filter with the sums of all counts."""
        return cls.of(np.concatenate([f.entries for f in filters]), np.concatenate([f.counts for f in filters]))

    def shards(self, bits: int) -> list[tuple[int, CountingFilter]]:
        """The filter cut by the leading ``bits`` of its entries; empty parts are left out."""
        shard = (self.entries[:, 0] >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(self.counts), np.int64)
        cuts = np.flatnonzero(np.diff(shard)) + 1
        bounds = [0, *cuts.tolist(), len(shard)] if len(shard) else [0]
        return [(int(shard[a]), CountingFilter(self.entries[a:b], self.counts[a:b])) for a, b in zip(bounds, bounds[1:], strict=False)]

    def to_bytes(self) -> bytes:
        size, width = self.entries.shape
        lead = self.entries[:, 0]
        whole = 0  # leading bytes that the quotients replace: as many as cost less in unary than as they are
        while size and whole < 7 and int(lead[-1] >> np.uint64(56 - 8 * whole)) - int(lead[0] >> np.uint64(56 - 8 * whole)) < 4 * size:
            whole += 1
        quotients = (lead >> np.uint64(64 - 8 * whole)).astype(np.int64) if whole else np.zeros(size, np.int64)
        base = int(quotients[0]) if size else 0
        unary = np.zeros(size + (int(quotients[-1]) - base + 1 if size else 0), np.uint8)
        unary[np.arange(size) + quotients - base] = 1  # a one for each entry, a zero after each quotient
        small = np.minimum(self.counts - 1, 255).astype(np.uint8)
        parts = [np.array([size, width, whole, base, len(unary)], np.int64), np.packbits(unary),
                 np.ascontiguousarray(lead.astype("<u8").view(np.uint8).reshape(size, 8)[:, :8 - whole]),
                 np.ascontiguousarray(self.entries[:, 1:]), small, self.counts[small == 255].astype(np.int64)]
        return b"".join(p.tobytes() for p in parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> CountingFilter:
        size, width, whole, base, bits = np.frombuffer(data, np.int64, 5).tolist()
        at = 40

        def take(kind: type, n: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(data, kind, n, at)
            at += found.nbytes
            return found

        unary = np.unpackbits(take(np.uint8, -(-bits // 8)), count=bits)
        quotients = np.flatnonzero(unary) - np.arange(size) + base
        lead = np.zeros((size, 8), np.uint8)
        lead[:, :8 - whole] = take(np.uint8, size * (8 - whole)).reshape(size, 8 - whole)
        entries = np.empty((size, width), np.uint64)
        entries[:, 0] = lead.view("<u8")[:, 0]
        if whole:
            entries[:, 0] |= quotients.astype(np.uint64) << np.uint64(64 - 8 * whole)
        entries[:, 1:] = take(np.uint64, size * (width - 1)).reshape(size, width - 1)
        counts = take(np.uint8, size).astype(np.int64) + 1
        counts[counts == 256] = take(np.int64, int((counts == 256).sum()))
        return cls(entries, counts)
