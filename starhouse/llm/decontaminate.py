"""Benchmark decontamination: find test items inside documents of any length.

A short item covers a tiny part of a long document, so their plain MinHash
similarity is close to zero. Items are therefore partitioned by size (powers of
two), and for each size M documents are read in windows of 2M shingles that
advance by M: an item that a document holds fills at least a quarter of one
window. Windows whose MinHash signature meets an item's in any position are
candidates, and each is verified by the exact share of the item's shingles that
the whole document holds. Items of few shingles give signatures chance could miss,
so documents are searched for each of their shingles itself.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starhouse.llm.row_keys import drop_by_key
from starhouse.llm.shingles import WordHasher, shingle_hashes, shingle_sets

#: Positions of a signature. A window holding 80 % of an item is missed with a chance below 2e-6.
PERMUTATIONS = 64
#: Benchmark text searched for in one pass over the documents; a larger benchmark takes more passes.
PASS_CHARS = 16_000_000
#: Items of at most so many shingles are looked up by each of them.
FEW_SHINGLES = 8
_LOOKUP_BITS = 16
_FACTORS = np.random.default_rng(7).integers(1, 2**63, PERMUTATIONS, dtype=np.uint64) | np.uint64(1)


class ItemIndex:
    """MinHash signatures of one pass's benchmark items, by size class."""

    def __init__(self, ids: list[int], texts: list[str], width: int):
        self.width, self.ids, self.sets, self.widths = width, [], [], []
        classes, few, hasher = defaultdict(list), defaultdict(lambda: defaultdict(list)), WordHasher()
        for row, hashes in shingle_sets(pa.array(texts, pa.string()), hasher, width):
            if not len(hashes):
                continue
            item = len(self.ids)
            self.ids.append(ids[row])
            self.sets.append(hashes)
            self.widths.append(min(width, len((texts[row] or "").encode().split())))
            if len(hashes) > FEW_SHINGLES:
                classes[1 << (len(hashes) - 1).bit_length()].append(item)
            else:
                for value in hashes.tolist():
                    few[self.widths[-1]][value].append(item)
        self.few = [(size, np.array(sorted(holders), np.uint64), dict(holders)) for size, holders in sorted(few.items())]
        self.classes = []
        for size, members in sorted(classes.items()):
            signatures = np.array([[(self.sets[i] * f).min() for f in _FACTORS] for i in members])
            seen = np.zeros((PERMUTATIONS, 1 << _LOOKUP_BITS), bool)
            seen[np.arange(PERMUTATIONS), self.slot(signatures)] = True
            holders = defaultdict(list)
            for i, signature in zip(members, signatures, strict=True):
                for p, value in enumerate(signature):
                    holders[p, int(value)].append(i)
            self.classes.append((size, seen, dict(holders)))

    @staticmethod
    def slot(values: np.ndarray) -> np.ndarray:
        return (values >> np.uint64(20)).astype(np.int64) & ((1 << _LOOKUP_BITS) - 1)

    def short_items(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """(row, item, the row's shingles of the item's width) for every item of few shingles that shares one with the row."""
        for width, values, holders in self.few:
            hashes, bounds = shingle_hashes(words, offsets, width)
            at = np.flatnonzero(values[np.searchsorted(values[:-1], hashes)] == hashes)
            rows = np.searchsorted(bounds, at, "right") - 1
            for row, item in {(row, item) for row, value in zip(rows.tolist(), hashes[at].tolist(), strict=True) for item in holders[value]}:
                yield row, item, hashes[bounds[row]:bounds[row + 1]]

    def candidates(self, hashes: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """(row, item) for every window of the rows' shingles that meets an item's signature."""
        found = set()
        lengths = np.diff(bounds)
        windows = []
        for size, seen, holders in self.classes:
            n = -(-lengths // size)
            first = np.cumsum(n) - n
            rows = np.repeat(np.arange(len(n)), n)
            starts = (np.arange(len(rows)) - first[rows]) * size + bounds[:-1][rows]
            windows.append((starts, rows, np.flatnonzero(rows[1:] == rows[:-1]), seen, holders))
        for p, factor in enumerate(_FACTORS):
            values = hashes * factor
            for starts, rows, joined, seen, holders in windows:
                least = np.minimum.reduceat(values, starts)
                least[joined] = np.minimum(least[joined], least[joined + 1])
                for at in np.flatnonzero(seen[p][self.slot(least)]):
                    found.update((int(rows[at]), i) for i in holders.get((p, int(least[at])), ()))
        return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8, width: int = 5) -> DataFrame:
    """Benchmark items that documents hold: doc_id, item_id, shared, item_shingles, containment.

    One row per document row and item of which the document has at least
    ``containment`` of the distinct ``width``-word shingles. An item of fewer words is
    one shingle of its own length, found wherever its words stand together. Null or
    empty texts hold nothing; a null doc_id or item_id is returned as it is; equal
    rows of ``benchmark`` count once. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + chars // PASS_CHARS
    schema = "doc_id long, item_id long, shared int, item_shingles int, containment double"

    def search(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher, items = WordHasher(), index.value
            for batch in batches:
                found = []
                for row, _, words, offsets in hasher.runs(batch.column("text")):
                    hashes, bounds = shingle_hashes(words, offsets, items.width)
                    filled = np.flatnonzero(np.diff(bounds))
                    if not len(filled) or not items.ids:
                        continue
                    long = ((filled[i], item, hashes[bounds[filled[i]]:bounds[filled[i] + 1]])
                            for i, item in items.candidates(hashes, np.append(bounds[filled], bounds[-1])))
                    for mine, item, held in chain(items.short_items(words, offsets), long):
                        wanted = items.sets[item]
                        shared = int(np.isin(wanted, held).sum())
                        if shared >= containment * len(wanted) - 1e-9:
                            found.append((row + int(mine), items.ids[item], shared, len(wanted), shared / len(wanted)))
                columns = list(zip(*found, strict=True)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.int32()), pa.array(columns[4], pa.float64())],
                    ["doc_id", "item_id", "shared", "item_shingles", "containment"])

        return run

    result = None
    for part in range(passes):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).collect()
        index = spark.sparkContext.broadcast(ItemIndex([r["item_id"] for r in rows], [r["text"] for r in rows], width))
        leaks = docs.mapInArrow(search(index), schema)
        result = leaks if result is None else result.unionByName(leaks)
    return result


def drop_leaking(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8, width: int = 5) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item.

    All columns are kept. Rows without doc_id, or with one that other rows share, are
    searched as documents of their own; equal ones stay once.
    """
    return drop_by_key(docs, lambda rows: find_leaks(rows, benchmark, containment, width))
