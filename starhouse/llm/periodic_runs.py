"""Runs: stretches of a text in which a few words repeat over and over.

A run of period q has equal words q apart, is at least ``MIN_PERIODS`` periods and
``MIN_WORDS`` words long, and cannot be extended at either end. Each run contains the
longest Lyndon word that starts at some position, under the order of the words or
the opposite one, so these words are the only candidates. Suffix trees of the words
and of the words backwards tell how far a candidate's period extends to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starhouse.llm.suffix_tree import Suffixes

MIN_PERIODS = 4
MIN_WORDS = 6
#: Characters of text whose results are sent back together.
SLICE_CHARS = 4_000_000

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def repetitive_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Stretches that hold all runs: (start, end) of word numbers.

    In a run, every three neighbouring words occur at least three times and every five
    at least twice. Occurrences are counted in a table by hash; words that share a
    place there only make a stretch longer.
    """
    if len(words) < MIN_WORDS:
        return []
    shift = np.uint64(64 - (8 * len(words)).bit_length())

    def repeated(width: int, times: int) -> np.ndarray:
        ends = len(words) - width + 1
        place = sum(words[k:k + ends].astype(np.uint64) * _FACTORS[k] for k in range(width)) * _FACTORS[0] >> shift
        return np.bincount(place.astype(np.int64))[place.astype(np.int64)] >= times

    three = repeated(3, 3)
    good = repeated(5, 2) & three[:-2] & three[1:-1] & three[2:]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], good.astype(np.int8), [0]])))
    return [(a, b + 4) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True) if b + 4 - a >= MIN_WORDS]


def next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each suffix the nearest later one that is smaller: where the longest Lyndon word starting here ends."""
    ranks = rank.tolist()
    after = [0] * len(ranks)
    for i in range(len(ranks) - 2, -1, -1):
        j = i + 1
        while ranks[j] > ranks[i]:
            j = after[j]
        after[i] = j
    return np.array(after[:-1], np.int64)


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs of a sequence of numbers: rows of (start, length, period), by start and period."""
    stretches = repetitive_stretches(words)
    if not stretches:
        return np.empty((0, 3), np.int64)
    # All stretches in one sequence, each followed by a number of its own.
    top, parts, places = int(words.max()) + 1, [], []
    for k, (start, end) in enumerate(stretches):
        parts += [words[start:end], [top + k]]
        places.append(np.arange(start, end + 1))
    text, place = np.concatenate(parts), np.concatenate(places)
    size = len(text)
    forward = Suffixes(text)
    ranks = [forward.rank, forward.reversed_rank()]
    forward.tree = None
    backward = Suffixes(text[::-1])
    found = []
    for rank in ranks:
        end = next_smaller(rank)
        start = np.arange(size)
        period = end - start
        right = forward.common(start, end)
        left = backward.common(size - start, size - end)
        length = left + period + right
        runs = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        found.append(np.stack([place[(start - left)[runs]], length[runs], period[runs]], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(text: str | None) -> tuple[np.ndarray, bytes]:
    """The runs of a text's words, and the text with one period of each run left, joined by single blanks."""
    words = (text or "").encode().split()
    seen: dict[bytes, int] = {}
    runs = find_runs(np.array([seen.setdefault(w, len(seen)) for w in words], np.int64))
    if len(runs):
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]
    return runs, b" ".join(words)


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RESULT = pa.struct([("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


def _results(texts: list[str | None]) -> pa.Array:
    if not texts:
        return pa.array([], _RESULT)
    runs, collapsed = zip(*map(collapse, texts), strict=True)
    flat = np.concatenate(runs)
    ends = np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int32)
    rows = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in flat.T], fields=list(_RUN))
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, rows), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                      fields=list(_RESULT))


def collapse_runs(docs: DataFrame, text: str = "text", into: str = "repeats") -> DataFrame:
    """``docs`` with a column ``into``: a struct of the text's ``runs`` and its ``collapsed`` form.

    ``runs`` lists start (word number from 0), length and period in words, by start
    and period. ``collapsed`` has the words without those that any run repeats, joined
    by single blanks. Null and empty texts have no runs and an empty form. Rows are
    independent: repeated rows and null keys need no care. A column named ``into`` is
    replaced. Memory grows with the words of one text's repetitive stretches.
    """
    @F.arrow_udf("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            held, size = [], 0
            for value in column:
                held.append(value.as_py())
                size += len(held[-1] or "")
                if size >= SLICE_CHARS:
                    yield _results(held)
                    held, size = [], 0
            yield _results(held)

    return docs.withColumn(into, run(docs[text].cast("string")))
