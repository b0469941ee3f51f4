"""Collocations: phrases whose words occur together more often than their parts do alone.

Phrases are counted exactly, length by length. A word's id is a 64-bit hash, which is
first proven to tell all words of the corpus apart, so ids need no dictionary. Each
task counts its n-grams in counting quotient filters, cut into shards by their
leading bits, and the filters of each shard are merged. A phrase is frequent only if
all its words and word pairs are; bitmaps of fixed size name those, and n-grams that
they rule out are not counted. Several ids may share a bit, which costs work only.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from starhouse.llm.counting_filter import CountingFilter, permute
from starhouse.llm.shingles import mix
from starhouse.session import reliable_checkpoint

#: Texts are split into words in slices of about so many bytes.
SLICE_BYTES = 1 << 18
#: N-grams that a task gathers before it counts them, and rows of words before it sends them on.
FILTER_GRAMS = 1_500_000
#: Words of the corpus for each shard of the filters.
SHARD_WORDS = 2_000_000
#: Bits of a bitmap, as a power of two: 8 MB.
BITMAP_BITS = 26
#: Longer words are hashed by BLAKE2.
LONG_WORD = 64

_BREAK = re.compile(rb"[.,;:!?\x0A-\x0D]")
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = 1
_KIND[list(b".,;:!?\x0a\x0b\x0c\x0d")] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class WordReader:
    """Splits texts into words and pieces; words of one piece stand in one phrase."""

    def __init__(self, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self.seed, self.values = seed, rng.integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
        self.base = int(rng.integers(1, 2**62)) * 2 + 1
        self._grow(2 * SLICE_BYTES)

    def _grow(self, n: int) -> None:
        self.powers, self.inverse = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, b, np.uint64)]), dtype=np.uint64)
                                     for b in (self.base, pow(self.base, -1, 2**64)))

    def read(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(lower-cased bytes, first and last position of each word, its id, its piece) of slices that end with a piece."""
        joined, at = b"\n".join(texts), 0
        while at < len(joined):
            found = _BREAK.search(joined, at + SLICE_BYTES)
            end = found.start() if found else len(joined)
            yield self._split(_LOWER[np.frombuffer(joined, np.uint8, end - at, at)])
            at = end

    def _split(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        if len(data) > len(self.powers):
            self._grow(len(data))
        kind = _KIND[data]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], kind == 0, [False]])))
        first, last = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:len(data)], out=sums[1:])
        ids = mix((sums[last] - sums[first]) * self.inverse[first]) if len(first) else np.empty(0, np.uint64)
        for i in np.flatnonzero(last - first > LONG_WORD).tolist():
            word = hashlib.blake2b(data[first[i]:last[i]].tobytes(), digest_size=8, salt=str(self.seed).encode())
            ids[i] = int.from_bytes(word.digest(), "little")
        return data, first, last, ids, np.cumsum(kind == 2)[first]


def _by_language(batch: pa.RecordBatch) -> dict[str, list[bytes]]:
    groups = defaultdict(list)
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()).to_pylist(), strict=True):
        groups[lang].append(text)
    return groups


def _distinct_words(seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def flush(lang: str, parts: list[tuple[np.ndarray, np.ndarray, pa.Array]]) -> pa.RecordBatch:
        ids, at, where = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_inverse=True)
        counts = np.bincount(where, np.concatenate([p[1] for p in parts])).astype(np.int64)
        words = pa.concat_arrays([p[2] for p in parts]).take(pa.array(at))
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(ids)), pa.array(ids.view(np.int64)), pa.array(counts), words],
                                          ["lang", "id", "n", "word"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, held, rows = WordReader(seed), defaultdict(list), 0
        for batch in batches:
            for lang, texts in _by_language(batch).items():
                for data, first, last, ids, _ in reader.read(texts):
                    ids, at, counts = np.unique(ids, return_index=True, return_counts=True)
                    first, size = first[at], (last - first)[at]
                    ends = np.concatenate([[0], np.cumsum(size)])
                    flat = data[np.arange(ends[-1]) + np.repeat(first - ends[:-1], size)]
                    words = pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(flat)])
                    held[lang].append((ids, counts, words))
                    rows += len(ids)
                    if rows >= FILTER_GRAMS:
                        yield from (flush(*item) for item in held.items())
                        held, rows = defaultdict(list), 0
        yield from (flush(*item) for item in held.items())

    return run


def count_words(docs: DataFrame, min_count: int) -> tuple[DataFrame, int]:
    """Stored words of (lang, text) rows, and the seed of their ids.

    Rows are (lang, id, word, n) for words that occur ``min_count`` times or more in
    their language, and one row with null id and word for all others of a language.
    """
    for seed in range(100):
        words = (docs.mapInArrow(_distinct_words(seed), "lang string, id long, n long, word binary").repartition("lang", "id")
                 .groupBy("lang", "id").agg(F.sum("n").alias("n"), F.min("word").alias("word"), F.max("word").alias("other")))
        shown = (F.col("n") >= min_count) | (F.col("word") != F.col("other"))
        stored = reliable_checkpoint(
            words.groupBy("lang", F.when(shown, F.col("id")).alias("id"), F.when(shown, F.col("word")).alias("word"),
                          (F.col("word") != F.col("other")).alias("clash")).agg(F.sum("n").alias("n")))
        if stored.filter("clash").isEmpty():
            return stored.select("lang", "id", F.col("word").cast("string").alias("word"), "n"), seed
    raise RuntimeError("no seed tells all words of the corpus apart")


def bitmap(ids: DataFrame) -> np.ndarray:
    """The fixed-size bitmap of the first column's values."""
    place = F.col(ids.columns[0]).bitwiseAND((1 << BITMAP_BITS) - 1)
    rows = (ids.select(F.shiftright(place, 6).alias("at"), F.expr("1L").alias("one"), place.bitwiseAND(63).cast("int").alias("bit"))
            .groupBy("at").agg(F.expr("bit_or(shiftleft(one, bit))").alias("bits")).toArrow())
    found = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    found[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return found


def _marked(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    place = ids & np.uint64((1 << BITMAP_BITS) - 1)
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def count_phrases(docs: DataFrame, sizes: list[int], seed: int, shard_bits: int, min_count: int,
                  words: np.ndarray, pairs: np.ndarray | None = None) -> DataFrame:
    """Stored phrases of (lang, text) rows that occur ``min_count`` times or more: lang, lead, ids, n.

    ``words`` and ``pairs`` are bitmaps of the frequent words and word pairs.
    """
    shared = docs.sparkSession.sparkContext.broadcast((words, pairs))

    def flush(held: dict[tuple[str, int], list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for (lang, size), grams in held.items():
            parts = CountingFilter.of(np.concatenate(grams)).shards(shard_bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(parts), pa.string()), pa.array([size] * len(parts), pa.int32()), pa.array([s for s, _ in parts], pa.int64()),
                 pa.array([f.to_bytes() for _, f in parts], pa.binary())], ["lang", "size", "shard", "filter"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, (words, pairs) = WordReader(seed), shared.value
        held, rows = defaultdict(list), 0
        for batch in batches:
            for lang, texts in _by_language(batch).items():
                for _, _, _, ids, piece in reader.read(texts):
                    common = _marked(words, ids)
                    linked = common[:-1] & common[1:] & (piece[:-1] == piece[1:])
                    if pairs is not None:
                        linked &= _marked(pairs, ids[:-1] ^ mix(ids[1:], 1))
                    for size in sizes:
                        if len(ids) < size:
                            continue
                        ends = len(ids) - size + 1
                        at = np.flatnonzero(np.logical_and.reduce([linked[k:k + ends] for k in range(size - 1)]))
                        held[lang, size].append(permute(np.stack([ids[at + k] for k in range(size)], axis=1)))
                        rows += len(at)
                    if rows >= FILTER_GRAMS:
                        yield from flush(held)
                        held, rows = defaultdict(list), 0
        yield from flush(held)

    def merge(table: pa.Table) -> pa.Table:
        merged = CountingFilter.merge([CountingFilter.from_bytes(f.as_py()) for f in table["filter"]])
        often = merged.counts >= min_count
        entries = merged.entries[often]
        flat = pa.array(np.ascontiguousarray(permute(entries)).view(np.int64).ravel())
        width = entries.shape[1]
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(entries), pa.string()),
                         "lead": pa.array(np.ascontiguousarray(entries[:, 0]).view(np.int64)),
                         "ids": pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, width), pa.int32()), flat),
                         "n": pa.array(merged.counts[often])})

    filters = docs.mapInArrow(count, "lang string, size int, shard long, filter binary")
    return reliable_checkpoint(filters.groupBy("lang", "size", "shard").applyInArrow(merge, "lang string, lead long, ids array<bigint>, n long"))


def _exact(count: Column | str) -> Column:
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(20,0)")


def score_phrases(grams: DataFrame, covered_percent: int) -> DataFrame:
    """Lang, ids, a, l, r and score of the phrases among ``grams`` (lang, ids, n) that no longer phrase covers."""
    phrases = grams.filter("size(ids) > 1").withColumnRenamed("n", "a")
    part = grams.select("lang", F.col("ids").alias("part"), "n")
    cuts = (phrases.select("*", F.explode(F.expr("sequence(1, size(ids) - 1)")).alias("k"))
            .select("lang", "ids", "a", "k", F.expr("slice(ids, 1, k)").alias("head"), F.expr("slice(ids, k + 1, size(ids) - k)").alias("rest"))
            .join(part.withColumnsRenamed({"part": "head", "n": "l"}), ["lang", "head"])
            .join(part.withColumnsRenamed({"part": "rest", "n": "r"}), ["lang", "rest"])
            .withColumn("score", F.expr("cast(a AS decimal(20,0)) * 2000000 div (cast(l AS decimal(20,0)) + r)")))
    scored = cuts.groupBy("lang", "ids", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "ids", "a", "cut.*")
    inner = F.expr("""explode(flatten(transform(sequence(2, size(ids) - 1), width ->
                      transform(sequence(1, size(ids) - width + 1), at -> slice(ids, at, width)))))""")
    longer = phrases.filter("size(ids) > 2").select("lang", "a", inner.alias("ids")).groupBy("lang", "ids").agg(F.max("a").alias("longer"))
    covered = F.coalesce(_exact("longer") * 100 >= _exact("a") * covered_percent, F.lit(False))
    return scored.join(longer, ["lang", "ids"], "left").filter(~covered).drop("longer", "k")


def find_phrases(docs: DataFrame, min_count: int = 30, max_words: int = 4, top: int = 2000, covered_percent: int = 80,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Words are lower-cased (A-Z) and end at blanks and at ``.,;:!?`` and line ends; no
    phrase goes on past one of the latter. A phrase has 2 to ``max_words`` words and
    occurs ``a`` times, at least ``min_count``. Cut in two at the place that gives the
    lowest score, the first of such places, its parts occur ``l`` and ``r`` times; the
    score is 2,000,000 * a / (l + r), rounded down. A phrase is left out if a longer one
    that holds it occurs at least ``covered_percent`` as often. ``n`` is the number of
    words of the language. Ranks follow score, then a (greatest first), then the
    phrase's bytes. Null languages count as ``und``, null texts as empty; repeated rows
    count each. No rows give no rows.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    words, seed = count_words(rows, min_count)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    shards = max((words.agg(F.sum("n")).first()[0] or 0) // SHARD_WORDS, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    words = words.filter("id IS NOT NULL")
    common, bits = bitmap(words.select("id")), (shards - 1).bit_length()
    pairs = count_phrases(rows, [2], seed, bits, min_count, common)
    grams = words.select("lang", F.array("id").alias("ids"), "n").unionByName(pairs.drop("lead"))
    if max_words > 2:
        longer = count_phrases(rows, list(range(3, max_words + 1)), seed, bits, min_count, common, bitmap(pairs.select("lead")))
        grams = grams.unionByName(longer.drop("lead"))
    kept = score_phrases(grams, covered_percent)
    named = (kept.select("lang", "ids", F.posexplode("ids").alias("at", "id")).join(words.select("lang", "id", "word"), ["lang", "id"])
             .groupBy("lang", "ids").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
             .select("lang", "ids", F.array_join("words.word", " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.join(named, ["lang", "ids"]).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
