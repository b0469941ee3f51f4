"""Byte-level BPE encoding and decoding by replaying merges over all words at once.

Texts are split by the vocabulary's pattern on the JVM. The distinct words of a
block of documents, without those that blocks just before it had, are encoded together: an inverted index leads from each
mergeable pair of tokens to its positions in all words, merges are applied in
rank order to all their positions, and only the pairs beside a merged position
are looked up again. Documents take the ids of their words from that result.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

#: The split pattern of the rank files, for java.util.regex: (?U) gives \s its Unicode meaning,
#: and ++ only saves backtracking.
SPLIT_PATTERN = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"
#: Bytes of text whose words are encoded together.
BLOCK_BYTES = 4_000_000
#: Distinct words whose ids a task keeps for its next block.
KEPT_WORDS = 200_000
_NONE = np.int64(1 << 40)


@dataclass
class Vocabulary:
    """Byte strings by id; an id is also the rank of the merge that makes it."""

    tokens: list[bytes]

    def __post_init__(self) -> None:
        self.ids = {t: i for i, t in enumerate(self.tokens) if t}
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        pairs = [(self.ids[t[:k]] << 32 | self.ids[t[k:]], i) for t, i in self.ids.items() for k in range(1, len(t))
                 if t[:k] in self.ids and t[k:] in self.ids]
        pairs.sort()
        self.pairs, self.merged = np.array([p for p, _ in pairs] + [_NONE << 22]), np.array([i for _, i in pairs] + [_NONE])
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(self.tokens), np.uint8)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge of each pair, or _NONE."""
        keys = left << 32 | right
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.merged[at], _NONE)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file: one base64 byte string and its rank per line. Ranks may have gaps."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    return Vocabulary([ranks.get(i, b"") for i in range(max(ranks) + 1)])


def encode_word(word: bytes, vocabulary: Vocabulary) -> list[int]:
    """One word by itself: the lowest rank merges first, the leftmost of equal ones."""
    ids, prev, after = [int(vocabulary.byte_ids[b]) for b in word], list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
    texts = [bytes([b]) for b in word]
    heap: list[tuple[int, int, bytes]] = []

    def offer(i: int) -> None:
        if i >= 0 and after[i] < len(word):
            both = texts[i] + texts[after[i]]
            if both in vocabulary.ids:
                heapq.heappush(heap, (vocabulary.ids[both], i, both))

    for i in range(len(word)):
        offer(i)
    while heap:
        rank, i, both = heapq.heappop(heap)
        if ids[i] < 0 or after[i] >= len(word) or texts[i] + texts[after[i]] != both:
            continue
        j = after[i]
        ids[i], texts[i], ids[j], after[i] = rank, both, -1, after[j]
        if after[i] < len(word):
            prev[after[i]] = i
        offer(i)
        offer(prev[i])
    return [t for t in ids if t >= 0]


def replay_merges(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words, one after another, and the offsets of each word's ids."""
    lengths = np.array([len(w) for w in words], np.int64)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    owner = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    n = int(bounds[-1])
    ids = np.append(vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)], -1)
    prev, after = np.arange(-1, n, dtype=np.int32), np.arange(1, n + 2, dtype=np.int32)
    filled = lengths > 0
    prev[bounds[:-1][filled]] = -1
    after[bounds[1:][filled] - 1] = n  # position n stands for the end of every word
    ranks = np.full(n + 1, _NONE)
    inner = np.flatnonzero(after[:n] < n)
    ranks[inner] = vocabulary.rank(ids[inner], ids[after[inner]])
    alone = np.zeros(len(words), bool)  # words whose merges depend on each other's order inside one rank

    index, heap = defaultdict(list), []

    def enter(positions: np.ndarray) -> None:
        found = ranks[positions]
        positions, found = positions[found < _NONE], found[found < _NONE]
        order = np.argsort(found, kind="stable")
        positions, found = positions[order], found[order]
        starts = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else []
        for rank, part in zip(found[starts].tolist(), np.split(positions, starts[1:]), strict=True) if len(found) else ():
            if rank not in index:
                heapq.heappush(heap, rank)
            index[rank].append(part)

    enter(inner)
    while heap:
        rank = heapq.heappop(heap)
        at = index.pop(rank)
        at = np.unique(np.concatenate(at)) if len(at) > 1 else at[0]
        at = at[(ranks[at] == rank) & ~alone[owner[at]]]
        clash = ranks[after[at]] == rank
        if clash.any():
            alone[owner[at[clash]]] = True
            at = at[~alone[owner[at]]]
        if not len(at):
            continue
        right = after[at]
        follower = after[right]
        ids[at], ids[right], ranks[right], after[at] = rank, -1, _NONE, follower
        prev[follower] = at
        ranks[at] = np.where(follower < n, vocabulary.rank(ids[at], ids[follower]), _NONE)
        before = prev[at]
        before = before[before >= 0]
        ranks[before] = vocabulary.rank(ids[before], ids[after[before]])
        touched = np.concatenate([at, before])
        alone[owner[touched[ranks[touched] < rank]]] = True
        enter(touched)

    whole = [vocabulary.ids.get(w, -1) for w in words]
    single = np.array(whole, np.int64) >= 0
    redo = np.flatnonzero(alone & ~single)
    ids = ids[:n]
    keep = (ids >= 0) & ~(single | alone)[owner]
    counts = np.bincount(owner[keep], minlength=len(words))
    patches = {int(i): np.array(encode_word(words[i], vocabulary), np.int64) for i in redo}
    counts[single] = 1
    counts[redo] = [len(patches[int(i)]) for i in redo]
    offsets = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(offsets[-1], np.uint32)
    plain = np.ones(len(out), bool)
    plain[offsets[:-1][single]] = False
    out[offsets[:-1][single]] = np.array(whole)[single]
    for i, found in patches.items():
        out[offsets[i]:offsets[i + 1]] = found
        plain[offsets[i]:offsets[i + 1]] = False
    out[plain] = ids[keep]
    return out, offsets


def _gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of data one after another, and where each begins and ends."""
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return data[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)], ends


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = np.ascontiguousarray(bounds * data.itemsize, np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


class WordEncoder:
    """Encodes words block by block and keeps the ids of the words met last, so that blocks share them."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.ids, self.bounds = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after another, and the offsets of each word's ids."""
        if len(self.places) > KEPT_WORDS:
            self._forget()
        block, places, known = pc.dictionary_encode(words), self.places, len(self.places)
        distinct = block.dictionary.cast(pa.binary()).to_pylist()
        at = np.array([places.setdefault(w, len(places)) for w in distinct], np.int64)
        ids, offsets = replay_merges([w for w, i in zip(distinct, at.tolist(), strict=True) if i >= known], self.vocabulary)
        self.ids, self.bounds = np.append(self.ids, ids), np.append(self.bounds, self.bounds[-1] + offsets[1:])
        use = at[block.indices.to_numpy(zero_copy_only=False)]
        return _gather(self.ids, self.bounds[use], np.diff(self.bounds)[use])


def encode_texts(split: pa.ListArray, encoder: WordEncoder) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts given as lists of words, in parts of about BLOCK_BYTES: their ids, and the offsets of each text's ids."""
    bounds, words = split.offsets.to_numpy().astype(np.int64), split.values
    at = np.frombuffer(words.buffers()[1], np.int32)[words.offset + bounds] if len(words) else bounds
    row = 0
    while row < len(split):
        end = min(len(split), max(row + 1, int(np.searchsorted(at, at[row] + BLOCK_BYTES, "right")) - 1))
        ids, ends = encoder.encode(words.slice(bounds[row], bounds[end] - bounds[row]))
        yield ids, ends[bounds[row:end + 1] - bounds[row]]
        row = end


def decode_ids(ids: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary) -> pa.Array:
    """The bytes that ids stand for, as one value for each stretch between two bounds."""
    data, ends = _gather(vocabulary.data, vocabulary.starts[ids], vocabulary.lengths[ids])
    return _binary(data, ends[bounds]).cast(pa.binary())


def split_words(text: Column | str) -> Column:
    """The words of a text by the vocabulary's pattern; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.coalesce(text.cast("string"), F.lit("")), F.lit(SPLIT_PATTERN), F.lit(0))


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", into: str = "token_ids",
           decoded: str | None = None) -> DataFrame:
    """``docs`` with ``text`` replaced by its token ids as binary: little-endian unsigned 32-bit integers.

    ``decoded`` names a further column for the bytes that these ids stand for, made in
    the same pass. Special tokens are never made: their spelling in a text is ordinary
    text. Null and empty texts give empty ids. Rows are independent, so repeated rows
    and null keys need no care. Columns named like the new ones are replaced, all
    others stay. The vocabulary is broadcast, its size is fixed.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = [into] + ([decoded] if decoded else [])

    @F.arrow_udf("struct<ids: binary, bytes: binary>" if decoded else "struct<ids: binary>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(shared.value)
        for split in batches:
            for ids, bounds in encode_texts(split, encoder):
                columns = [_binary(ids, bounds).cast(pa.binary())]
                if decoded:
                    columns.append(decode_ids(ids, bounds, shared.value))
                yield pa.StructArray.from_arrays(columns, ["ids", "bytes"][:len(columns)])

    others = [docs[f"`{c}`"] for c in docs.columns if c not in (text, *names)]
    both = "_both"
    while both in docs.columns:
        both += "_"
    return docs.select(*others, run(split_words(docs[text])).alias(both)).select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in (text, *names)],
        *[F.col(f"{both}.{field}").alias(name) for field, name in zip(("ids", "bytes"), names, strict=False)])


def decode(docs: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that ``ids`` stand for, as binary; null ids give empty bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            v = shared.value
            column = column.fill_null(b"").cast(pa.large_binary())
            bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] // 4
            data = np.frombuffer(column.buffers()[2] or b"", np.uint32)
            row = 0
            while row < len(column):
                end = min(len(column), max(row + 1, int(np.searchsorted(bounds, bounds[row] + BLOCK_BYTES // 4, "right")) - 1))
                yield decode_ids(data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row], v)
                row = end

    return docs.withColumn(into, run(docs[ids]))
