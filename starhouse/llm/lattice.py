"""Text likelihood over all subword segmentations, beside a word unigram baseline.

The pieces are those of an existing subword vocabulary. Their probabilities
combine its scores with how many distinct training words use them. A word's subword
probability is the sum over all its segmentations, found by the forward
recursion in log space. Words seen in training are one more way through the
lattice: an absolute discount on their counts leaves the rest of the probability
to the segmentations. A text is its words and one end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from starhouse.session import reliable_checkpoint

#: Words at least this share of all training tokens, 100,000 at most, are looked up in the tasks.
FREQUENT_SHARE = 1e-5
#: What each seen word's count gives up to the subword model.
DISCOUNT = 0.75
#: Weight of the vocabulary's own scores, in tokens.
PRIOR_TOKENS = 10_000
_CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_SLOT_BITS = 20


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-cased (A-Z) words of all texts in order, and the text of each; null texts have none."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    owner, words = pc.list_parent_indices(lists), lists.flatten()
    keep = pc.not_equal(words, "")
    return words.filter(keep), owner.filter(keep).to_numpy()


@dataclass
class Pieces:
    """Vocabulary pieces as bytes, a leading space standing for a word's beginning, with log probabilities."""

    texts: list[bytes]
    log_p: np.ndarray

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.texts))
        self._powers(_CHUNK_BYTES + 1)
        hashes = {}
        prefixes = set()
        for text, p in zip(self.texts, self.log_p, strict=True):
            value = 0
            for k, byte in enumerate(text):
                value = (value + int(_VALUES[byte]) * pow(_BASE, k, 2**64)) % 2**64
                prefixes.add(value)
            hashes[value] = np.logaddexp(hashes.get(value, -np.inf), p)
        self.keys = np.array(sorted(hashes), np.uint64)
        self.values = np.array([hashes[int(k)] for k in self.keys])
        self.begins = np.zeros(1 << _SLOT_BITS, bool)
        self.begins[self._slot(np.array(list(prefixes), np.uint64))] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def _powers(self, n: int) -> None:
        self.powers, self.inverse = (np.cumprod(np.append(np.uint64(1), np.full(n, b, np.uint64)), dtype=np.uint64)
                                     for b in (_BASE, pow(_BASE, -1, 2**64)))

    def word_log_p(self, words: pa.Array) -> np.ndarray:
        """Natural log of each word's probability, summed over all segmentations."""
        words = words.cast(pa.large_binary())
        bounds = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
        out, row = np.empty(len(words)), 0
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        while row < len(words):
            end = min(len(words), max(row + 1, int(np.searchsorted(bounds, bounds[row] + _CHUNK_BYTES // 2, "right")) - 1))
            out[row:end] = self._forward(data[bounds[row]:bounds[end]], np.diff(bounds[row:end + 1]))
            row = end
        return out

    def _forward(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Words lie in one array, each after a space; state i is the place before its byte i."""
        ends = np.cumsum(lengths + 1)
        starts = ends - lengths - 1
        marked = np.full(int(ends[-1]), 32, np.uint8)
        inside = np.ones(len(marked), bool)
        inside[starts] = False
        marked[inside] = data
        if len(marked) >= len(self.powers):
            self._powers(len(marked) + 1)
        sums = np.append(np.uint64(0), np.cumsum(_VALUES[marked] * self.powers[:len(marked)], dtype=np.uint64))
        last = np.repeat(ends, lengths + 1)
        live = np.arange(len(marked))
        arcs = []
        for length in range(1, self.longest + 1):
            live = live[live + length <= last[live]]
            hashes = (sums[live + length] - sums[live]) * self.inverse[live]
            known = self.begins[self._slot(hashes)]
            live, hashes = live[known], hashes[known]
            if not len(live):
                break
            at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
            hit = self.keys[at] == hashes
            arcs.append((live[hit], live[hit] + length, self.values[at[hit]]))
        source, target, p = (np.concatenate(x) for x in zip(*arcs, strict=True))
        # A state's place in its word orders the recursion: all arcs into place k come after those into k - 1.
        place = target - np.repeat(starts, lengths + 1)[target - 1]
        order = np.argsort(place * (len(marked) + 1) + target)
        source, target, p, place = source[order], target[order], p[order], place[order]
        total = np.full(len(marked) + 1, -np.inf)
        total[starts] = 0
        final = np.empty(len(lengths))
        steps = np.searchsorted(place, np.arange(1, int(lengths.max()) + 3))
        by_length = np.argsort(lengths, kind="stable")
        done = np.searchsorted(lengths[by_length], np.arange(int(lengths.max()) + 2))
        for k in range(int(lengths.max()) + 1):
            a, b = steps[k], steps[k + 1]
            first = np.flatnonzero(np.append(True, target[a + 1:b] != target[a:b - 1]))
            into = np.logaddexp.reduceat(total[source[a:b]] + p[a:b], first)
            where = target[a:b][first]
            words = by_length[done[k]:done[k + 1]]  # these end here; the next word begins at the same state
            final[words] = into[np.searchsorted(where, ends[words])]
            longer = ~np.isin(where, ends[words])
            total[where[longer]] = into[longer]
        return final


@dataclass
class TextModel:
    """Learned counts: the table of training words stays on the cluster, the frequent ones come along."""

    words: DataFrame
    frequent: pa.Table
    tokens: int
    distinct: int
    ends: int
    pieces: Pieces
    end_log_p: float

    @property
    def backoff(self) -> float:
        """The share of probability that the segmentations get."""
        return DISCOUNT * self.distinct / self.tokens if self.tokens else 1.0


def train(docs: DataFrame, vocabulary_path: str) -> TextModel:
    """Count the words of all ``docs`` (text) and the vocabulary pieces they use."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, _ = split_words(batch.column("text"))
            found = pc.value_counts(words)
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])

    texts = docs.select(F.col("text").cast("string").alias("text"))
    words = reliable_checkpoint(texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))
    ends = docs.count()
    seen = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    tokens, distinct = seen[1] + ends, seen[0] + (ends > 0)
    frequent = words.filter(F.col("n") >= FREQUENT_SHARE * tokens).toArrow()

    with open(vocabulary_path, "rb") as file:
        proto = file.read()

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=proto)
        total = np.zeros(processor.vocab_size(), np.int64)
        for batch in batches:
            ids = processor.encode(batch.column("word").to_pylist(), num_threads=1)
            flat = np.fromiter((i for x in ids for i in x), np.int64)
            total += np.bincount(flat, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

    used = words.mapInArrow(segment, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    processor = sentencepiece.SentencePieceProcessor(model_proto=proto)
    counts = np.zeros(processor.vocab_size())
    for piece, n in used:  # at most one row per vocabulary piece
        counts[piece] = n
    texts_of, chosen = [], []
    for i in range(len(counts)):
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            texts_of.append(bytes([int(piece[3:5], 16)]))
        elif processor.is_control(i) or processor.is_unknown(i) or "▁" in piece[1:]:
            continue
        else:
            texts_of.append(piece.replace("▁", " ").encode())
        chosen.append(i)
    texts_of.append(b" ")  # a word's beginning can always stand alone
    chosen.append(chosen[0])
    # Scores of merge vocabularies are negative ranks, so their share falls as 1 / rank; true log
    # probabilities are far above -50.
    scores = np.array([processor.get_score(i) for i in chosen])
    prior = np.exp(scores - scores.max()) if scores.min() > -50 else 1 / (50 - scores)
    weight = counts[chosen] + PRIOR_TOKENS * prior / prior.sum()
    weight[-1] = PRIOR_TOKENS / len(weight)
    total = weight.sum() + ends + 1
    closing = (ends + 1 + weight[[t.startswith(b" ") for t in texts_of]].sum()) / total  # what may follow a word
    return TextModel(words, frequent, tokens, distinct, ends, Pieces(texts_of, np.log(weight / total)),
                     log((ends + 1) / total / closing))


def score(docs: DataFrame, model: TextModel) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, n_known, train_tokens, base_score and score, both log10.

    Tokens are the text's lower-cased words and one end. ``base_score`` adds
    log10((c + 0.5) / (N + 0.5 (V + 1))) over them; ``score`` is the model's.
    A null or empty text is its end token alone. Rows stay apart even if they repeat
    or have no doc_id; other columns are ignored. Frequent words are looked up in
    the tasks, all others by a join with the training words.
    """
    spread = model.tokens + 0.5 * (model.distinct + 1)
    tokens, backoff = max(1, model.tokens), model.backoff
    end_p = max(0.0, model.ends - DISCOUNT) / tokens + backoff * exp(model.end_log_p)
    facts = (model.frequent, model.pieces, log10(end_p), model.ends)
    shared = docs.sparkSession.sparkContext.broadcast(facts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, pieces, end_score, ends = shared.value
        usual = frequent["word"].combine_chunks() if frequent.num_rows else pa.array([], pa.string())
        base = np.append(np.log10((frequent["n"].to_numpy() + 0.5) / spread), 0.0)
        seen = np.append((frequent["n"].to_numpy() - DISCOUNT) / tokens, 1.0)
        row = TaskContext.get().partitionId() << 33
        for whole in batches:
            for batch in (whole.slice(at, 1500) for at in range(0, whole.num_rows, 1500)):
                words, owner = split_words(batch.column("text"))
                coded = pc.dictionary_encode(words)
                if isinstance(coded, pa.ChunkedArray):
                    coded = coded.combine_chunks()
                index = coded.indices.to_numpy(zero_copy_only=False)
                place = pc.index_in(coded.dictionary, usual).fill_null(-1).to_numpy(zero_copy_only=False)
                n, size = np.bincount(owner, minlength=batch.num_rows), batch.num_rows
                known = place[index] >= 0
                subword = pieces.word_log_p(coded.dictionary) if len(index) else np.zeros(0)
                whole_p = np.log10(seen[place] + backoff * np.exp(subword))[index] if len(index) else np.zeros(0)
                rows = row + np.arange(size)
                row += size
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows), pc.binary_join_element_wise(" ", pa.array(rows).cast(pa.string()), ""), pa.nulls(size, pa.int32()),
                     pa.nulls(size, pa.float64()), pa.StructArray.from_arrays(
                         [batch.column("doc_id"), pa.array(n + 1), pa.array(np.bincount(owner[known], minlength=size) + (ends > 0)),
                          pa.array(np.bincount(owner, base[place[index]] * known, size) + log10((ends + 0.5) / spread)),
                          pa.array(np.bincount(owner, whole_p * known, size) + end_score)],
                         ["doc_id", "n_tokens", "n_known", "base", "score"])], ["row", "word", "n", "subword", "doc"])
                rare, times = np.unique(owner[~known] * np.int64(len(coded.dictionary)) + index[~known], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[rare // max(1, len(coded.dictionary))]), coded.dictionary.take(pa.array(rare % max(1, len(coded.dictionary)))),
                     pa.array(times, pa.int32()), pa.array(subword[rare % max(1, len(coded.dictionary))]),
                     pa.nulls(len(rare), pa.struct([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                                                    ("base", pa.float64()), ("score", pa.float64())]))], ["row", "word", "n", "subword", "doc"])

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "row long, word string, n int, subword double, doc struct<doc_id: long, n_tokens: long, n_known: long, base: double, score: double>")
    counts = model.words.withColumnRenamed("n", "c")
    rare = F.col("n") * F.log10((F.coalesce("c", F.lit(0)) + 0.5) / spread)
    model_p = F.when(F.col("c") > 0, F.log10((F.col("c") - DISCOUNT) / tokens + backoff * F.exp("subword"))).otherwise(
        F.col("subword") / log(10) + log10(backoff))
    return (found.join(counts, "word", "left").groupBy("row")
            .agg(F.max("doc").alias("doc"), F.sum(rare).alias("rare"), F.sum(F.col("n") * model_p).alias("rare_score"), F.sum(F.when(F.col("c") > 0, F.col("n"))).alias("known"))
            .select("doc.doc_id", "doc.n_tokens", (F.col("doc.n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
                    F.lit(model.tokens).cast("long").alias("train_tokens"),
                    (F.col("doc.base") + F.coalesce("rare", F.lit(0.0))).alias("base_score"), (F.col("doc.score") + F.coalesce("rare_score", F.lit(0.0))).alias("score")))
