"""Exact n-gram Jaccard join: which documents share most of their word shingles.

Prefix filtering under a global token order: two sets with a Jaccard similarity
of at least t share a token among the first ``n - ceil(t n) + 1`` of either set,
whatever the order is, if both sets use the same one. The first order puts rare
shingles first, by a corpus-wide count sketch, so boilerplate that thousands of
documents repeat hardly ever meets in a prefix. Pairs found that way must also
share prefix tokens under further orders before their whole sets are compared.

Copies with equal sets are one class before any pairing. Shingles in the
prefixes of many classes never yield pairs: their members are compared in blocks
that return only the links needed to connect them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starhouse.llm.components import connected_components
from starhouse.llm.row_keys import drop_by_key
from starhouse.llm.shingles import WordHasher, mix, shingle_sets
from starhouse.session import reliable_checkpoint

#: Counters of the frequency sketch: 8 MB in every task, whatever the corpus holds.
SKETCH_SLOTS = 1 << 21
SKETCH_BLOCK = 1 << 15
#: Bits of the filter that tells which documents are in some pair: 4 MB.
FILTER_BITS = 1 << 25
#: A shingle shared by more classes than this is handled in blocks of BLOCK_MEMBERS.
PAIRED_MEMBERS = 64
BLOCK_MEMBERS = 2048
#: Orders checked after the first one.
FURTHER_ORDERS = (1, 2)


def _prefix_length(n: int, percent: int) -> int:
    return n - ceil(percent * n / 100) + 1


def _rare_first(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The place of each shingle in the first order."""
    return (counts[hashes % np.uint64(SKETCH_SLOTS)].astype(np.uint64) << np.uint64(44)) | (mix(hashes) >> np.uint64(20))


def _frequency_sketch(docs: DataFrame, width: int) -> np.ndarray:
    """About how often shingles of each slot occur, over all documents.

    A task reports up to 255 for a slot: any order gives right results, so rough
    counts do.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, slots = WordHasher(), np.zeros(SKETCH_SLOTS, np.uint32)
        for batch in batches:
            for _, hashes in shingle_sets(batch.column("text"), hasher, width):
                np.add.at(slots, hashes % np.uint64(SKETCH_SLOTS), np.uint32(1))
        for block, counts in enumerate(np.minimum(slots, 255).astype(np.uint8).reshape(-1, SKETCH_BLOCK)):
            if counts.any():
                yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "counts": [counts.tobytes()]})

    def merge(table: pa.Table) -> pa.Table:
        total = np.zeros(SKETCH_BLOCK, np.uint64)
        for counts in table["counts"]:
            total += np.frombuffer(counts.as_buffer(), np.uint8)
        return pa.table({"block": table["block"][:1], "counts": [total.tobytes()]})

    parts = (docs.select("text").mapInArrow(count, "block int, counts binary")
             .groupBy("block").applyInArrow(merge, "block int, counts binary"))
    sketch = np.zeros((SKETCH_SLOTS // SKETCH_BLOCK, SKETCH_BLOCK), np.uint64)
    for row in parts.collect():  # at most one row per block: 16 MB in all
        sketch[row["block"]] = np.frombuffer(row["counts"], np.uint64)
    return np.minimum(sketch.ravel(), 2**20 - 1).astype(np.uint32)


def _signatures(docs: DataFrame, sketch, percent: int, width: int) -> DataFrame:
    """Per document: set size, set digest and the prefix under the rare-first order."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counts = WordHasher(), sketch.value
        for batch in batches:
            sizes, digests, prefixes = [], [], []
            for _, hashes in shingle_sets(batch.column("text"), hasher, width):
                sizes.append(len(hashes))
                digests.append(mix(hashes, 11).sum().tobytes() + mix(hashes, 12).sum().tobytes())
                if len(hashes):
                    keys = _rare_first(hashes, counts)
                    n = _prefix_length(len(hashes), percent)
                    hashes = hashes[keys <= np.partition(keys, n - 1)[n - 1]]
                prefixes.append(hashes.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(prefixes, pa.binary())], ["doc_id", "n_shingles", "digest", "prefix"])

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, digest binary, prefix binary")


def _explode_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
            prefixes = [np.frombuffer(x.as_py(), np.int64) for x in part.column("prefix")]
            lengths = [len(x) for x in prefixes]
            yield pa.RecordBatch.from_pydict({
                "token": np.concatenate(prefixes),
                "member": np.repeat(part.column("member").to_numpy(), lengths),
                "n": np.repeat(part.column("n").to_numpy(), lengths)})


def _meet(percent: int):
    """Read (token, n, member) in that order; give pairs for shared tokens, and the members of crowded ones.

    A token's rows are read one batch at a time and never held together beyond
    PAIRED_MEMBERS rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, crowded = None, None
        names = ["token", "member", "n"]

        def give(token, a, b):
            return pa.RecordBatch.from_pydict({"token": pa.array(token, pa.int64()), "a": pa.array(a, pa.int64()),
                                               "b": pa.array(b, pa.int64(), from_pandas=True)})

        def settle(token, member, n):
            pairs = []
            for step in range(1, PAIRED_MEMBERS):
                near = np.flatnonzero(token[step:] == token[:-step])
                if not len(near):
                    break
                near = near[(100 * n[near] >= percent * n[near + step]) & (member[near] != member[near + step])]
                x, y = member[near], member[near + step]
                pairs.append(np.stack([np.minimum(x, y), np.maximum(x, y)], axis=1))
            found = np.unique(np.concatenate(pairs), axis=0) if pairs else np.zeros((0, 2), np.int64)
            return pa.RecordBatch.from_pydict({"token": pa.nulls(len(found), pa.int64()), "a": found[:, 0].copy(),
                                               "b": found[:, 1].copy()})

        def all_batches():
            for batch in batches:
                yield [batch.column(c).to_numpy() for c in names]
            yield None

        for columns in all_batches():
            if columns is None:
                if rest is not None:
                    yield settle(*rest)
                return
            if rest is not None:
                columns = [np.concatenate(x) for x in zip(rest, columns, strict=True)]
            token, member, n = columns
            if not len(token):
                continue
            starts = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
            lengths = np.diff(np.concatenate([starts, [len(token)]]))
            big = lengths > PAIRED_MEMBERS
            if token[0] == crowded:
                big[0] = True
            mask = np.repeat(big, lengths)
            if mask.any():
                yield give(token[mask], member[mask], np.full(int(mask.sum()), None))
            crowded = token[-1] if big[-1] else None
            keep = ~mask
            last = starts[-1] if not big[-1] else len(token)
            keep[last:] = False
            yield settle(token[keep], member[keep], n[keep])
            rest = [x[last:] for x in columns]

    return run


def _only(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` whose doc_id is in ``ids``, and by chance a few others.

    The ids become a bitmap of fixed size, so no wide row has to be shuffled to be
    dropped.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).cast("long")
    parts = (ids.select(place.alias("place")).groupBy((F.col("place") / 32768).cast("int").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.col("place") % 32768).alias("bits")))
    bits = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for row in parts.collect():  # at most FILTER_BITS / 8 bytes
        bits[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def wanted(places: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in places:
            at = column.to_numpy()
            yield pa.array((shared.value[at // 32768, at % 32768 // 8] >> (at % 8).astype(np.uint8) & 1).astype(bool))

    return rows.filter("doc_id is not null").filter(wanted(place))


def _whole_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """(doc_id, hashes) of the documents in ``ids``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sets = [hashes.tobytes() for _, hashes in shingle_sets(batch.column("text"), hasher, width)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "hashes"])

    return _only(docs, ids).mapInArrow(collect, "doc_id long, hashes binary")


def _bounded(pairs: DataFrame, signed: DataFrame, ids: DataFrame, sketch, percent: int) -> DataFrame:
    """Pairs that can still be similar after comparing prefixes.

    A prefix holds all of a set's tokens up to its last place in the order, so a
    token of one prefix that the other lacks before its own last place is missing
    from the other set. Edits make rare shingles, which come first, so nearly all
    differences show here, at a fifth of the cost of whole sets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for n, m, x, y in zip(batch.column("n").to_pylist(), batch.column("m").to_pylist(), batch.column("x"), batch.column("y"),
                                  strict=True):
                x, y = (_rare_first(np.frombuffer(v.as_buffer(), np.uint64), sketch.value) for v in (x, y))
                most = min(n - (~np.isin(x[x <= y.max()], y)).sum(), m - (~np.isin(y[y <= x.max()], x)).sum())
                kept.append(bool(100 * most >= percent * (n + m - most)))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    prefixes = _only(signed.select("doc_id", "n_shingles", "prefix"), ids)
    return (pairs.join(prefixes.toDF("a", "n", "x"), "a").join(prefixes.toDF("b", "m", "y"), "b")
            .select("a", "b", "n", "m", "x", "y").mapInArrow(run, "a long, b long"))


def _share_prefixes(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets share a prefix token under each of the further orders."""
    for order in FURTHER_ORDERS:
        u, v = mix(x, order), mix(y, order)
        n, m = _prefix_length(len(x), percent), _prefix_length(len(y), percent)
        if not np.isin(np.partition(u, n - 1)[:n], np.partition(v, m - 1)[:m]).any():
            return False
    return True


def _verify(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True)) if _share_prefixes(x, y, percent) else 0
                linked.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly the members that similar pairs connect, at most one per member.

    Breadth-first: each member is compared once with those not reached yet.
    """
    sizes = np.array([len(s) for s in sets])
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    left = np.arange(len(sets))
    left_tokens, mark, links = tokens, np.zeros(int(tokens.max()) + 1, bool), []
    while len(left):
        queue, left = [left[0]], left[1:]
        left_tokens = left_tokens[sizes[queue[0]]:]
        while queue and len(left):
            at = queue.pop()
            mine = tokens[bounds[at]:bounds[at + 1]]
            mark[mine] = True
            both = np.add.reduceat(mark[left_tokens], np.cumsum(sizes[left]) - sizes[left], dtype=np.int64)
            mark[mine] = False
            near = 100 * both >= percent * (sizes[at] + sizes[left] - both)
            if near.any():
                links += [(int(ids[at]), int(ids[i])) for i in left[near]]
                queue += list(left[near])
                left_tokens = left_tokens[np.repeat(~near, sizes[left])]
                left = left[~near]
    return links


def _crowded_links(crowded: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among the members of shingles that many classes have in their prefixes."""
    blocks = crowded.groupBy("token").agg(F.ceil(F.count("*") / BLOCK_MEMBERS).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = (crowded.join(blocks, "token").withColumn("mine", mine)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("token", "doc_id", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j")))

    def link(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["hashes"]]
        found = spanning_links(table["doc_id"].to_numpy(), sets, percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return dealt.join(sets, "doc_id").groupBy("token", "i", "j").applyInArrow(link, "a long, b long")


def jaccard_components(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Groups of documents whose shingle sets are similar: doc_id, n_shingles, component_id.

    Two documents link when ``100 * |both| >= percent * |either|`` over their
    distinct ``width``-word shingles (a shorter text is one shingle).
    ``component_id`` is the smallest doc_id reachable by links, the document's own
    if it has none. Null, empty and blank texts have no shingles and link with
    nothing. Rows without doc_id link with nothing and get a null component. Rows
    with the same doc_id count as one document. Other columns of ``docs`` are
    ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketch = docs.sparkSession.sparkContext.broadcast(_frequency_sketch(docs, width))
    signed = reliable_checkpoint(_signatures(docs, sketch, percent, width))
    classes = (signed.filter("doc_id is not null and n_shingles > 0").groupBy("digest", F.col("n_shingles").alias("n"))
               .agg(F.min("doc_id").alias("member"), F.first("prefix").alias("prefix")))
    met = reliable_checkpoint(
        classes.select("member", "n", "prefix").mapInArrow(_explode_prefixes, "token long, member long, n long")
        .repartition("token").sortWithinPartitions("token", "n", "member").mapInArrow(_meet(percent), "token long, a long, b long"))
    met_pairs = met.filter("token is null").select("a", "b").distinct()
    crowded = met.filter("token is not null").select("token", F.col("a").alias("doc_id")).distinct()
    ends = F.explode(F.array("a", "b")).alias("doc_id")
    pairs = reliable_checkpoint(_bounded(met_pairs, signed, met_pairs.select(ends), sketch, percent))
    ids = pairs.select(ends).unionByName(crowded.select("doc_id"))
    sets = reliable_checkpoint(_whole_sets(docs, ids, width))
    links = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("hashes").alias("x")), "a")
             .join(sets.select(F.col("doc_id").alias("b"), F.col("hashes").alias("y")), "b")
             .select("a", "b", "x", "y").mapInArrow(_verify(percent), "a long, b long")
             .unionByName(_crowded_links(crowded, sets, percent)))
    found = connected_components(links)
    own = (classes.select("digest", F.col("n").alias("n_shingles"), "member")
           .join(found.withColumnRenamed("node", "member"), "member", "left")
           .select("digest", "n_shingles", F.coalesce("component", "member").alias("component")))
    return (signed.drop("prefix").join(own, ["digest", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))


def keep_one_per_group(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``docs`` without near duplicates: of each group of linked documents, the one with the smallest doc_id stays.

    All columns are kept. Documents without shingles stay. Rows without doc_id, or with
    one that other rows share, are compared as documents of their own; equal ones stay once.
    """
    return drop_by_key(docs, lambda rows: jaccard_components(rows, percent, width).filter("component_id != doc_id"))
