"""Approximate nearest neighbours by cosine: an NN-descent graph and greedy search on it.

The graph starts from rough neighbours found inside small random cells. Each round
then joins the neighbours of a share of the nodes with one another, since a neighbour of a
neighbour is likely to be one too. How many rounds it takes depends on the number of
vectors and on their structure, so the graph is compared with the exact neighbours of
a sample and grows until it holds enough of them. A query starts at its own node and
goes on from the best nodes it has seen until all of those have been visited.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import BinaryType

from starhouse.session import reliable_checkpoint

#: Neighbours kept for each node, more if a search wants more; as many are joined in either direction.
NEIGHBOURS = 32
#: Vectors in one of the cells that the graph starts from; smaller tables have at least so many cells, of 64 vectors or more.
CELL_VECTORS = 4096
FEWEST_CELLS = 16
#: Divisions into cells that one step adds.
CELL_ROUNDS = 8
#: Centres that a vector is compared with at once; more cells take a combination of centres.
CENTRE_BITS = 10
#: Nearest members that a node learns of in one joined neighbourhood.
LEARNED = 12
#: One of so many nodes, others in each round, has its neighbours joined; this bounds what a round shuffles.
JOINED_SHARE = 4
#: Neighbourhoods joined at a time, to bound memory.
JOINED_ROWS = 512
#: The graph grows until it holds this share of the sample's nearest neighbours.
WANTED_RECALL = 0.95
SAMPLED = 512
#: A descent round that raises the recall by less is followed by new, larger cells.
LEAST_GAIN = 0.05
#: Nodes that a query keeps, and the best of them that it visits.
BEAM = 64
VISITED = 24
_ROW = np.dtype([("id", "<i8"), ("sim", "<f4")])
_LISTS = "id long, near binary"


@dataclass
class Graph:
    """vectors: id, unit (float16 bytes); near: id, neighbours; members: id, vec_id and embedding of equal vectors."""

    vectors: DataFrame
    near: DataFrame
    members: DataFrame


def _units(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long binary values as rows of float32."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float16).reshape(len(column), -1).astype(np.float32)


def _best(ids: np.ndarray, sims: np.ndarray, k: int) -> bytes:
    """The k most similar distinct ids, nearest first."""
    order = np.lexsort((ids, -sims))
    _, first = np.unique(ids[order], return_index=True)
    order = order[np.sort(first)[:k]]
    out = np.empty(len(order), _ROW)
    out["id"], out["sim"] = ids[order], sims[order]
    return out.tobytes()


def _join_all(ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[bytes]:
    """For every row its k nearest others of the same set."""
    k = min(k, len(ids) - 1)
    for at in range(0, len(ids), 512):
        sims = vectors[at:at + 512] @ vectors.T
        sims[np.arange(len(sims)), np.arange(at, at + len(sims))] = -2
        near = np.argpartition(-sims, k - 1, axis=1)[:, :k]
        out = np.empty(near.shape, _ROW)
        out["id"], out["sim"] = ids[near], np.take_along_axis(sims, near, 1)
        yield from (row.tobytes() for row in out)


def _merge(lists: DataFrame, k: int) -> DataFrame:
    """Join the lists of each id into its k best."""

    @F.arrow_udf("binary")
    def merge(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            out = []
            for parts in column.to_pylist():
                rows = np.frombuffer(b"".join(parts), _ROW)
                out.append(_best(rows["id"], rows["sim"], k))
            yield pa.array(out, pa.binary())

    return lists.groupBy("id").agg(F.collect_list("near").alias("parts")).select("id", merge("parts").alias("near"))


def _sample(vectors: DataFrame, n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and units of n vectors, the same ones for the same seed."""
    rows = vectors.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(n).toArrow()
    return rows["id"].to_numpy(), _matrix(rows["unit"])


def _in_cells(vectors: DataFrame, count: int, size: int, first: int, k: int) -> DataFrame:
    """The k nearest neighbours inside cells of about ``size`` vectors, for CELL_ROUNDS divisions numbered from ``first``.

    A cell holds the vectors that are nearest to one of some sampled vectors, so
    dense regions have more cells. One more division is purely random: it links
    every vector with some others, whatever the cells are.
    """
    bits = max(0, round(log2(max(1, count) / size)))
    levels = max(1, -(-bits // CENTRE_BITS))
    widths = [1 << (bits + level) // levels for level in range(levels)] if bits else []
    rounds = CELL_ROUNDS if bits else 0
    centres = _sample(vectors, rounds * sum(widths), first)[1] if bits else None
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            units, at = _matrix(batch.column("unit")), 0
            cells = [np.full(len(units), -1 - first, np.int64)]
            for number in range(first, first + rounds):
                cell = np.full(len(units), number, np.int64)
                for width in widths:
                    cell = cell * width + (units @ shared.value[at:at + width].T).argmax(axis=1)
                    at += width
                cells.append(cell)
            for cell in cells:
                yield pa.RecordBatch.from_arrays([pa.array(cell), batch.column("id"), batch.column("unit")], ["cell", "id", "unit"])

    placed = vectors.mapInArrow(place, "cell long, id long, unit binary")
    parts = placed.groupBy("cell").agg(F.ceil(F.count("*") / (2 * size)).alias("parts")).filter("parts > 1")
    split = F.when(F.col("parts").isNotNull(), F.pmod(F.xxhash64("id", "cell"), F.col("parts"))).otherwise(0)

    def search_cell(table: pa.Table) -> pa.Table:
        if table.num_rows < 2:
            return pa.table({"id": pa.array([], pa.int64()), "near": pa.array([], pa.binary())})
        near = list(_join_all(table["id"].to_numpy(), _matrix(table["unit"]), k))
        return pa.table({"id": table["id"], "near": pa.array(near, pa.binary())})

    return (placed.join(parts, "cell", "left").withColumn("part", split).select("cell", "part", "id", "unit")
            .groupBy("cell", "part").applyInArrow(search_cell, _LISTS))


def _edges(near: DataFrame, k: int) -> DataFrame:
    """(id, to) for the k nearest neighbours of every node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(x, _ROW)["id"][:k] for x in batch.column("near").to_pylist()]
            if found:
                ids = np.repeat(batch.column("id").to_numpy(), [len(x) for x in found])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(found))], ["id", "to"])

    return near.mapInArrow(run, "id long, to long")


def _descend(vectors: DataFrame, near: DataFrame, k: int, learned: int, number: int) -> DataFrame:
    """Lists found by joining a share of the nodes with their neighbours, at most k in either direction.

    A node learns of a member only if that is nearer than the last of its own k neighbours.
    """
    chosen = F.pmod(F.xxhash64("id", F.lit(number)), F.lit(JOINED_SHARE)) == 0
    forward = _edges(near.filter(chosen), k)
    backward = (_edges(near, k).toDF("to", "id").select("id", "to").filter(chosen)
                .withColumn("place", F.row_number().over(Window.partitionBy("id").orderBy(F.xxhash64("to", "id"), "to")))
                .filter(F.col("place") <= k).drop("place"))
    around = forward.unionByName(backward).unionByName(vectors.filter(chosen).select("id", F.col("id").alias("to"))).distinct()

    @F.arrow_udf("float")
    def last(lists: pa.Array) -> pa.Array:
        rows = [np.frombuffer(x, _ROW)["sim"] for x in lists.to_pylist()]
        return pa.array([x[-1] if len(x) == k else -2 for x in rows], pa.float32())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, JOINED_ROWS) for at in range(0, batch.num_rows, JOINED_ROWS)):
                members = part.column("members")
                ends = np.cumsum(members.value_lengths().to_numpy())
                to, units, far = members.flatten().flatten()
                to, units, far = to.to_numpy(), _matrix(units), far.to_numpy()
                ids, found = [], []
                for start, end in zip(np.concatenate([[0], ends[:-1]]), ends, strict=True):
                    if end - start < 2:
                        continue
                    sims = units[start:end] @ units[start:end].T
                    np.fill_diagonal(sims, -2)
                    best = np.argpartition(-sims, min(learned, end - start - 1) - 1, axis=1)[:, :learned]
                    rows = np.empty(best.shape, _ROW)
                    rows["id"], rows["sim"] = to[start:end][best], np.take_along_axis(sims, best, 1)
                    wanted = rows["sim"] > far[start:end, None]
                    some = np.flatnonzero(wanted.any(axis=1))
                    ids.append(to[start:end][some])
                    found += [rows[i][wanted[i]].tobytes() for i in some]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids) if ids else [], pa.int64()), pa.array(found, pa.binary())],
                                                 ["id", "near"])

    reached = vectors.join(near.select("id", last("near").alias("far")), "id").withColumnRenamed("id", "to")
    return (around.join(reached, "to").groupBy("id").agg(F.collect_list(F.struct("to", "unit", "far")).alias("members"))
            .select("members").mapInArrow(run, _LISTS))


def _nearest_of_sample(vectors: DataFrame, k: int) -> dict[int, float]:
    """For some ids the similarity of their k-th nearest other vector, from all vectors."""
    ids, units = _sample(vectors, SAMPLED, -1)
    shared = vectors.sparkSession.sparkContext.broadcast((ids, units))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, units = shared.value
        best = np.full((len(ids), k), -2, np.float32)
        for batch in batches:
            for part in (batch.slice(at, 4096) for at in range(0, batch.num_rows, 4096)):
                sims = units @ _matrix(part.column("unit")).T
                sims[ids[:, None] == part.column("id").to_numpy()] = -2
                best = -np.partition(-np.concatenate([best, sims], axis=1), k - 1, axis=1)[:, :k]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, k)), pa.array(best.ravel())], ["id", "sim"])

    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("sim")))
    rows = vectors.mapInArrow(run, "id long, sim float").withColumn("place", place).filter(F.col("place") == k)
    return {r["id"]: r["sim"] for r in rows.collect()}  # SAMPLED rows


def _recall(near: DataFrame, nearest: dict[int, float], k: int) -> float:
    """The share of the sample's k nearest neighbours that their lists hold; equally near ones count alike."""
    rows = near.filter(F.col("id").isin(list(nearest))).collect()
    found = sum(int((np.frombuffer(r["near"], _ROW)["sim"][:k] >= nearest[r["id"]] - 1e-5).sum()) for r in rows)
    return found / (k * len(nearest))


def _grow(vectors: DataFrame, k: int) -> DataFrame:
    """The neighbours of every node, with WANTED_RECALL of the k nearest ones."""
    count, width = vectors.count(), max(NEIGHBOURS, k + LEARNED)
    size = min(CELL_VECTORS, max(64, count // FEWEST_CELLS))
    near = reliable_checkpoint(_merge(_in_cells(vectors, count, size, 0, width), width))
    k = min(k, count - 1)
    if k < 1:
        return near
    nearest, divisions = _nearest_of_sample(vectors, k), CELL_ROUNDS
    recall, gain, rounds = _recall(near, nearest, k), 1.0, 0
    while not rounds or recall < WANTED_RECALL:
        if gain >= LEAST_GAIN:
            found = _descend(vectors, near, width, max(LEARNED, k), rounds)
            rounds += 1
        else:
            size = min(2 * size, CELL_VECTORS)
            found = _in_cells(vectors, count, size, divisions, width)
            divisions += CELL_ROUNDS
        near = reliable_checkpoint(_merge(near.unionByName(found), width))
        before, recall = recall, _recall(near, nearest, k)
        gain = recall - before if gain >= LEAST_GAIN else 1.0
    return near


def build_graph(vectors: DataFrame, k: int = 5) -> Graph:
    """Index all usable rows of ``vectors`` (vec_id, embedding) for searches of up to ``k`` neighbours.

    Rows without vec_id and vectors that are null, zero or have a null or non-finite
    component take no part, nor do vectors of another length than most. Equal
    vectors are one node that stands for its k + 1 smallest vec_ids.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(F.col("vec_id").isNotNull() & fine & F.exists("embedding", lambda x: x != 0)).distinct()
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("embedding") == (usual["n"] if usual else 0))
    nodes = rows.groupBy("embedding").agg(F.min("vec_id").alias("id"))
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    members = reliable_checkpoint(rows.withColumn("place", place).filter(F.col("place") <= k + 1).drop("place")
                                  .join(nodes, "embedding").select("id", "vec_id", "embedding"))

    @F.arrow_udf("binary")
    def unit(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([x.tobytes() for x in _units(column).astype(np.float16)] if len(column) else [], pa.binary())

    units = reliable_checkpoint(members.filter("id = vec_id").dropDuplicates(["id"]).select("id", unit("embedding").alias("unit")))
    return Graph(units, _grow(units, k), members)


@F.arrow_udf(BinaryType())
def _next_nodes(near: pa.Array, visited: pa.Array) -> pa.Array:
    """Of each query's VISITED best nodes those it has not visited yet."""
    out = []
    for best, seen in zip(near.to_pylist(), visited.to_pylist(), strict=True):
        ids = np.frombuffer(best, _ROW)["id"][:VISITED]
        out.append(ids[~np.isin(ids, np.frombuffer(seen, np.int64))].tobytes())
    return pa.array(out, pa.binary())


def _hop(graph: Graph, beams: DataFrame, width: int) -> DataFrame:
    """Visit the next nodes of each query and keep the ``width`` best of all it has seen."""

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(x, np.int64) for x in batch.column("next").to_pylist()]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("id").to_numpy(), [len(x) for x in found])),
                                                  pa.array(np.concatenate(found))], ["query", "id"])

    lists = (beams.select("id", "next").mapInArrow(steps, "query long, id long").join(graph.near, "id")
             .select(F.col("query").alias("id"), "near"))
    seen = _edges(lists, width).filter("id != to").distinct()

    @F.arrow_udf("binary")
    def compare(ids: pa.Array, units: pa.Array, wanted: pa.Array) -> pa.Array:
        out = np.empty(len(ids), _ROW)
        out["id"], out["sim"] = ids.to_numpy(), (_matrix(units) * _matrix(wanted)).sum(axis=1) if len(ids) else 0
        return pa.array([x.tobytes() for x in out], pa.binary())

    wanted = graph.vectors.select("id", F.col("unit").alias("wanted")).join(beams.select("id"), "id", "left_semi")
    scored = (seen.join(graph.vectors.withColumnRenamed("id", "to"), "to").join(wanted, "id")
              .select("id", compare("to", "unit", "wanted").alias("near")))
    return (_merge(beams.select("id", "near").unionByName(scored), width)
            .join(beams.select("id", F.concat("visited", "next").alias("visited")), "id")
            .withColumn("next", _next_nodes("near", "visited")))


def search(graph: Graph, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k nearest indexed vectors of each query but itself: query_id, rank, vec_id, score.

    ``queries`` has vec_id and embedding of indexed rows; rows that take no part in
    the graph have no result, repeated ones count once. ``score`` is the cosine of
    the original vectors in double precision; ties go to the smaller vec_id. With
    fewer than k candidates all are returned.
    """
    nodes = graph.members.filter("id = vec_id").dropDuplicates(["id"]).select("id", "embedding")
    asked = reliable_checkpoint(
        queries.select(F.col("vec_id").cast("long").alias("query_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        .filter("query_id is not null").distinct().join(nodes, "embedding").select("id", "query_id"))
    own, width = asked.select("id").distinct(), max(BEAM, 2 * k)
    none = F.lit(b"")
    beams = reliable_checkpoint(graph.near.join(own, "id", "left_semi").withColumn("visited", none)
                                .withColumn("next", _next_nodes("near", "visited")))
    done = []
    while not beams.isEmpty():
        beams = reliable_checkpoint(_hop(graph, beams, width))
        done.append(beams.filter(F.col("next") == none).select("id", "near"))
        beams = beams.filter(F.col("next") != none)

    @F.arrow_udf("double")
    def cosine(x: pa.Array, y: pa.Array) -> pa.Array:
        a, b = (v.flatten().to_numpy(zero_copy_only=False).reshape(len(v), -1) if len(v) else np.zeros((0, 1)) for v in (x, y))
        a, b = (v / np.abs(v).max(axis=1, keepdims=True) for v in (a, b))
        return pa.array((a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1)))

    found = own.withColumn("to", F.col("id"))
    for lists in done:
        found = found.unionByName(_edges(lists, width))

    def ranked(rows: DataFrame, key: str, most: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(key).orderBy(F.desc("score"), "vec_id"))
        return rows.withColumn("rank", place).filter(F.col("rank") <= most)

    # Equal queries share one search; each then leaves out its own row.
    scored = (found.join(graph.members.withColumnRenamed("id", "to"), "to").join(nodes.withColumnRenamed("embedding", "wanted"), "id")
              .select("id", "vec_id", cosine("wanted", "embedding").alias("score")))
    best = ranked(scored, "id", k + 1).drop("rank").join(asked, "id").filter("vec_id != query_id")
    return ranked(best, "query_id", k).select("query_id", "rank", "vec_id", "score")
