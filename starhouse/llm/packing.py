"""Pack token ids of documents into training sequences of one length.

Each task packs its own documents, a bounded number of tokens at a time, by best
fit decreasing: the longest segment first, each into the sequence with the least
room that still holds it. A segment tree over the rooms finds that sequence in
logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Tokens packed together in one task.
BLOCK_TOKENS = 4_000_000

SCHEMA = ("token_ids binary, n_tokens int, cu_seqlens array<int>, position_resets array<int>, "
          "doc_ids array<bigint>, doc_offsets array<bigint>")


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Segments (by index) of each sequence; every length is between 1 and ``capacity``."""
    leaves = 1 << capacity.bit_length()
    filled = bytearray(2 * leaves)  # whether any open sequence has its room below a node; leaf r: room r
    open_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequences: list[list[int]] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        node = leaves + size
        if not filled[node]:  # climb until a right neighbour holds something, then go down to its least room
            while node > 1 and (node & 1 or not filled[node + 1]):
                node >>= 1
            if node > 1:
                node += 1
                while node < leaves:
                    node = 2 * node if filled[2 * node] else 2 * node + 1
        if node > 1:
            room = node - leaves
            at = open_by_room[room].pop()
            if not open_by_room[room]:
                filled[node] = 0
                while node > 1 and not filled[node ^ 1]:
                    node >>= 1
                    filled[node] = 0
        else:
            room, at = capacity, len(sequences)
            sequences.append([])
        sequences[at].append(i)
        room -= size
        if room:
            open_by_room[room].append(at)
            node = leaves + room
            while node and not filled[node]:
                filled[node] = 1
                node >>= 1
    return sequences


def _pack(ids: list[np.ndarray], docs: list[int | None], length: int, pad_id: int, kind: type) -> pa.RecordBatch:
    sizes = np.array([len(x) for x in ids], np.int64)
    pieces = -(-sizes // length)
    owner = np.repeat(np.arange(len(ids)), pieces)
    offset = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
    lengths = np.minimum(length, sizes[owner] - offset)
    rows = best_fit_decreasing(lengths, length)
    matrix = np.full((len(rows), length), pad_id, kind)
    columns: list[list] = [[], [], [], [], []]
    for row, members in zip(matrix, rows, strict=True):
        ends = np.concatenate([[0], np.cumsum(lengths[members])])
        for i, at in zip(members, ends, strict=False):
            row[at:at + lengths[i]] = ids[owner[i]][offset[i]:offset[i] + lengths[i]]
        resets = ends[:-1] if ends[-1] == length else ends
        for column, value in zip(columns, (ends[-1], ends, resets, [docs[owner[i]] for i in members], offset[members]), strict=True):
            column.append(value)
    kinds = (pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in matrix], pa.binary())]
                                      + [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      ["token_ids", "n_tokens", "cu_seqlens", "position_resets", "doc_ids", "doc_offsets"])


def pack_sequences(docs: DataFrame, length: int = 4096, pad_id: int = 0, end_id: int | None = None,
                   bytes_per_id: int = 2, ids: str = "token_ids") -> DataFrame:
    """Sequences of ``length`` ids from the documents' ``ids`` (binary, little-endian unsigned 32-bit integers).

    One row per sequence: ``token_ids`` holds ``length`` little-endian ids of
    ``bytes_per_id`` (2 or 4) bytes, filled up with ``pad_id``; ``n_tokens`` ids of
    them are real. ``cu_seqlens`` has the cumulative segment lengths from 0,
    ``position_resets`` the columns where positions start again from 0, padding
    included. Segment k comes from document ``doc_ids[k]``, from its token
    ``doc_offsets[k]`` on: longer documents are split, and nothing is dropped.
    ``end_id`` is added to each document if given. Null and empty ids give no
    segment without it. Repeated rows are packed each; a null doc_id stays null.
    """
    kind = {2: np.uint16, 4: np.uint32}[bytes_per_id]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, owners, total = [], [], 0
        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                tokens = np.frombuffer(value.as_buffer() or b"", np.uint32)
                if len(tokens) and int(tokens.max()) > np.iinfo(kind).max:
                    raise ValueError(f"a token id needs more than {bytes_per_id} bytes")
                tokens = tokens.astype(kind) if end_id is None else np.append(tokens.astype(kind), kind(end_id))
                held.append(tokens)
                owners.append(doc)
                total += len(tokens)
                if total >= BLOCK_TOKENS:
                    yield _pack(held, owners, length, pad_id, kind)
                    held, owners, total = [], [], 0
        if total:
            yield _pack(held, owners, length, pad_id, kind)

    return docs.select(F.col("doc_id").cast("long"), F.col(ids)).mapInArrow(run, SCHEMA)
