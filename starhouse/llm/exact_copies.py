"""Exact copies of texts, with the most frequent texts settled before anything is shuffled.

Each text is reduced to the SHA-256 of its form with single blanks. Misra-Gries
summaries of the digests, merged in levels, name every digest on more than
1/(COUNTERS + 1) of all rows, and some others. Exact counts verify those names, and
the rows that stay are broadcast, so all rows of frequent texts are decided where
they lie. Only the other digests are shuffled, in groups that are small by then.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from starhouse.session import reliable_checkpoint

#: Counters of a summary, and so the most rows that are ever broadcast.
COUNTERS = 4096
#: Summaries merged by one task.
FAN_IN = 64


def text_digest(text: Column | str) -> Column:
    """SHA-256 in hex of a text whose runs of blanks and line ends are single blanks; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def reduce_counters(keys: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Misra-Gries: add up equal keys, then lower all counters until at most ``size`` are above zero."""
    keys, inverse = np.unique(keys, return_inverse=True)
    counts = np.bincount(inverse, counts, len(keys)).astype(np.int64)
    if len(keys) > size:
        counts = counts - np.partition(counts, -size - 1)[-size - 1]
    return keys[counts > 0], counts[counts > 0]


def frequent_keys(rows: DataFrame, size: int = COUNTERS) -> list[int]:
    """At most ``size`` values of the bigint column ``key``, among them all on more than 1/(size + 1) of the rows."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            more = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            keys, counts = reduce_counters(np.append(keys, more[0]), np.append(counts, more[1]), size)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])

    level, parts = rows.select("key", F.lit(1).cast("long").alias("n")), rows.rdd.getNumPartitions()
    level = level.mapInArrow(summarise, "key long, n long")
    while parts > 1:
        parts = -(-parts // FAN_IN)
        level = level.repartition(parts).mapInArrow(summarise, "key long, n long")
    return [row.key for row in level.collect()]


def _decide(rows: DataFrame, counters: int) -> DataFrame:
    """Add keep_id, group_size and kept to stored rows of (doc_id, row, digest); ``row`` tells all rows apart."""
    spark, rows = rows.sparkSession, rows.withColumn("key", F.xxhash64("digest"))
    named = spark.createDataFrame([(k,) for k in frequent_keys(rows, counters)], "key long")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")).alias("first")
    winners = (rows.join(F.broadcast(named), "key", "left_semi").groupBy("digest")
               .agg(F.count(F.lit(1)).alias("group_size"), first).filter("group_size > 1")
               .select("digest", "group_size", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row")))
    winners = spark.createDataFrame(winners.collect(), winners.schema)
    known = rows.join(F.broadcast(winners), "digest", "left")
    group = (Window.partitionBy("digest").orderBy(F.col("doc_id").asc_nulls_last(), "row")
             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    others = known.filter("keep_row IS NULL").select(
        "doc_id", "row", "digest", F.count(F.lit(1)).over(group).alias("group_size"),
        F.first("doc_id").over(group).alias("keep_id"), F.first("row").over(group).alias("keep_row"))
    return (known.filter("keep_row IS NOT NULL").select(others.columns).unionByName(others)
            .withColumn("kept", F.col("row") == F.col("keep_row")))


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", counters: int = COUNTERS) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the smallest id is kept; ids that are null come last,
    and of rows that also share the id any one is kept. Null texts count as empty, and
    all empty texts are equal. Other columns are not read. No rows give no rows.
    """
    rows = reliable_checkpoint(docs.select(F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                                           F.unhex(text_digest(docs[text])).alias("digest")))
    return _decide(rows, counters).select("doc_id", "keep_id", "group_size", "kept",
                                          F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", counters: int = COUNTERS) -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in ``find_copies``; all columns stay as they are."""
    mark = "row"
    while mark in docs.columns:
        mark += "_"
    stored = reliable_checkpoint(docs.withColumn(mark, F.monotonically_increasing_id()))
    rows = stored.select(F.col(doc_id).alias("doc_id"), F.col(mark).alias("row"), F.unhex(text_digest(stored[text])).alias("digest"))
    dropped = _decide(reliable_checkpoint(rows), counters).filter("NOT kept").select(F.col("row").alias(mark))
    return stored.join(dropped, mark, "left_anti").select(docs.columns)
