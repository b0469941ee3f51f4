"""Join helpers: size-checked broadcast and validity-interval lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension, in rows, shipped whole to every executor. Beyond it the
# join stays a shuffle join and adaptive execution splits skewed keys.
BROADCAST_MAX_ROWS = 2_000_000
# The same for a side that is only one column of integer keys.
BROADCAST_MAX_IDS = 16_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                    rows: int | None = None) -> DataFrame:
    """Mark df for broadcast only when its row count is within ``max_rows``.

    ``rows`` may pass a count already known (for example of the stored table
    the side is derived from, an upper bound of its size).
    """
    count = df.count() if rows is None else rows
    return F.broadcast(df) if count <= max_rows else df


def point_in_time_join(rows: DataFrame, versions: DataFrame, key: str, version_key: str,
                       day_col: str, how: str = "inner") -> DataFrame:
    """Bind rows to every version of their key valid on ``day_col``.

    A version covers effective_from through effective_to, both days included;
    a NULL end is open. This is a hash join on the key with the interval as a
    residual filter, never a nested loop.
    """
    v = versions.alias("v")
    r = rows.alias("r")
    cond = ((F.col(f"r.{key}") == F.col(f"v.{version_key}"))
            & (F.col("v.effective_from") <= F.col(f"r.{day_col}"))
            & (F.col("v.effective_to").isNull() | (F.col(f"r.{day_col}") <= F.col("v.effective_to"))))
    return r.join(v, cond, how)


def resolve_overlaps(versions: DataFrame, key: str, sk: str) -> DataFrame:
    """Cut a versioned dimension into disjoint day ranges per key.

    Each output row (key, valid_from, valid_to, sk) names the version that
    wins on those days: the largest surrogate key among the versions valid
    there. Clean history passes through unchanged; overlapping or repeated
    current versions are resolved once on the (small) dimension, so the fact
    join matches each line at most once and needs no de-duplication after it.
    A version ending before it starts covers no day.
    """
    v = versions.select(key, sk, "effective_from", "effective_to")
    starts = v.select(key, F.col("effective_from").alias("valid_from"))
    ends = (v.where(F.col("effective_to").isNotNull())
            .select(key, F.date_add("effective_to", 1).alias("valid_from")))
    bounds = starts.unionByName(ends).distinct()
    nxt = Window.partitionBy(key).orderBy("valid_from")
    pieces = bounds.withColumn("valid_to", F.date_sub(F.lead("valid_from").over(nxt), 1))
    p = pieces.alias("p")
    q = v.alias("q")
    covered = p.join(q, (F.col(f"p.{key}") == F.col(f"q.{key}"))
                     & (F.col("q.effective_from") <= F.col("p.valid_from"))
                     & (F.col("q.effective_to").isNull()
                        | (F.col("q.effective_to") >= F.col("p.valid_from"))))
    return (covered.groupBy(F.col(f"p.{key}").alias(key), F.col("p.valid_from").alias("valid_from"),
                            F.col("p.valid_to").alias("valid_to"))
            .agg(F.max(F.col(f"q.{sk}")).alias(sk)))


def bind_versions(rows: DataFrame, resolved: DataFrame, row_key: str, dim_key: str, sk: str,
                  day_col: str, broadcast_rows: int | None = None) -> DataFrame:
    """Inner-join rows to the disjoint ranges of ``resolve_overlaps``; adds ``sk``.

    ``broadcast_rows`` is a known upper bound of the dimension's size; when
    it is within the broadcast limit the ranges are broadcast, otherwise the
    join is a shuffle join on the key.
    """
    side = resolved.withColumnRenamed(dim_key, "_vkey")
    if broadcast_rows is not None and broadcast_rows <= BROADCAST_MAX_ROWS:
        side = F.broadcast(side)
    cond = ((F.col(row_key) == F.col("_vkey")) & (F.col("valid_from") <= F.col(day_col))
            & (F.col("valid_to").isNull() | (F.col(day_col) <= F.col("valid_to"))))
    return rows.join(side, cond, "inner").drop("_vkey", "valid_from", "valid_to")
