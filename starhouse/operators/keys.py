"""Surrogate keys that depend only on the data, never on its layout.

A global ``row_number()`` with no partition runs in one task, and
``monotonically_increasing_id`` changes with partitioning. Instead rows are
range-partitioned on the ordering columns, pinned with a reliable checkpoint
(the range bounds are sampled, so a recomputation could move rows between
partitions), numbered inside each partition, and shifted by the row counts of
all earlier partitions. The offsets table has one row per partition, so its
size is bounded by the partition count and it is safe to broadcast.

The rows to number are materialized first: range partitioning samples its
input in a job of its own, and the input is typically an aggregate over a
large table (distinct destinations of all order lines) that should be
computed once, not once for sampling and again for the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.session import reliable_checkpoint


def _sort_cols(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def assign_keys(df: DataFrame, order_by: Sequence[Column | str], key_col: str,
                start: int = 0, num_partitions: int | None = None,
                materialized: bool = False) -> DataFrame:
    """Add ``key_col`` = start + 1, start + 2, ... in ``order_by`` order (NULLs first).

    ``order_by`` must identify rows uniquely for the keys to be reproducible.
    Pass ``materialized=True`` when df is already checkpointed.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _sort_cols(order_by)
    rows = df if materialized else reliable_checkpoint(df)
    ranged = reliable_checkpoint(
        rows.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()))
    numbered = ranged.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(key_col, (F.lit(start) + F.col("_offset") + F.col("_pos")).cast("bigint"))
            .drop("_part", "_pos", "_offset"))


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest existing key (0 for an empty table): one small aggregate."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value or 0)


def new_keys(natural_keys: DataFrame, existing: DataFrame, key: str, existing_sk: str,
             new_sk: str = "new_sk") -> DataFrame:
    """Number distinct non-NULL natural keys after the largest existing surrogate key."""
    distinct = natural_keys.select(key).where(F.col(key).isNotNull()).distinct()
    numbered = assign_keys(distinct, [key], new_sk, start=max_key(existing, existing_sk))
    return numbered.select(key, new_sk)
