"""A key for every row of documents, also where ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def drop_by_key(docs: DataFrame, unwanted) -> DataFrame:
    """``docs`` without the rows that ``unwanted`` names, and without repeated copies of a row.

    ``unwanted`` takes the columns doc_id and text and returns the doc_id values to
    drop. Of rows that agree in id and text any one stays. A row's key is its doc_id;
    rows without one, and different texts under one id, have a hash of both instead,
    which is greater than any id below 2**62. All columns of ``docs`` are kept as they are.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    unclear = docs.groupBy(F.col("doc_id").alias(key)).count().filter(f"count > 1 or {key} is null").select(key)
    own = F.col("doc_id").cast("long")
    if unclear.isEmpty():
        rows = docs.withColumn(key, own)
    else:
        same = F.col("doc_id").eqNullSafe(F.col(key))
        several = docs.join(unclear, same, "left_semi").dropDuplicates(["doc_id", "text"])
        texts = several.groupBy(F.col("doc_id").alias(key)).agg(F.count(F.lit(1)).alias(f"{key}_texts"))
        mixed = F.shiftrightunsigned(F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text"), 2) + F.lit(1 << 62)
        alone = (F.col(f"{key}_texts") == 1) & F.col("doc_id").isNotNull()
        several = several.join(texts, same).drop(key).withColumn(key, F.when(alone, own).otherwise(mixed)).drop(f"{key}_texts")
        rows = docs.join(unclear, same, "left_anti").withColumn(key, own).unionByName(several)
    named = unwanted(rows.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias(key)).distinct()
    return rows.join(named, key, "left_anti").select([F.col(f"`{c}`") for c in docs.columns])
