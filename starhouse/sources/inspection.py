"""A report on raw deliveries before they are loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.session import reliable_checkpoint
from starhouse.sources.extracts import file_headers, file_lines, parse_lines


def delivery_report(extracts: DataFrame, expected: Sequence[str], customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per delivered file: missing columns, broken and repeated lines, re-sent content, unknown keys.

    Files count in order of arrival, then name. An order line is repeated if its id
    stands on an earlier line or in an earlier file; a customer or product is new in the
    first file that names it if the stored versions lack it. So a re-sent file brings
    nothing new. Malformed lines are those that loading would set aside. A file without
    content has no lines and lacks every column.
    """
    content = F.sha2("content", 256)
    by_content = Window.partitionBy("_hash").orderBy("received_at", "file_name")
    files = (extracts.select("file_name", "received_at", content.alias("_hash"))
             .withColumn("_first", F.first("file_name").over(by_content))
             .select("file_name", "received_at",
                     F.when(F.col("_hash").isNotNull() & (F.col("_first") != F.col("file_name")), F.col("_first")).alias("resend_of")))
    lacking = F.array_except(F.array(*[F.lit(c) for c in expected]), F.coalesce("columns", F.array().cast("array<string>")))
    headers = file_headers(extracts).select("file_name", F.array_join(F.array_sort(lacking), ",").alias("missing_columns"))

    lines = file_lines(extracts)
    staged, _ = parse_lines(lines)
    keys = reliable_checkpoint(staged.select(F.col("source_file").alias("file_name"), "received_at", "line_number",
                                             "order_item_id", "customer_id", "product_card_id"))
    every = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines"))
    sound = keys.groupBy("file_name").agg(F.count(F.lit(1)).alias("sound"), F.count("order_item_id").alias("named"))
    known = (customers.select(F.lit("customer_id").alias("kind"), F.col("customer_id").alias("id"))
             .unionByName(products.select(F.lit("product_card_id").alias("kind"), F.col("product_id").alias("id"))).distinct())
    first_seen = (keys.unpivot(["file_name", "received_at"], ["order_item_id", "customer_id", "product_card_id"], "kind", "id")
                  .where("id IS NOT NULL").groupBy("kind", "id").agg(F.min(F.struct("received_at", "file_name")).alias("_at")))
    fresh = (first_seen.join(known, ["kind", "id"], "left_anti").groupBy(F.col("_at.file_name").alias("file_name"))
             .agg(*[F.count_if(F.col("kind") == k).alias(f"_{k}") for k in ("order_item_id", "customer_id", "product_card_id")]))
    joined = files.join(headers, "file_name", "left").join(every, "file_name", "left").join(sound, "file_name", "left").join(fresh, "file_name", "left")
    filled = joined.fillna(0, ["data_lines", "sound", "named", "_order_item_id", "_customer_id", "_product_card_id"])
    return filled.select(
        "file_name", "received_at", "resend_of", "missing_columns", "data_lines", (F.col("data_lines") - F.col("sound")).alias("malformed_lines"),
        (F.col("named") - F.col("_order_item_id")).alias("repeated_lines"), F.col("_customer_id").alias("new_customers"),
        F.col("_product_card_id").alias("new_products"))
