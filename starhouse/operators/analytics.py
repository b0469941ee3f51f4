"""Questions across history: attributes then and now, revenue per version, lateness of data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attributes_at_order_time(fact: DataFrame, customers: DataFrame,
                             attribute: str = "segment") -> DataFrame:
    """Each fact row with the customer attribute of the version it is bound to."""
    versions = customers.select("customer_sk", F.col(attribute).alias(f"{attribute}_at_order_time"))
    return fact.select("order_item_id", "order_id", "customer_sk") \
        .join(versions, "customer_sk", "left").drop("customer_sk")


def revenue_by_segment_then_and_now(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per segment as at order time and as reclassified under current segments.

    Each version is first mapped to (segment then, segment now) on the
    dimension, so the fact is joined once and aggregated per version key.
    """
    now = (customers.where("is_current").groupBy("customer_id")
           .agg(F.max_by("segment", "customer_sk").alias("_now")))
    mapping = customers.select("customer_sk", "customer_id", F.col("segment").alias("_then")) \
        .join(now, "customer_id", "left")
    per_sk = fact.groupBy("customer_sk").agg(F.sum("sales").alias("_sales"))
    bound = per_sk.join(mapping, "customer_sk")
    then = bound.groupBy(F.col("_then").alias("segment")).agg(F.sum("_sales").alias("revenue_at_order_time"))
    later = bound.groupBy(F.col("_now").alias("_seg")).agg(F.sum("_sales").alias("revenue_current"))
    joined = then.join(later, F.col("segment").eqNullSafe(F.col("_seg")), "full")
    zero = F.lit(0).cast("decimal(18,2)")
    return joined.select(
        F.coalesce(F.col("segment"), F.col("_seg")).alias("segment"),
        F.coalesce(F.col("revenue_at_order_time").cast("decimal(18,2)"), zero).alias("revenue_at_order_time"),
        F.coalesce(F.col("revenue_current").cast("decimal(18,2)"), zero).alias("revenue_current"))


def revenue_by_product_version(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, quantity and revenue per product version (aggregated before the join)."""
    per_sk = fact.groupBy("product_sk").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("sales").cast("decimal(18,2)").alias("revenue"))
    return per_sk.join(products.select("product_sk", "product_id", "product_price", "effective_from"),
                       "product_sk") \
        .select("product_sk", "product_id", "product_price", "effective_from", "lines", "quantity",
                "revenue")


def late_arrivals(staged: DataFrame) -> DataFrame:
    """Per monthly batch: rows, rows of orders before the previous month, and the largest lag.

    A batch delivers the orders of the month before it; a row is late when
    its order date falls before the first day of that month.
    """
    batch_day = F.to_date("extracted_at")
    cutoff = F.add_months(F.trunc(batch_day, "month"), -1)
    order_day = F.to_date("order_date_dateorders")
    return staged.groupBy("extracted_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(order_day < cutoff).alias("late_rows"),
        F.max(F.datediff(batch_day, order_day)).cast("int").alias("max_lag_days"))
