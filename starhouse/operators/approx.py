"""Approximate statistics for dashboards: sketches instead of exact distinct counts and sorts.

Each is a mergeable summary built per partition and combined after the
shuffle, so its cost stays one pass however large the input grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.sources.staging import latest_deliveries

# Log2 of the distinct-count sketch's registers: a relative standard error of 0.7%.
SKETCH_BITS = 14
# Percentile sketch accuracy: rank error is at most 1/accuracy of the group's size.
QUANTILE_ACCURACY = 10_000
# Share of lines a product must reach to be reported, and the sketch's support.
TOP_SHARE = 0.01
CANDIDATE_SUPPORT = 0.005


def approx_distinct_customers(staged: DataFrame) -> DataFrame:
    """Approximate distinct customers per order year, month and market: one sketch per group, one pass.

    The sketch keeps small groups sparse, so they come out exact; large ones are
    within about 2%.
    """
    rows = staged.where(F.col("customer_id").isNotNull() & F.col("order_date_dateorders").isNotNull())
    sketch = F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS))
    return (rows.groupBy(F.year("order_date_dateorders").alias("year"), F.month("order_date_dateorders").alias("month"), "market")
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_customers")))


def approx_delay_quantiles(order_lines: DataFrame) -> DataFrame:
    """Exact line count and approximate median and 90th percentile of delay per shipping mode."""
    lines = latest_deliveries(order_lines.select(
        "order_item_id", "extracted_at", "order_status", "shipping_mode", "days_for_shipping_real",
        "days_for_shipment_scheduled"))
    delays = (lines.where(F.col("days_for_shipping_real").isNotNull()
                          & F.col("days_for_shipment_scheduled").isNotNull())
              .withColumn("delay", F.col("days_for_shipping_real") - F.col("days_for_shipment_scheduled")))
    q = F.percentile_approx("delay", [0.5, 0.9], QUANTILE_ACCURACY)
    return delays.groupBy("shipping_mode").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")) \
        .select("shipping_mode", "lines", F.col("_q")[0].cast("bigint").alias("p50_delay"),
                F.col("_q")[1].cast("bigint").alias("p90_delay"))


def approx_top_products(order_lines: DataFrame, share: float = TOP_SHARE,
                        support: float = CANDIDATE_SUPPORT) -> DataFrame:
    """Products on at least ``share`` of lines, found by a frequent-items sketch.

    One pass of Spark's frequent-items summary (Misra-Gries style, bounded by
    1/support counters per partition) yields every product above ``support``
    and possibly a few below; only those candidates, at most 1/support
    values, are counted in a second pass through a broadcast semi join.
    """
    lines = (latest_deliveries(order_lines.select("order_item_id", "extracted_at", "order_status",
                                                  "product_card_id"))
             .where(F.col("product_card_id").isNotNull()).select("product_card_id"))
    total = lines.count()
    candidates = (lines.freqItems(["product_card_id"], support)
                  .select(F.explode("product_card_id_freqItems").alias("product_card_id")))
    counted = (lines.join(F.broadcast(candidates), "product_card_id", "left_semi")
               .groupBy("product_card_id").agg(F.count(F.lit(1)).cast("double").alias("approx_lines")))
    return (counted.where(F.col("approx_lines") >= F.lit(share * total))
            .select("product_card_id", "approx_lines",
                    (F.col("approx_lines") / F.lit(float(total))).alias("share")))
