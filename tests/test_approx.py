"""Approximate statistics stay within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from starhouse.plans import queries
from starhouse.plans.star import Star
from starhouse.sources.staging import latest_deliveries


def test_approx_distinct_within_five_percent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    approx = queries.approx_distinct_customers(spark, base)
    staged = Star(spark, base).staged.where("customer_id IS NOT NULL AND order_date_dateorders IS NOT NULL")
    exact = staged.groupBy(F.year("order_date_dateorders").alias("year"),
                           F.month("order_date_dateorders").alias("month"), "market") \
        .agg(F.count_distinct("customer_id").alias("n"))
    joined = approx.join(exact, [approx.year == exact.year, approx.month == exact.month,
                                 approx.market.eqNullSafe(exact.market)], "full")
    assert joined.where("approx_customers IS NULL OR n IS NULL").count() == 0
    assert joined.where(F.abs(F.col("approx_customers") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_top_products_and_quantiles(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    everything = latest_deliveries(Star(spark, base).order_lines)
    lines = everything.where("product_card_id IS NOT NULL")
    total = lines.count()
    exact = {r.product_card_id: r["count"] for r in lines.groupBy("product_card_id").count().collect()}
    got = {r.product_card_id: r.approx_lines for r in queries.approx_top_products(spark, base).collect()}
    assert {p for p, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[p] >= 0.005 * total and abs(got[p] - exact[p]) <= 0.001 * total for p in got)
    q = {r.shipping_mode: r for r in queries.approx_delay_quantiles(spark, base).collect()}
    delays = (everything.where("days_for_shipping_real IS NOT NULL AND days_for_shipment_scheduled IS NOT NULL")
              .select("shipping_mode", (F.col("days_for_shipping_real") - F.col("days_for_shipment_scheduled"))
                      .alias("d")).collect())
    for mode, row in q.items():
        values = sorted(r.d for r in delays if r.shipping_mode == mode)
        n = len(values)
        assert row.lines == n
        for target, got_value in ((0.5, row.p50_delay), (0.9, row.p90_delay)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got_value]
            assert ranks and min(abs(r - target * n) for r in ranks) <= 0.01 * n + 1
