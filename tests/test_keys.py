"""Surrogate keys: consecutive, in order, NULLs first, independent of data layout."""

from __future__ import annotations

from pyspark.sql import functions as F

from starhouse.operators.keys import assign_keys, new_keys


def test_keys_follow_order_not_layout(spark):
    base = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("k"), F.lit("x").alias("v"))
    base = base.union(spark.createDataFrame([(None, "null")], "k long, v string"))
    a = assign_keys(base.repartition(7), ["k"], "sk", start=100)
    b = assign_keys(base.coalesce(1).orderBy(F.col("k").desc()), ["k"], "sk", start=100)
    got_a = {(r.k, r.sk) for r in a.collect()}
    got_b = {(r.k, r.sk) for r in b.collect()}
    assert got_a == got_b
    assert sorted(sk for _, sk in got_a) == list(range(101, 602))
    assert (None, 101) in got_a and (0, 102) in got_a and (499, 601) in got_a


def test_new_keys_continue_after_maximum(spark):
    lines = spark.createDataFrame([(5,), (3,), (None,), (5,), (9,)], "customer_id long")
    dim = spark.createDataFrame([(1, 40), (2, 41)], "customer_sk long, x long")
    got = [tuple(r) for r in new_keys(lines, dim, "customer_id", "customer_sk").orderBy("customer_id").collect()]
    assert got == [(3, 3), (5, 4), (9, 5)]


def test_latest_pickers_aggregate_before_the_shuffle(spark):
    from starhouse.operators.dimensions import latest_per_key
    from starhouse.sources.staging import latest_deliveries
    # Made-up skewed rows: one customer holds half of all lines.
    rows = spark.range(0, 2000).select(
        F.col("id").alias("order_item_id"), F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id")).alias("customer_id"),
        F.lit(None).cast("timestamp_ntz").alias("order_date_dateorders"),
        F.lit("Consumer").alias("customer_segment"),
        F.current_timestamp().cast("timestamp_ntz").alias("extracted_at"), F.lit("OK").alias("order_status"))
    for df in (latest_per_key(rows, "customer_id", {"segment": F.col("customer_segment")}),
               latest_deliveries(rows)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        before_shuffle = plan.split("Exchange")[-1]
        assert "partial_max" in before_shuffle


def test_a_delivery_carries_its_order_once(spark):
    from starhouse.sources.staging import latest_deliveries
    # Made-up deliveries: line 1 has tied copies that fill each other's gaps, and an older delivery.
    rows = spark.createDataFrame([(1, 2, "B", "x", None), (1, 2, "B", None, 7), (1, 2, None, "z", 9), (1, 1, "C", "y", 8), (2, 1, None, None, None)],
                                 "order_item_id long, extracted_at int, order_status string, market string, quantity int")
    latest = latest_deliveries(rows)
    assert sorted(tuple(r) for r in latest.collect()) == [(1, 2, "B", "x", 7), (2, 1, None, None, None)]
    assert latest._jdf.queryExecution().optimizedPlan().toString().count("max(struct(") == 1
