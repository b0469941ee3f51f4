"""Warehouse jobs: atomic replacement, re-runnable build, clustered layout, resumable loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starhouse.plans import queries
from starhouse.plans.build import build_warehouse, clustered_fact
from starhouse.plans.star import Star
from starhouse.sources import tables
from starhouse.sources.layers import Layers


def test_publish_replaces_and_keeps_old_version_readable(spark, scratch_dir):
    layers = Layers(spark, root=scratch_dir)
    first = layers.publish(spark.range(3), "staging", "t")
    old_path = layers.paths["staging.t"]
    layers.publish(spark.range(5), "staging", "t")
    assert layers.table("staging", "t").count() == 5
    assert spark.read.parquet(old_path).count() == 3 and first is not None


def test_build_warehouse_runs_twice_with_equal_tables(spark, scratch_dir, data_dir):
    layers = Layers(spark, root=scratch_dir)
    lines = tables.order_lines(spark, f"{data_dir}/sf0.001")
    once = sorted(tuple(r) for r in build_warehouse(layers, lines).collect())
    fact_once = sorted(tuple(r) for r in layers.table("warehouse", "fact_orders").collect())
    twice = sorted(tuple(r) for r in build_warehouse(layers, lines).collect())
    assert once == twice and len(once) == 10
    assert dict(once)["stg_orders"] == lines.count()
    assert fact_once == sorted(tuple(r) for r in layers.table("warehouse", "fact_orders").collect())


def test_clustered_fact_prunes_years(spark, scratch_dir, data_dir):
    layers = Layers(spark, root=scratch_dir)
    fact = Star(spark, f"{data_dir}/sf0.001").fact()
    stored = clustered_fact(layers, fact, buckets=4)
    assert stored.count() == fact.count()
    plan = stored.where(F.col("order_year") == 2021)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan and "= 2021)" in plan


def test_history_queries_hold_their_shape(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    for fn in (queries.replay_customer_history, queries.upsert_dim_customer, queries.upsert_dim_product):
        dim = fn(spark, base)
        key = "customer_id" if "customer_id" in dim.columns else "product_id"
        sk = "customer_sk" if key == "customer_id" else "product_sk"
        assert dim.groupBy(sk).count().where("count > 1").count() == 0
        if fn is queries.replay_customer_history:
            from starhouse.operators.history import check_history
            assert check_history(dim, key, sk).count() == 0


def test_chunked_resumable_replay_equals_single_pass(spark, scratch_dir, data_dir):
    from starhouse.operators import history
    from starhouse.plans.build import replay_resumable, replayed_history
    staged = Star(spark, f"{data_dir}/sf0.01").staged
    whole = sorted(tuple(r) for r in replayed_history(staged, history.CUSTOMER).collect())
    layers = Layers(spark, root=scratch_dir)
    chunked = replay_resumable(layers, staged, history.CUSTOMER, "t", chunk=25)
    assert sorted(tuple(r) for r in chunked.collect()) == whole
    resumed = replay_resumable(Layers(spark, root=scratch_dir), staged, history.CUSTOMER, "t", chunk=25)
    assert sorted(tuple(r) for r in resumed.collect()) == whole
