"""Fact binding: validity boundaries, overlapping versions, lookup fan-out, NULL lookups, plans.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from starhouse.operators.fact import FACT_INPUTS, latest_lines, lookup_geography
from starhouse.operators.joins import bind_versions, point_in_time_join, resolve_overlaps
from starhouse.sources.staging import latest_deliveries

D = dt.date
VERSIONS = "sk long, cid long, effective_from date, effective_to date"


def test_boundary_days_bind_to_old_and_new_versions(spark):
    dims = spark.createDataFrame([(1, 1001, D(2015, 1, 1), D(2024, 3, 27)), (2, 1001, D(2024, 3, 28), None)],
                                 VERSIONS)
    lines = spark.createDataFrame([(10, 1001, dt.datetime(2024, 3, 27, 23, 59)),
                                   (11, 1001, dt.datetime(2024, 3, 28, 0, 0)),
                                   (12, 1001, dt.datetime(2014, 12, 31, 8, 0))],
                                  "id long, cid long, ts timestamp_ntz").withColumn("day", F.to_date("ts"))
    bound = bind_versions(lines, resolve_overlaps(dims, "cid", "sk"), "cid", "cid", "sk", "day")
    assert sorted((r.id, r.sk) for r in bound.collect()) == [(10, 1), (11, 2)]


def test_overlap_resolution_matches_largest_valid_key(spark):
    rng = random.Random(3)
    versions = []
    for sk in range(1, 60):
        start = D(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 300))
        end = None if rng.random() < 0.3 else start + dt.timedelta(days=rng.randint(-2, 200))
        versions.append((sk, rng.randint(1, 5), start, end))
    lines = [(i, rng.randint(1, 6), D(2020, 1, 1) + dt.timedelta(days=rng.randint(-5, 520))) for i in range(400)]
    want = {}
    for i, cid, day in lines:
        valid = [sk for sk, c, s, e in versions if c == cid and s <= day and (e is None or day <= e)]
        if valid:
            want[i] = max(valid)
    dims = spark.createDataFrame(versions, VERSIONS)
    rows = spark.createDataFrame(lines, "id long, cid long, day date")
    got = {r.id: r.sk for r in bind_versions(rows, resolve_overlaps(dims, "cid", "sk"), "cid", "cid", "sk",
                                            "day").collect()}
    assert got == want
    every = point_in_time_join(rows, dims, "cid", "cid", "day").select("r.id", "v.sk").collect()
    assert len(every) == sum(len([1 for sk, c, s, e in versions if c == cid and s <= day and
                                  (e is None or day <= e)]) for _, cid, day in lines)


def test_geography_lookup_fan_out_and_nulls(spark):
    geo = spark.createDataFrame([(1, "Lyon", "ARA", "FR", "West EU", "EU", 45.7, 4.8),
                                 (2, "Lyon", "ARA", "FR", "West EU", "EU", 45.9, 4.8)],
                                "geography_id long, order_city string, order_state string, order_country string, "
                                "order_region string, market string, latitude double, longitude double")
    lines = spark.createDataFrame([(1, "Lyon", "ARA", "FR", "West EU", "EU", 45.7, 4.8),
                                   (2, "Lyon", "ARA", "FR", "West EU", "EU", 45.9, 4.8),
                                   (3, None, "ARA", "FR", "West EU", "EU", 45.9, 4.8)],
                                  "id long, order_city string, order_state string, order_country string, "
                                  "order_region string, market string, latitude double, longitude double")
    full = sorted((r.id, r.geography_id) for r in lookup_geography(lines, geo).collect())
    literal = lookup_geography(lines, geo, literal=True).collect()
    assert full == [(1, 1), (2, 2), (3, None)]
    assert len(literal) == 5


def test_fact_plan_has_no_nested_loops_or_python(spark, data_dir):
    from starhouse.plans.star import Star
    plan = Star(spark, f"{data_dir}/sf0.001").fact()._jdf.queryExecution().executedPlan().toString()
    for banned in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan


def test_fact_scan_reads_only_needed_columns(spark, data_dir):
    from starhouse.operators import marts
    from starhouse.plans.star import Star
    star = Star(spark, f"{data_dir}/sf0.001")
    mart = marts.mart_monthly_revenue(star.fact(), star.dates, star.geography)
    plan = mart._jdf.queryExecution().executedPlan().toString()
    assert "customer_email" not in plan and "product_image" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_conform_fails_on_long_labels_and_overflow(spark):
    import pytest
    from starhouse.operators.fact import conform
    cols = ("order_item_id long, order_id long, order_date_dateorders timestamp_ntz, order_item_quantity long, "
            "order_item_product_price double, order_item_discount double, order_item_discount_rate double, "
            "order_item_total double, sales double, benefit_per_order double, order_profit_per_order double, "
            "order_item_profit_ratio double, late_delivery_risk long, order_status string, type string")
    ok = (1, 2, dt.datetime(2020, 1, 1), 1, 9.99, 0.5, 0.05, 9.49, 9.99, 1.0, 1.0, 0.1, 0, "COMPLETE", "CASH")
    assert conform(spark.createDataFrame([ok], cols)).first().unit_price is not None
    long_label = ok[:13] + ("X" * 51, "CASH")
    with pytest.raises(Exception, match="longer than 50"):
        conform(spark.createDataFrame([long_label], cols)).collect()
    too_big = ok[:4] + (1e9,) + ok[5:]
    with pytest.raises(Exception, match="does not fit"):
        conform(spark.createDataFrame([too_big], cols)).collect()


def test_only_repeated_lines_are_aggregated(spark):
    rng = random.Random(7)
    ids = [*range(300), *[rng.randrange(60) for _ in range(120)], None, None]
    lines = spark.createDataFrame(
        [(i, dt.datetime(2024, rng.randint(1, 3), 1), rng.choice(["OPEN", "DONE", None]), *[rng.choice(["1", "2", None]) for _ in FACT_INPUTS])
         for i in ids], f"order_item_id long, extracted_at timestamp_ntz, order_status string, {', '.join(f'{c} string' for c in FACT_INPUTS)}").checkpoint()
    got, want = latest_lines(lines, min_rows=0), latest_deliveries(lines, columns=FACT_INPUTS)
    assert got.columns == want.columns and sorted(map(str, got.collect())) == sorted(map(str, want.collect())) and got.count() == 301
    # Lines delivered once come from the input by a join alone.
    plan = got._jdf.queryExecution().optimizedPlan()
    assert "Aggregate" not in plan.children().apply(0).toString()
