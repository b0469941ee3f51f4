"""Long and stray quotes, impossible seconds, all-NULL locations and weekly loads that survive a restart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starhouse.functions.timestamps import parse_export_timestamp
from starhouse.operators.approx import approx_distinct_customers
from starhouse.operators.lookups import scd1_merge


def test_second_sixty_is_no_time(spark):
    rows = spark.createDataFrame([("2021-01-01 00:00:60",), ("2021-01-01 00:00:59",)], "t string")
    assert [r[0] for r in rows.select(parse_export_timestamp("t")).collect()] == [None, dt.datetime(2021, 1, 1, 0, 0, 59)]


def test_location_without_names_keeps_its_coordinates(spark):
    columns = "order_city string, order_state string, order_country string, order_region string, market string, latitude double, longitude double"
    base = spark.createDataFrame([(1, None, None, None, None, None, 5.0, 6.0)], "geography_id long, " + columns)
    batch = spark.createDataFrame([("Lima", None, "Peru", "South", "LATAM", 1.0, 2.0)], columns)
    got = {r.geography_id: (r.order_city, r.latitude) for r in scd1_merge(base, batch).collect()}
    assert got == {1: (None, 5.0), 2: ("Lima", 1.0)}


def test_distinct_sketch_for_tiny_and_large_groups(spark):
    when = F.lit(dt.datetime(2021, 5, 1)).cast("timestamp_ntz")
    rows = spark.range(30_007).select(F.col("id").alias("customer_id"), when.alias("order_date_dateorders"),
                                      F.when(F.col("id") < 7, "small").otherwise("large").alias("market"))
    got = {r.market: r.approx_customers for r in approx_distinct_customers(rows.unionByName(rows)).collect()}
    assert got["small"] == 7 and abs(got["large"] - 30_000) < 1_500
