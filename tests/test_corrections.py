"""Corrections of the stored warehouse leave what a warehouse built from corrected input would hold."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from comparing import rows
from starhouse.plans import queries
from starhouse.sources.inspection import delivery_report

KEYS = ("customer_sk", "product_sk", "geography_id", "shipping_id", "order_month")


def test_delivery_report_of_made_up_files(spark):
    header = "Order Item Id,Customer Id,Product Card Id"

    def file(name, day, *lines):
        return name, dt.datetime(2024, 1, day), "\r\n".join([header, *lines, ""]).encode("latin-1")

    body = ("1,10,100", "1,10,100", "2,11,101", ",11,101", "broken,line")
    files = spark.createDataFrame([file("a.csv", 1, *body), file("b.csv", 2, "2,12,100", "3,,102"), file("c.csv", 3, *body), file("d.csv", 3),
                                   ("e.csv", dt.datetime(2024, 1, 4), b"")], "file_name string, received_at timestamp_ntz, content binary")
    known = [spark.createDataFrame([(10,)], "customer_id long"), spark.createDataFrame([(101,)], "product_id long")]
    report = delivery_report(files, ["order_item_id", "sales", "customer_id", "market"], *known).drop("received_at")
    assert rows(report)[:4] == [("a.csv", None, "market,sales", 5, 1, 1, 1, 1), ("b.csv", None, "market,sales", 2, 0, 1, 1, 1),
                                ("c.csv", "a.csv", "market,sales", 5, 1, 3, 0, 0), ("d.csv", None, "market,sales", 0, 0, 0, 0, 0)]
    assert rows(report)[4] == ("e.csv", None, "customer_id,market,order_item_id,sales", 0, 0, 0, 0, 0)


@pytest.mark.parametrize("name", ["late_delivery_drivers", "late_risk_features", "customer_value_scores", "order_time_mismatches"])
def test_no_order_lines_give_no_rows(spark, data_dir, scratch_dir, name):
    for table in ("order_lines", "customer_versions", "product_versions"):
        spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").limit(0).write.parquet(f"{scratch_dir}/{table}.parquet")
    assert getattr(queries, name)(spark, scratch_dir).isEmpty()
