"""Trends over small made-up facts and deliveries, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from comparing import rows

from starhouse.operators import trends

FACT = "customer_sk long, shipping_id long, date_id int, late_delivery_risk int, sales decimal(12,2)"


def test_weekly_late_rate_skips_missing_weeks(spark):
    fact = spark.createDataFrame(
        [(1, 1, 20240101, 1, None), (1, 1, 20240107, 0, None), (1, 1, 20240103, 0, None),
         (1, 1, 20240108, 1, None), (1, 1, 20240109, 1, None), (1, 1, 20240114, 0, None), (1, 1, 20240110, None, None),
         (1, 1, 20240122, 0, None), (1, 2, 20240122, None, None), (1, None, 20240122, 1, None)], FACT)
    shipping = spark.createDataFrame([(1, "Air"), (2, "Sea")], "shipping_id long, shipping_mode string")
    assert rows(trends.late_rate_trend_by_mode(fact, shipping)) == [
        (dt.date(2024, 1, 1), "Air", 3, 1, D("33.3"), None),
        (dt.date(2024, 1, 8), "Air", 4, 2, D("66.7"), D("33.3")),
        (dt.date(2024, 1, 22), "Air", 1, 0, D("0.0"), None),
        (dt.date(2024, 1, 22), "Sea", 1, 0, None, None)]


def test_retention_counts_a_customer_once_over_its_versions(spark):
    customers = spark.createDataFrame([(1, 10), (2, 10), (3, 11), (4, 12)], "customer_sk long, customer_id long")
    fact = spark.createDataFrame(
        [(1, 1, 20231105, 0, D("5.00")), (2, 1, 20240101, 0, D("7.00")), (1, 1, 20240102, 0, None),
         (3, 1, 20231130, 0, D("1.50")), (4, 1, 20240101, 0, None)], FACT)
    assert rows(trends.customer_retention(fact, customers)) == [
        (dt.date(2023, 11, 1), 0, 2, 2, D("100.0"), D("6.50")),
        (dt.date(2023, 11, 1), 2, 2, 1, D("50.0"), D("7.00")),
        (dt.date(2024, 1, 1), 0, 1, 1, D("100.0"), D("0.00"))]


def test_restatements_follow_corrections_and_ignore_copies(spark):
    first, second, third = (dt.datetime(2024, m, 1, 2) for m in (2, 3, 4))
    may, june = dt.datetime(2023, 5, 9), dt.datetime(2023, 6, 9)
    staged = spark.createDataFrame(
        [(1, first, "A", may, 10.005, 1.0), (1, first, "A", may, 10.005, 1.0), (2, first, "A", None, 99.0, 9.0),
         (1, second, "B", may, 10.005, 1.0), (3, second, "A", may, None, -2.0),
         (1, third, "B", june, 10.005, 1.0), (3, third, "A", None, 4.0, 4.0)],
        "order_item_id long, extracted_at timestamp_ntz, order_status string, order_date_dateorders timestamp_ntz, "
        "sales double, order_profit_per_order double")
    assert rows(trends.revenue_restatements(staged)) == [
        (dt.date(2023, 5, 1), first, 1, D("10.01"), D("1.00"), D("10.01"), D("1.00")),
        (dt.date(2023, 5, 1), second, 2, D("10.01"), D("-1.00"), D("0.00"), D("-2.00")),
        (dt.date(2023, 5, 1), third, 0, D("0.00"), D("0.00"), D("-10.01"), D("1.00")),
        (dt.date(2023, 6, 1), third, 1, D("10.01"), D("1.00"), D("10.01"), D("1.00"))]


def test_product_pairs_count_each_order_once(spark):
    at = dt.datetime(2024, 1, 1)
    lines = spark.createDataFrame(
        [(n, at, "A", order, product) for n, (order, product) in enumerate(
            [(1, 7), (1, 7), (1, 8), (2, 8), (2, 7), (3, 9), (4, 7), (4, None), (5, None)])],
        "order_item_id long, extracted_at timestamp_ntz, order_status string, order_id long, product_card_id long")
    assert rows(trends.products_bought_together(lines)) == [(7, 8, 2, 3, 2, 2 * 4 / 6)]
