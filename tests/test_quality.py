"""Data-quality checks catch planted violations (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

from starhouse.operators import quality


def test_primary_and_foreign_keys(spark):
    fact = spark.createDataFrame([(1, 10), (1, 10), (None, 11), (2, 99), (3, None)], "order_item_id long, date_id long")
    dates = spark.createDataFrame([(10,), (11,)], "date_id long")
    pk = {(r.order_item_id, r.occurrences) for r in quality.check_primary_key(fact, "order_item_id").collect()}
    assert pk == {(1, 2), (None, 1)}
    fk = [tuple(r) for r in quality.check_foreign_key(fact, [("date", "date_id", dates, "date_id")]).collect()]
    assert fk == [("date", 99, 1)]


def test_not_null_and_orphans(spark):
    dim = spark.createDataFrame([(1, None, dt.date(2019, 1, 1), True), (2, 5, None, None)],
                                "customer_sk long, customer_id long, effective_from date, is_current boolean")
    got = sorted(tuple(r) for r in quality.check_not_null(
        [("customer_versions", dim, "customer_sk", ["customer_id", "effective_from", "is_current"])]).collect())
    assert got == [("customer_versions", 1, "customer_id"), ("customer_versions", 2, "effective_from"),
                   ("customer_versions", 2, "is_current")]
    fact = spark.createDataFrame([(1, 1), (None, 2), (3, None)], "customer_sk long, product_sk long")
    assert quality.orphan_count(fact).first().orphans == 2


def test_reconcile_reasons(spark):
    staged = spark.createDataFrame([
        (1, dt.datetime(2020, 1, 1), "A", None, 5, dt.datetime(2019, 1, 1)),
        (2, dt.datetime(2020, 1, 1), "A", 7, None, dt.datetime(2019, 1, 1)),
        (3, dt.datetime(2020, 1, 1), "A", 7, 5, None),
        (4, dt.datetime(2020, 1, 1), "A", 7, 5, dt.datetime(2019, 1, 1)),
        (5, dt.datetime(2020, 1, 1), "A", 7, 5, dt.datetime(2019, 1, 1)),
        (6, dt.datetime(2020, 1, 1), "A", 7, 5, dt.datetime(2019, 1, 1)),
    ], "order_item_id long, extracted_at timestamp_ntz, order_status string, customer_id long, "
       "product_card_id long, order_date_dateorders timestamp_ntz")
    fact = spark.createDataFrame([(5,), (6,), (6,)], "order_item_id long")
    got = sorted(tuple(r) for r in quality.reconcile_fact(staged, fact).collect())
    assert got == [(1, 0, "no_customer"), (2, 0, "no_product"), (3, 0, "no_date"), (4, 0, "no_version"),
                   (6, 2, "duplicated")]


def test_quarantine_rules_and_profile(spark):
    staged = spark.createDataFrame([
        (1, dt.datetime(2020, 1, 1), None, 5, dt.datetime(2019, 1, 2), dt.datetime(2019, 1, 1), 0),
        (2, dt.datetime(2020, 1, 1), 3, 5, dt.datetime(2019, 1, 1), dt.datetime(2019, 1, 3), 1),
    ], "order_item_id long, extracted_at timestamp_ntz, customer_id long, product_card_id long, "
       "order_date_dateorders timestamp_ntz, shipping_date_dateorders timestamp_ntz, order_item_quantity long")
    passing, rejected = quality.quarantine(staged)
    assert sorted(r.reason for r in rejected.collect()) == ["bad_quantity", "null_customer", "ship_before_order"]
    assert [r.order_item_id for r in passing.collect()] == [2]
    prof = {r.column_name: r for r in quality.profile_columns(staged).collect()}
    assert prof["customer_id"].nulls == 1 and str(prof["customer_id"].null_pct) == "50.0"
    assert prof["product_card_id"].distinct_values == 1 and prof["order_item_quantity"].max_value == "1"
