"""Monthly loads into a stored fact, lines bound after the rebuild, and the demand forecast."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from starhouse.operators.forecast import forecast_demand
from starhouse.plans import queries
from starhouse.plans.build import build_warehouse
from starhouse.sources import tables


def _rows(df):
    return sorted((tuple(r) for r in df.drop("geography_id", "shipping_id").collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_errs_less_than_repeating_last_year(spark, data_dir, scale):
    lines = tables.order_lines(spark, f"{data_dir}/{scale}")
    known_until = dt.datetime(2023, 7, 1, 2, 15)
    got = forecast_demand(lines, known_until).collect()
    assert len(got) == 6 * len({r.product_card_id for r in got}) and all(r.expected_quantity >= 0 for r in got)

    def sold(rows):
        staged = _product_lines(rows)
        return {(r.product_card_id, r.month): r.units for r in staged.groupBy(
            "product_card_id", F.trunc("order_date_dateorders", "month").alias("month"))
            .agg(F.sum("order_item_quantity").alias("units")).collect()}

    actual, known = sold(lines), sold(lines.where(F.col("extracted_at") <= F.lit(known_until).cast("timestamp_ntz")))
    keys = [(r.product_card_id, r.order_month, r.expected_quantity) for r in got]
    error = sum(abs(actual.get((p, m), 0) - q) for p, m, q in keys)
    naive = sum(abs(actual.get((p, m), 0) - known.get((p, m.replace(year=m.year - 1)), 0)) for p, m, _ in keys)
    assert error <= 0.85 * naive, (error, naive)


def _product_lines(rows):
    """Latest deliveries with a product and an order date."""
    from starhouse.sources.staging import latest_deliveries, stage_history
    latest = latest_deliveries(stage_history(rows), columns=("product_card_id", "order_date_dateorders", "order_item_quantity"))
    return latest.where("product_card_id is not null and order_date_dateorders is not null")
