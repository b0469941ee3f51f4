"""Demand per product and month, for stock planning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.timestamps import wall_clock
from starhouse.sources.staging import latest_deliveries, stage_history

#: Months behind a product's level: a whole year, so that every season counts once.
LEVEL_MONTHS = 12


def forecast_demand(order_lines: DataFrame, known_until: dt.datetime, months: int = 6) -> DataFrame:
    """Expected units of every known product in each of the ``months`` from ``known_until`` on.

    Only rows delivered up to ``known_until`` count, each line once, by its latest
    delivery. A product's level is its mean monthly quantity over the last year,
    which errs less than repeating single months of one year earlier. Products
    without sales in that year are expected to sell nothing.
    """
    first = dt.date(known_until.year, known_until.month, 1)
    known = stage_history(order_lines.where(F.col("extracted_at") <= wall_clock(known_until)))
    lines = (latest_deliveries(known, columns=("product_card_id", "order_date_dateorders", "order_item_quantity"))
             .where(F.col("product_card_id").isNotNull() & F.col("order_date_dateorders").isNotNull()))
    day = F.to_date("order_date_dateorders")
    in_level = (day >= F.add_months(F.lit(first), -LEVEL_MONTHS)) & (day < F.lit(first))
    sold = F.sum(F.when(in_level, F.col("order_item_quantity")))
    level = F.greatest(F.coalesce(sold, F.lit(0)), F.lit(0)).cast("double") / LEVEL_MONTHS
    ahead = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months(F.lit(first), i)))
    return (lines.groupBy("product_card_id").agg(level.alias("expected_quantity"))
            .select("product_card_id", ahead.alias("order_month"), "expected_quantity"))
