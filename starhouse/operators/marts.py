"""The three published marts: delivery performance, product profitability, monthly revenue.

Counts and sums are exact; every mean is an exact quotient rounded once, half
away from zero (see functions.numeric). Each mart is one partial aggregate,
one shuffle on its (few) group keys and a final aggregate; the dimensions it
joins are lookup tables of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.numeric import mean_rounded

DELIVERY_KEYS = ("market", "order_region", "shipping_mode")
PRODUCT_KEYS = ("category_name", "department_name")
MONTHLY_KEYS = ("year", "month", "month_name", "market")


def _sum_money(col: str, precision: int = 18) -> F.Column:
    return F.sum(col).cast(f"decimal({precision},2)")


def delivery_rows(fact: DataFrame, geography: DataFrame, shipping: DataFrame) -> DataFrame:
    """Fact rows joined to their destination and shipping tuples (NULL keys drop)."""
    return (fact.select("geography_id", "shipping_id", "late_delivery_risk")
            .join(geography.select("geography_id", "market", "order_region"), "geography_id")
            .join(shipping.select("shipping_id", "shipping_mode", "delay_days"), "shipping_id"))


def aggregate_delivery(rows: DataFrame) -> DataFrame:
    """Delivery measures per market, region and shipping mode."""
    agg = rows.groupBy(*DELIVERY_KEYS).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("late_delivery_risk").cast("bigint").alias("late_orders"),
        F.count("late_delivery_risk").alias("_late_n"),
        F.sum("delay_days").alias("_delay_sum"),
        F.count("delay_days").alias("_delay_n"))
    return agg.select(
        *DELIVERY_KEYS, "total_orders", "late_orders",
        mean_rounded(F.col("late_orders"), F.col("_late_n"), 0, 1, factor=100,
                     precision=10).alias("late_rate_pct"),
        mean_rounded(F.col("_delay_sum"), F.col("_delay_n"), 0, 2,
                     precision=10).alias("avg_delay_days"))


def mart_delivery_performance(fact: DataFrame, geography: DataFrame,
                              shipping: DataFrame) -> DataFrame:
    """Lines, late lines, late rate (1 dp) and mean delay (2 dp) per market, region and mode."""
    return aggregate_delivery(delivery_rows(fact, geography, shipping))


def mart_product_profitability(fact: DataFrame, products: DataFrame,
                               current_only: bool = True) -> DataFrame:
    """Lines, profit, revenue and margin per category and department.

    By default only facts bound to a current product version count, as the
    mart has always been defined; ``current_only=False`` keeps every fact
    under the category of the version valid when it was ordered.
    """
    versions = products.where("is_current") if current_only else products
    joined = (fact.select("product_sk", "profit", "sales", "profit_ratio")
              .join(versions.select("product_sk", *PRODUCT_KEYS), "product_sk"))
    agg = joined.groupBy(*PRODUCT_KEYS).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("profit").alias("_profit"), F.count("profit").alias("_profit_n"),
        F.sum("sales").alias("_sales"),
        F.sum("profit_ratio").alias("_ratio"), F.count("profit_ratio").alias("_ratio_n"))
    return agg.select(
        *PRODUCT_KEYS, "total_orders",
        F.col("_profit").cast("decimal(18,2)").alias("total_profit"),
        mean_rounded(F.col("_profit"), F.col("_profit_n"), 2, 2,
                     precision=12).alias("avg_profit_per_order"),
        F.col("_sales").cast("decimal(18,2)").alias("total_revenue"),
        mean_rounded(F.col("_ratio"), F.col("_ratio_n"), 4, 1, factor=100,
                     precision=10).alias("avg_margin_pct"))


def mart_monthly_revenue(fact: DataFrame, dates: DataFrame, geography: DataFrame) -> DataFrame:
    """Distinct orders, revenue, profit and margin per calendar month and market."""
    joined = (fact.select("date_id", "geography_id", "order_id", "sales", "profit", "profit_ratio")
              .join(dates.select("date_id", "year", "month", "month_name"), "date_id")
              .join(geography.select("geography_id", "market"), "geography_id"))
    agg = joined.groupBy(*MONTHLY_KEYS).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("sales").alias("_sales"), F.sum("profit").alias("_profit"),
        F.sum("profit_ratio").alias("_ratio"), F.count("profit_ratio").alias("_ratio_n"))
    return agg.select(
        *MONTHLY_KEYS, "total_orders",
        F.col("_sales").cast("decimal(18,2)").alias("total_revenue"),
        F.col("_profit").cast("decimal(18,2)").alias("total_profit"),
        mean_rounded(F.col("_ratio"), F.col("_ratio_n"), 4, 1, factor=100,
                     precision=10).alias("avg_margin_pct"))
