"""Business questions answered from the marts and the fact table.

Rankings number mart rows, whose count is bounded by the number of markets,
regions, modes, categories or months, never by the number of order lines, so
a global ordering window over them is cheap. Questions over the fact table
aggregate first and rank the small aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.numeric import mean_rounded, rounded_div

FRAUD_STATUS = "SUSPECTED_FRAUD"


def _ranked(df: DataFrame, order: list, cols: list) -> DataFrame:
    position = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.select(position.alias("position"), *cols).orderBy("position")


def late_delivery_ranking(delivery_mart: DataFrame) -> DataFrame:
    """Mart rows ranked by late rate, worst first (one row per market, region and mode)."""
    order = [F.col("late_rate_pct").desc_nulls_first(), F.col("avg_delay_days").desc_nulls_first(),
             F.col("market").asc_nulls_first(), F.col("shipping_mode").asc_nulls_first(),
             F.col("order_region").asc_nulls_first()]
    return _ranked(delivery_mart, order, ["market", "shipping_mode", "late_rate_pct",
                                          "avg_delay_days"])


def category_profit_ranking(product_mart: DataFrame) -> DataFrame:
    """Categories ranked by total profit, highest first."""
    order = [F.col("total_profit").desc_nulls_first(), F.col("category_name").asc_nulls_first(),
             F.col("department_name").asc_nulls_first()]
    return _ranked(product_mart, order, ["category_name", "total_profit",
                                         "avg_profit_per_order", "avg_margin_pct"])


def monthly_market_trend(monthly_mart: DataFrame) -> DataFrame:
    """Months in calendar order, markets within a month by revenue."""
    order = [F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first(),
             F.col("total_revenue").desc_nulls_first(), F.col("market").asc_nulls_first()]
    return _ranked(monthly_mart, order, ["year", "month", "market", "total_revenue",
                                         "total_profit", "avg_margin_pct"])


def month_over_month(monthly_mart: DataFrame) -> DataFrame:
    """Revenue and profit change per market against the immediately preceding month.

    A self-join on (market, month index - 1) rather than ``lag``, so a market
    missing a month compares with nothing instead of an older month.
    """
    m = monthly_mart.select("year", "month", "market", "total_revenue", "total_profit",
                            (F.col("year") * 12 + F.col("month") - 1).alias("_idx"))
    prev = m.select(F.col("market").alias("_p_market"), (F.col("_idx") + 1).alias("_p_idx"),
                    F.col("total_revenue").alias("_p_revenue"),
                    F.col("total_profit").alias("_p_profit"))
    joined = m.join(prev, (F.col("_idx") == F.col("_p_idx"))
                    & F.col("market").eqNullSafe(F.col("_p_market")), "left")
    return joined.select(
        "year", "month", "market", "total_revenue", "total_profit",
        (F.col("total_revenue") - F.col("_p_revenue")).cast("decimal(19,2)").alias("revenue_change"),
        (F.col("total_profit") - F.col("_p_profit")).cast("decimal(19,2)").alias("profit_change"),
    ).orderBy("year", "month", F.col("market").asc_nulls_first())


def late_risk_share(fact: DataFrame) -> DataFrame:
    """Share of fact lines flagged at risk of late delivery, in percent (1 dp)."""
    agg = fact.agg(F.count(F.lit(1)).alias("total_lines"),
                   F.count_if(F.col("late_delivery_risk") == 1).alias("late_lines"))
    return agg.select("total_lines", "late_lines",
                      rounded_div(F.col("late_lines") * 100, F.col("total_lines"), 1,
                                  precision=10).alias("late_risk_pct"))


def delay_by_shipping_mode(fact: DataFrame, shipping: DataFrame) -> DataFrame:
    """Mean delay per shipping mode over lines, and its difference to the overall mean.

    Both means are exact; the difference s1/c1 - s/c is computed as one
    fraction and rounded once. The overall figures come from the per-mode
    aggregate (a handful of rows), not from a second pass over the fact.
    """
    per_mode = (fact.select("shipping_id").join(shipping.select("shipping_id", "shipping_mode",
                                                                "delay_days"), "shipping_id")
                .groupBy("shipping_mode")
                .agg(F.count(F.lit(1)).alias("lines"), F.sum("delay_days").alias("_s"),
                     F.count("delay_days").alias("_c")))
    everything = Window.partitionBy()
    with_all = per_mode.withColumns({"_s_all": F.sum("_s").over(everything),
                                     "_c_all": F.sum("_c").over(everything)})
    diff_num = F.col("_s") * F.col("_c_all") - F.col("_s_all") * F.col("_c")
    return with_all.select(
        "shipping_mode", "lines",
        rounded_div(F.col("_s"), F.col("_c"), 2, precision=10).alias("avg_delay_days"),
        rounded_div(diff_num, F.col("_c") * F.col("_c_all"), 2, precision=10)
        .alias("extra_days_vs_all"))


def category_leaders(fact: DataFrame, products: DataFrame) -> DataFrame:
    """The category with the largest total profit and the one with the largest mean profit.

    Categories are those of the version each fact is bound to. Ties go to
    the smallest category name, NULL first.
    """
    per_cat = (fact.select("product_sk", "profit")
               .join(products.select("product_sk", "category_name"), "product_sk")
               .groupBy("category_name")
               .agg(F.sum("profit").alias("_total"), F.count("profit").alias("_n")))
    scored = per_cat.withColumn("_mean", mean_rounded(F.col("_total"), F.col("_n"), 2, 12))
    name = F.col("category_name").asc_nulls_first()

    def best(measure: str, value: str, rounded) -> DataFrame:
        rank = F.row_number().over(Window.orderBy(F.col(value).desc_nulls_last(), name))
        return (scored.withColumn("_rank", rank).where("_rank = 1")
                .select(F.lit(measure).alias("measure"), "category_name",
                        rounded.cast("decimal(18,2)").alias("value")))

    return best("total_profit", "_total", F.col("_total")).unionByName(
        best("avg_profit", "_mean", mean_rounded(F.col("_total"), F.col("_n"), 2, 2)))


def top_markets(fact: DataFrame, geography: DataFrame, k: int = 2) -> DataFrame:
    """The k markets with the highest revenue (ties by market, NULL first)."""
    per_market = (fact.select("geography_id", "sales")
                  .join(geography.select("geography_id", "market"), "geography_id")
                  .groupBy("market").agg(F.sum("sales").cast("decimal(18,2)").alias("total_revenue")))
    order = [F.col("total_revenue").desc_nulls_last(), F.col("market").asc_nulls_first()]
    ranked = per_market.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.where(F.col("position") <= k).select("position", "market", "total_revenue") \
        .orderBy("position")


def fraud_summary(fact: DataFrame) -> DataFrame:
    """Share of suspected-fraud lines and their mean profit against the overall mean."""
    fraud = F.col("order_status") == F.lit(FRAUD_STATUS)
    agg = fact.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(fraud).alias("fraud_lines"),
        F.sum(F.when(fraud, F.col("profit"))).alias("_fs"),
        F.count(F.when(fraud, F.col("profit"))).alias("_fc"),
        F.sum("profit").alias("_s"), F.count("profit").alias("_c"))
    return agg.select(
        "total_lines", "fraud_lines",
        rounded_div(F.col("fraud_lines") * 100, F.col("total_lines"), 1,
                    precision=10).alias("fraud_pct"),
        mean_rounded(F.col("_fs"), F.col("_fc"), 2, 2, precision=12).alias("fraud_avg_profit"),
        mean_rounded(F.col("_s"), F.col("_c"), 2, 2, precision=12).alias("overall_avg_profit"))
