"""How the business moves: weekly lateness, returning customers, restated months, products sold together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.numeric import mean_rounded, rounded_div
from starhouse.session import reliable_checkpoint
from starhouse.sources.staging import latest_deliveries

MONEY = "decimal(18,2)"
CHANGE = "decimal(19,2)"


def _order_day() -> Column:
    return F.to_date(F.col("date_id").cast("string"), "yyyyMMdd")


def late_rate_trend_by_mode(fact: DataFrame, shipping: DataFrame) -> DataFrame:
    """Lines and late rate per Monday-to-Sunday week and shipping mode, with the change in points.

    The change compares exact rates and is rounded once. It is NULL when the
    mode has no lines, or no known risk, in the calendar week before.
    """
    weeks = (fact.join(shipping.select("shipping_id", "shipping_mode"), "shipping_id")
             .groupBy(F.trunc(_order_day(), "week").alias("week_start"), "shipping_mode")
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.count_if(F.col("late_delivery_risk") == 1).alias("late_lines"),
                  F.sum("late_delivery_risk").cast("decimal(18,0)").alias("_late"),
                  F.count("late_delivery_risk").cast("decimal(18,0)").alias("_known")))
    before = weeks.select(F.date_add("week_start", 7).alias("_week"), F.col("shipping_mode").alias("_mode"),
                          F.col("_late").alias("_late_before"), F.col("_known").alias("_known_before"))
    joined = weeks.join(before, (F.col("week_start") == F.col("_week"))
                        & F.col("shipping_mode").eqNullSafe(F.col("_mode")), "left")
    difference = F.col("_late") * F.col("_known_before") - F.col("_late_before") * F.col("_known")
    return joined.select(
        "week_start", "shipping_mode", "lines", "late_lines",
        mean_rounded(F.col("_late"), F.col("_known"), 0, 1, factor=100, precision=10).alias("late_rate_pct"),
        rounded_div(difference.cast("decimal(38,0)") * 100, F.col("_known") * F.col("_known_before"), 1,
                    precision=10).alias("change_points"))


def customer_retention(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first order and months since: customers ordering again, their share and revenue."""
    monthly = (fact.join(customers.select("customer_sk", "customer_id"), "customer_sk")
               .groupBy("customer_id", F.trunc(_order_day(), "month").alias("_month"))
               .agg(F.sum("sales").alias("_sales")))
    first = F.min("_month").over(Window.partitionBy("customer_id"))
    later = ((F.year("_month") - F.year("cohort_month")) * 12 + F.month("_month") - F.month("cohort_month"))
    cells = (monthly.withColumn("cohort_month", first)
             .groupBy("cohort_month", later.cast("int").alias("months_later"))
             .agg(F.count(F.lit(1)).alias("active_customers"),
                  F.coalesce(F.sum("_sales"), F.lit(0)).cast(MONEY).alias("revenue")))
    # Every customer is active in its own first month.
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_customers", size).select(
        "cohort_month", "months_later", "cohort_customers", "active_customers",
        rounded_div(F.col("active_customers") * 100, F.col("cohort_customers"), 1, precision=10).alias("retention_pct"),
        "revenue")


def revenue_restatements(staged: DataFrame) -> DataFrame:
    """Each batch after which an order month's lines, revenue or profit changed, with the change.

    A line's delivery replaces its earlier one, so a batch adds the new
    amounts to their month and takes the replaced ones from theirs. Only these
    differences are summed; no batch is compared with the whole history.
    """
    amounts = {"revenue": "sales", "profit": "order_profit_per_order"}
    columns = ["order_item_id", "extracted_at", "order_status", "order_date_dateorders", *amounts.values()]
    # One row per line and batch: copies within a batch are reduced as everywhere else.
    delivered = latest_deliveries(staged.select(F.struct("order_item_id", "extracted_at").alias("_delivery"), *columns[2:]),
                                  key="_delivery", order_cols=("order_status",))
    values = F.struct(F.trunc("order_date_dateorders", "month").alias("order_month"), F.lit(1).alias("lines"),
                      *[F.coalesce(F.col(source).cast(MONEY), F.lit(0).cast(MONEY)).alias(name)
                        for name, source in amounts.items()])
    stated = delivered.select("_delivery.*", values.alias("now"))
    by_line = Window.partitionBy("order_item_id").orderBy("extracted_at")
    moves = stated.withColumn("before", F.lag("now").over(by_line)).select("extracted_at", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("now").alias("v")),
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("v")))).alias("m"))
    changes = (moves.where("m.v.order_month IS NOT NULL")
               .groupBy(F.col("m.v.order_month").alias("order_month"), "extracted_at")
               .agg(*[F.sum(F.when(F.col("m.sign") == 1, F.col(f"m.v.{c}")).otherwise(-F.col(f"m.v.{c}"))).alias(f"_{c}")
                      for c in ("lines", *amounts)])
               .where("_lines != 0 OR _revenue != 0 OR _profit != 0"))
    so_far = Window.partitionBy("order_month").orderBy("extracted_at").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "order_month", "extracted_at", F.sum("_lines").over(so_far).alias("lines"),
        *[F.sum(f"_{c}").over(so_far).cast(MONEY).alias(c) for c in amounts],
        *[F.col(f"_{c}").cast(CHANGE).alias(f"{c}_change") for c in amounts])


def products_bought_together(order_lines: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with how much more often than chance they do.

    An order counts once for a product. Pairs are formed within an order and
    counted before the shuffle, so what moves is one row per pair and task.
    """
    baskets = reliable_checkpoint(
        latest_deliveries(order_lines, columns=("order_id", "product_card_id"))
        .where(F.col("product_card_id").isNotNull()).select("order_id", "product_card_id").distinct())
    orders = baskets.select("order_id").distinct().count()
    left = baskets.select("order_id", F.col("product_card_id").alias("product_a"))
    right = baskets.select("order_id", F.col("product_card_id").alias("product_b"))
    pairs = (left.join(right, "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    sold = baskets.groupBy("product_card_id").agg(F.count(F.lit(1)).alias("_orders"))
    for side in ("a", "b"):
        pairs = pairs.join(sold.select(F.col("product_card_id").alias(f"product_{side}"),
                                       F.col("_orders").alias(f"orders_{side}")), f"product_{side}")
    lift = (F.col("orders_together").cast("double") * F.lit(float(orders))
            / (F.col("orders_a").cast("double") * F.col("orders_b")))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
