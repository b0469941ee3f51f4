"""What late deliveries have in common, and what was known about a line's risk when it was ordered."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.numeric import rounded_div
from starhouse.session import reliable_checkpoint

DRIVERS = ("shipping_mode", "order_region", "category_name", "customer_segment", "type")
DRIVER_INPUTS = (*DRIVERS, "late_delivery_risk")
FEATURE_INPUTS = ("order_id", "customer_id", "order_date_dateorders", "shipping_date_dateorders", "order_region", "shipping_mode",
                  "sales", "late_delivery_risk")
ROUTE_DAYS = 28


def late_delivery_drivers(lines: DataFrame, most: int = 3) -> DataFrame:
    """Late lines of every combination of one to ``most`` attributes, against the overall late rate.

    ``excess_late_lines`` is how many more lines were late than the overall rate
    explains. Lines are counted once per combination of all attributes; the smaller
    sets add up those counts, so the lines themselves are read and shuffled once.
    Inside a set NULL is a value like any other.
    """
    late = F.count_if(F.col("late_delivery_risk") == 1)
    counts = reliable_checkpoint(lines.where("late_delivery_risk IS NOT NULL").groupBy(*DRIVERS)
                                 .agg(F.count(F.lit(1)).alias("n"), late.alias("late")))
    every = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("late"), F.lit(0)).alias("late")).first()
    sets = [[F.col(c) for c in chosen] for size in range(1, most + 1) for chosen in combinations(DRIVERS, size)]
    names = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in DRIVERS])
    summed = counts.groupingSets(sets, *[F.col(c) for c in DRIVERS]).agg(
        names.alias("attributes"), F.sum("n").alias("lines"), F.sum("late").alias("late_lines"))

    def whole(value: Column) -> Column:
        return value.cast("decimal(18,0)")

    expected = whole(F.col("lines")) * whole(F.lit(every["late"]))
    excess = whole(F.col("late_lines")) * whole(F.lit(every["n"])) - expected
    return summed.select(
        "attributes", *DRIVERS, "lines", "late_lines",
        rounded_div(F.col("late_lines") * 100, F.col("lines"), 1, 10).alias("late_rate_pct"),
        rounded_div(excess, F.lit(every["n"]), 1, 18).alias("excess_late_lines"))


def _seconds(col: str) -> Column:
    """Seconds since 1970 of a wall-clock time, whatever the session's zone is."""
    c = F.col(col)
    return (F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long") * 86400
            + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c).cast("long"))


def _late_before(lines: DataFrame, keys: Sequence[str], prefix: str, seconds: int | None = None) -> DataFrame:
    """Per ``keys`` and order time: labelled and late lines of those keys shipped before it.

    With ``seconds``, only lines shipped at most that long before count: each is taken
    off the running totals again when that time has passed, so every instant is read
    once however many lines a period holds. Lines are added up per instant first, so a
    window holds two rows per instant of the calendar at most, however many lines a key has.
    """
    known = lines.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    shipped = (known.where("_ship IS NOT NULL AND late_delivery_risk IS NOT NULL")
               .select(*keys, F.col("_ship").alias("_at"), F.lit(1).alias("n"), F.col("late_delivery_risk").alias("late"), F.lit(False).alias("_asked")))
    asked = known.where("_at IS NOT NULL").select(*keys, "_at", F.lit(0).alias("n"), F.lit(0).alias("late"), F.lit(True).alias("_asked"))
    events = shipped.unionByName(asked)
    if seconds is not None:
        events = events.unionByName(shipped.withColumns({"_at": F.col("_at") + seconds, "n": -F.col("n"), "late": -F.col("late")}))
    instants = events.groupBy(*keys, "_at").agg(F.sum("n").alias("n"), F.sum("late").alias("late"), F.max("_asked").alias("_asked"))
    before = Window.partitionBy(*keys).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    return (instants.select(*keys, "_at", "_asked", F.sum("n").over(before).alias(f"{prefix}_n"), F.sum("late").over(before).alias(f"{prefix}_late"))
            .where(F.col("_asked") & (F.col(f"{prefix}_n") > 0)).drop("_asked"))


def _ordered_before(lines: DataFrame) -> DataFrame:
    """Per customer and order time: orders and sales before it, and the last two times of different orders.

    ``_last`` is the customer's latest earlier instant and ``_last_order`` its only order
    (NULL if it has several); ``_other`` is the latest one before with another order.
    """
    per_order = (lines.where("_at IS NOT NULL").groupBy("customer_id", "order_id", "_at").agg(F.sum("_sales").alias("sales")))
    first = F.col("_at") == F.min("_at").over(Window.partitionBy("customer_id", "order_id"))
    instants = (per_order.withColumn("_new", F.when(first & F.col("order_id").isNotNull(), 1).otherwise(0))
                .groupBy("customer_id", "_at").agg(
                    F.sum("_new").alias("orders"), F.sum("sales").alias("sales"),
                    F.when((F.count("*") == 1), F.max("order_id")).alias("_order")))
    by_time = Window.partitionBy("customer_id").orderBy("_at")
    before = by_time.rowsBetween(Window.unboundedPreceding, -1)
    same = F.coalesce(F.col("_order") == F.lag("_order").over(by_time), F.lit(False))
    turned = instants.withColumn("_turn", F.when(~same, F.lag("_at").over(by_time)))
    return (turned.withColumn("_before_turn", F.last("_turn", ignorenulls=True).over(by_time))
            .select("customer_id", "_at", F.sum("orders").over(before).alias("_orders"), F.sum("sales").over(before).alias("_all_sales"),
                    F.lag("_at").over(by_time).alias("_last"), F.lag("_order").over(by_time).alias("_last_order"),
                    F.lag("_before_turn").over(by_time).alias("_other")))


def _own_order_before(lines: DataFrame) -> DataFrame:
    """Per order and order time: the sales of its own earlier lines; only orders with lines of several times have any."""
    instants = lines.where("_at IS NOT NULL AND order_id IS NOT NULL").groupBy("customer_id", "order_id", "_at").agg(F.sum("_sales").alias("sales"))
    before = Window.partitionBy("customer_id", "order_id").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    return (instants.select("customer_id", "order_id", "_at", F.count("*").over(before).alias("_n"),
                            F.sum("sales").over(before).alias("_own_sales")).where("_n > 0").withColumn("_own", F.lit(1)).drop("_n"))


def late_risk_features(lines: DataFrame) -> DataFrame:
    """What was known about each line's customer and route when it was ordered.

    ``lines`` has one row per order line. Only what lies before the order time counts:
    earlier orders of the customer, and lines shipped by then, since whether a line is
    late shows when it ships. Lines of the same order never count. Shares are NULL where
    nothing was known; the route share covers the last 28 days.

    Running totals are made per customer or route over all lines, then those of the
    line's own order are taken off again.
    """
    events = reliable_checkpoint(lines.select(
        "order_item_id", "order_id", "customer_id", "order_region", "shipping_mode", "late_delivery_risk",
        F.col("sales").cast("decimal(18,2)").alias("_sales"), _seconds("order_date_dateorders").alias("_at"),
        _seconds("shipping_date_dateorders").alias("_ship")))
    buyers, route, window = events.where("customer_id IS NOT NULL"), ["order_region", "shipping_mode"], ROUTE_DAYS * 86400
    found = (buyers.where("_at IS NOT NULL")
             .join(_ordered_before(buyers), ["customer_id", "_at"], "left")
             .join(_own_order_before(buyers), ["customer_id", "order_id", "_at"], "left")
             .join(_late_before(buyers, ["customer_id"], "_c"), ["customer_id", "_at"], "left")
             .join(_late_before(buyers, ["customer_id", "order_id"], "_co"), ["customer_id", "order_id", "_at"], "left")
             .join(_late_before(events, route, "_r", window), [*route, "_at"], "left")
             .join(_late_before(events, [*route, "order_id"], "_ro", window), [*route, "order_id", "_at"], "left"))

    def zero(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0))

    def share(every: str, own: str) -> Column:
        n = zero(f"{every}_n") - zero(f"{own}_n")
        return F.when(n > 0, (zero(f"{every}_late") - zero(f"{own}_late")).cast("double") / n)

    other = F.coalesce(F.col("_last_order") != F.col("order_id"), F.lit(True))
    last = F.when(other, F.col("_last")).otherwise(F.col("_other"))
    return found.select(
        "order_item_id", (zero("_orders") - zero("_own")).cast("bigint").alias("prior_orders"),
        (zero("_all_sales") - zero("_own_sales")).cast("decimal(18,2)").alias("prior_sales"),
        (F.floor(F.col("_at") / 86400) - F.floor(last / 86400)).cast("int").alias("days_since_last"),
        share("_c", "_co").alias("customer_late_share"), share("_r", "_ro").alias("route_late_share"))
