"""The order-line fact table and the lookups that feed it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.numeric import to_decimal, to_int
from starhouse.functions.timestamps import date_key
from starhouse.operators.dimensions import GEOGRAPHY_COLUMNS, SHIPPING_COLUMNS
from starhouse.operators.joins import BROADCAST_MAX_IDS, bind_versions, resolve_overlaps
from starhouse.session import reliable_checkpoint
from starhouse.sources.staging import latest_deliveries

# Fact measures: (fact column, staged column, precision, scale); scale None means int.
MEASURES = (
    ("quantity", "order_item_quantity", None, None),
    ("unit_price", "order_item_product_price", 10, 2),
    ("discount_amount", "order_item_discount", 10, 2),
    ("discount_rate", "order_item_discount_rate", 6, 4),
    ("line_total", "order_item_total", 12, 2),
    ("sales", "sales", 12, 2),
    ("benefit", "benefit_per_order", 12, 2),
    ("profit", "order_profit_per_order", 12, 2),
    ("profit_ratio", "order_item_profit_ratio", 6, 4),
    ("late_delivery_risk", "late_delivery_risk", None, None),
)
# Text labels carried into the fact: (fact column, staged column, maximum length).
LABELS = (("order_status", "order_status", 50), ("payment_type", "type", 50))

FACT_COLUMNS = ("order_item_id", "order_id", "customer_sk", "product_sk", "date_id",
                "geography_id", "shipping_id", "quantity", "unit_price", "discount_amount",
                "discount_rate", "line_total", "sales", "benefit", "profit", "profit_ratio",
                "late_delivery_risk", "order_status", "payment_type")

# Geography attributes matched with plain equality (a NULL never matches)...
GEOGRAPHY_STRICT = ("order_city", "order_country", "order_region")
# ...and the rest of the destination tuple, matched NULL-safely.
GEOGRAPHY_NULL_SAFE = ("order_state", "market", "latitude", "longitude")


def _checked_text(col: str, limit: int) -> F.Column:
    c = F.col(col)
    return F.when(F.length(c) > limit,
                  F.raise_error(F.concat(F.lit(f"text longer than {limit} characters: "), c))
                  .cast("string")).otherwise(c)


def conform_measures(lines: DataFrame) -> list:
    """Typed fact measures and labels: decimals rounded half away from zero.

    A value too large for its type, or a label over 50 characters, fails the
    job instead of being cut or nulled.
    """
    cols = []
    for name, source, precision, scale in MEASURES:
        if scale is None:
            cols.append(to_int(F.col(source), name).alias(name))
        else:
            cols.append(to_decimal(F.col(source), precision, scale, name).alias(name))
    cols += [_checked_text(source, limit).alias(name) for name, source, limit in LABELS]
    return cols


def conform(lines: DataFrame, ts_col: str = "order_date_dateorders") -> DataFrame:
    """Measures of each line typed to the warehouse's declared types, with date_id."""
    return lines.select("order_item_id", "order_id", date_key(ts_col).alias("date_id"),
                        *conform_measures(lines))


def lookup_geography(lines: DataFrame, geography: DataFrame, literal: bool = False) -> DataFrame:
    """Left join adding geography_id.

    By default the whole destination tuple must match (city, country and
    region by plain equality, the rest NULL-safely), so a line never
    multiplies. ``literal`` joins on city, country and region only, so the
    lines of a city reported with two latitudes multiply.
    """
    g = geography.select("geography_id", *[F.col(c).alias(f"_g_{c}") for c in GEOGRAPHY_COLUMNS])
    cond = [F.col(c) == F.col(f"_g_{c}") for c in GEOGRAPHY_STRICT]
    if not literal:
        cond += [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in GEOGRAPHY_NULL_SAFE]
    joined = lines.join(g, cond, "left")
    return joined.drop(*[f"_g_{c}" for c in GEOGRAPHY_COLUMNS])


def lookup_shipping(lines: DataFrame, shipping: DataFrame) -> DataFrame:
    """Left join adding shipping_id on all four shipping attributes (plain equality)."""
    s = shipping.select("shipping_id", *[F.col(c).alias(f"_s_{c}") for c in SHIPPING_COLUMNS])
    cond = [F.col(c) == F.col(f"_s_{c}") for c in SHIPPING_COLUMNS]
    return lines.join(s, cond, "left").drop(*[f"_s_{c}" for c in SHIPPING_COLUMNS])


# Staged columns the fact reads.
FACT_INPUTS = ("order_id", "customer_id", "product_card_id", "order_date_dateorders", "type",
               *GEOGRAPHY_COLUMNS, *SHIPPING_COLUMNS, *[m[1] for m in MEASURES])


def bindable(lines: DataFrame) -> DataFrame:
    """The lines that have a customer, a product and an order date, with their order day."""
    return (lines.where(F.col("customer_id").isNotNull() & F.col("product_card_id").isNotNull()
                        & F.col("order_date_dateorders").isNotNull())
            .withColumn("_order_day", F.to_date("order_date_dateorders")))


# From so many delivered rows on, finding the repeated lines first costs less than aggregating all lines.
SPLIT_MIN_ROWS = 1_000_000


def latest_lines(staged: DataFrame, min_rows: int = SPLIT_MIN_ROWS) -> DataFrame:
    """The fact's columns of each line's latest delivery, as ``latest_deliveries`` picks it.

    Most lines are delivered once. In a large table only the others are aggregated:
    their ids go to the rows, and all other rows pass without a sort or a shuffle.
    """
    if staged.count() < min_rows:
        return latest_deliveries(staged, columns=FACT_INPUTS)
    repeated = reliable_checkpoint(staged.groupBy(F.col("order_item_id").alias("_repeated")).count()
                                   .where("count > 1 AND _repeated IS NOT NULL").select("_repeated"))
    if repeated.count() > BROADCAST_MAX_IDS:
        return latest_deliveries(staged, columns=FACT_INPUTS)
    is_repeated = F.col("order_item_id") == F.col("_repeated")
    once = staged.where("order_item_id IS NOT NULL").join(F.broadcast(repeated), is_repeated, "left_anti")
    several = staged.join(F.broadcast(repeated), is_repeated, "left_semi").unionByName(staged.where("order_item_id IS NULL"))
    latest = latest_deliveries(several, columns=FACT_INPUTS)
    return once.select(*latest.columns).unionByName(latest)


def bindable_lines(staged: DataFrame) -> DataFrame:
    """Latest delivery of each line that has a customer, a product and an order date."""
    return bindable(latest_lines(staged))


def fact_orders(staged: DataFrame, customers: DataFrame, products: DataFrame,
                geography: DataFrame, shipping: DataFrame, literal_geography: bool = False,
                customer_rows: int | None = None, product_rows: int | None = None) -> DataFrame:
    """One fact row per order line, bound to the versions valid on its order date.

    ``staged`` holds typed staging rows (all deliveries); the latest delivery
    of each line is used. Lines without customer, product or order date, or
    with no valid version, are left out (reconcile_fact reports them). When
    several versions are valid the largest surrogate key wins; that choice is
    made on the dimension, before the join. ``customer_rows`` and
    ``product_rows`` are known size bounds that allow a broadcast join.
    """
    return bind_lines(bindable_lines(staged), customers, products, geography, shipping, literal_geography,
                      customer_rows, product_rows)


def bind_lines(lines: DataFrame, customers: DataFrame, products: DataFrame, geography: DataFrame, shipping: DataFrame,
               literal_geography: bool = False, customer_rows: int | None = None,
               product_rows: int | None = None) -> DataFrame:
    """Fact rows of ``bindable`` lines, one row per line already."""
    bound = bind_versions(lines, resolve_overlaps(customers, "customer_id", "customer_sk"),
                          "customer_id", "customer_id", "customer_sk", "_order_day", customer_rows)
    bound = bind_versions(bound, resolve_overlaps(products, "product_id", "product_sk"),
                          "product_card_id", "product_id", "product_sk", "_order_day", product_rows)
    bound = lookup_geography(bound, geography, literal=literal_geography)
    bound = lookup_shipping(bound, shipping)
    return bound.select("order_item_id", "order_id", "customer_sk", "product_sk",
                        date_key("_order_day").alias("date_id"), "geography_id", "shipping_id",
                        *conform_measures(bound))
