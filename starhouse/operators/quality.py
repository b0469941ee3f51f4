"""Data-quality checks that return the violating rows (empty means clean).

Parquet tables cannot enforce primary keys, foreign keys or NOT NULL, so the
warehouse checks them as jobs and refuses to publish marts when one fails.
Every check aggregates before it joins, so it shuffles per-key counts rather
than fact rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.numeric import rounded_div
from starhouse.operators.dimensions import customer_attributes, product_attributes
from starhouse.operators.joins import bind_versions, resolve_overlaps
from starhouse.sources.staging import latest_deliveries


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every named table, sorted by table name."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name")


def orphan_count(fact: DataFrame) -> DataFrame:
    """Fact rows lacking a customer or product key; expected to be zero."""
    return fact.agg(F.count_if(F.col("customer_sk").isNull() | F.col("product_sk").isNull())
                    .alias("orphans"))


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values that are repeated or NULL, with their number of rows (NULLs counted together)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where((F.col("occurrences") > 1) | F.col(key).isNull())


def check_foreign_key(fact: DataFrame, references: list[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """Non-NULL fact keys absent from their dimension.

    ``references`` lists (reference name, fact column, dimension, dimension
    column). One row per (reference, missing key) with the fact rows carrying it.
    """
    parts = []
    for name, col, dim, dim_col in references:
        used = (fact.where(F.col(col).isNotNull()).groupBy(col)
                .agg(F.count(F.lit(1)).alias("fact_rows")))
        known = dim.select(F.col(dim_col).alias("_known")).distinct()
        missing = used.join(known, F.col(col) == F.col("_known"), "left_anti")
        parts.append(missing.select(F.lit(name).alias("reference"),
                                    F.col(col).cast("bigint").alias("key_value"), "fact_rows"))
    return reduce(DataFrame.unionByName, parts)


def check_not_null(tables: list[tuple[str, DataFrame, str, list[str]]]) -> DataFrame:
    """One row per (table, row key, column) where a required column is NULL.

    ``tables`` lists (table name, frame, row key column, required columns).
    """
    parts = []
    for name, df, sk, cols in tables:
        missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]),
                           lambda x: x.isNotNull())
        parts.append(df.select(F.lit(name).alias("table_name"), F.col(sk).cast("bigint").alias("sk"),
                               F.explode(missing).alias("column_name")))
    return reduce(DataFrame.unionByName, parts)


def reconcile_fact(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged lines the fact lost or duplicated, with the first reason that applies."""
    lines = latest_deliveries(staged, columns=("customer_id", "product_card_id",
                                               "order_date_dateorders")).select(
        "order_item_id",
        F.when(F.col("customer_id").isNull(), "no_customer")
        .when(F.col("product_card_id").isNull(), "no_product")
        .when(F.col("order_date_dateorders").isNull(), "no_date").alias("_why"))
    counts = fact.groupBy(F.col("order_item_id").alias("_fid")).agg(F.count(F.lit(1)).alias("fact_rows"))
    joined = lines.join(counts, F.col("order_item_id") == F.col("_fid"), "left")
    rows = F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint")
    reason = (F.when(F.col("_why").isNotNull(), F.col("_why"))
              .when(rows == 0, "no_version").when(rows > 1, "duplicated"))
    return joined.select("order_item_id", rows.alias("fact_rows"), reason.alias("reason")) \
        .where(F.col("fact_rows") != 1)


def quarantine_rules() -> list[tuple[str, F.Column]]:
    """Validation rules of typed staged lines: (reason, condition that fails the row)."""
    return [
        ("null_customer", F.col("customer_id").isNull()),
        ("null_product", F.col("product_card_id").isNull()),
        ("bad_order_date", F.col("order_date_dateorders").isNull()),
        ("bad_quantity", F.col("order_item_quantity").isNull() | (F.col("order_item_quantity") < 1)),
        ("ship_before_order", F.col("shipping_date_dateorders") < F.col("order_date_dateorders")),
    ]


def failed_rules() -> F.Column:
    """Array of the rule names a typed staged row fails (empty when it passes)."""
    return F.filter(F.array(*[F.when(cond, F.lit(reason)) for reason, cond in quarantine_rules()]),
                    lambda x: x.isNotNull())


def quarantine(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split typed staged rows into (passing rows unchanged, one row per failed rule)."""
    flagged = staged.withColumn("_failed", failed_rules())
    passing = flagged.where(F.size("_failed") == 0).drop("_failed")
    rejected = flagged.select("order_item_id", "extracted_at", F.explode("_failed").alias("reason"))
    return passing, rejected


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, NULL share (1 dp), exact distinct values, min and max as text.

    NULLs, minima and maxima come from one aggregate in each column's own
    type. Distinct counts unpivot to (column, value text), de-duplicate with a
    partial aggregate before the shuffle, and count per column, instead of
    one distinct aggregate per column.
    """
    cols = df.columns
    stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count(F.col(c)).alias(f"n_{i}") for i, c in enumerate(cols)],
                   *[F.min(c).cast("string").alias(f"lo_{i}") for i, c in enumerate(cols)],
                   *[F.max(c).cast("string").alias(f"hi_{i}") for i, c in enumerate(cols)])
    per_col = stats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                 (F.col("_rows") - F.col(f"n_{i}")).alias("nulls"),
                 F.col(f"lo_{i}").alias("min_value"), F.col(f"hi_{i}").alias("max_value"))
        for i, c in enumerate(cols)])).alias("s")).select("s.*")
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
        for c in cols])).alias("s")).select("s.*").where(F.col("v").isNotNull())
    distinct = (values.distinct().groupBy("column_name")
                .agg(F.count(F.lit(1)).alias("distinct_values")))
    out = per_col.join(distinct, "column_name", "left")
    return out.select("column_name", "rows", "nulls",
                      rounded_div(F.col("nulls") * 100, F.col("rows"), 1, precision=10).alias("null_pct"),
                      F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
                      "min_value", "max_value")


# Attributes delivered with an order line, by the version column they must equal.
CUSTOMER_COMPARED = ("segment", "city", "state", "country", "zipcode")
PRODUCT_COMPARED = ("product_name", "category_name", "department_name", "product_price")
MISMATCH_INPUTS = ("customer_id", "product_card_id", "order_date_dateorders", "customer_fname", "customer_lname", "customer_segment",
                   "customer_city", "customer_state", "customer_country", "customer_zipcode", *PRODUCT_COMPARED)


def order_time_mismatches(lines: DataFrame, customers: DataFrame, products: DataFrame, customer_rows: int | None = None,
                          product_rows: int | None = None) -> DataFrame:
    """Attributes of each line that differ from the customer or product version its fact is bound to.

    ``lines`` are bindable order lines, one row each. One row per line and differing
    attribute; two NULLs are equal, case and blanks count. No rows mean that every order
    is bound to the attributes it was placed with.
    """
    delivered = customer_attributes() | product_attributes()
    placed = lines.select("order_item_id", "customer_id", "product_card_id", "_order_day",
                          *[delivered[c].alias(f"_o_{c}") for c in (*CUSTOMER_COMPARED, *PRODUCT_COMPARED)])
    bound = bind_versions(placed, resolve_overlaps(customers, "customer_id", "customer_sk"),
                          "customer_id", "customer_id", "customer_sk", "_order_day", customer_rows)
    bound = bind_versions(bound, resolve_overlaps(products, "product_id", "product_sk"),
                          "product_card_id", "product_id", "product_sk", "_order_day", product_rows)
    price = F.col("product_price").cast("decimal(10,2)")
    bound = (bound.join(customers.select("customer_sk", *[F.col(c).alias(f"_v_{c}") for c in CUSTOMER_COMPARED]), "customer_sk")
             .join(products.withColumn("product_price", price).select("product_sk", *[F.col(c).alias(f"_v_{c}") for c in PRODUCT_COMPARED]),
                   "product_sk"))
    pairs = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(sk).alias("version_sk"), F.col(f"_o_{c}").cast("string").alias("order_value"),
                               F.col(f"_v_{c}").cast("string").alias("version_value"))
                      for sk, compared in (("customer_sk", CUSTOMER_COMPARED), ("product_sk", PRODUCT_COMPARED)) for c in compared])
    differing = F.filter(pairs, lambda p: ~p["order_value"].eqNullSafe(p["version_value"]))
    return bound.select("order_item_id", F.inline(differing))
