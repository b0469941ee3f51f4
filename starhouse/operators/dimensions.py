"""Calendar, lookup and seed dimensions built from staged order lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.numeric import to_decimal
from starhouse.functions.text import full_name, zip_text
from starhouse.functions.timestamps import date_key, day_name_padded, month_name_padded, wall_clock
from starhouse.operators.keys import assign_keys

# Destination attributes that make one geography row, in key order.
GEOGRAPHY_KEY_ORDER = ("market", "order_region", "order_country", "order_state", "order_city",
                       "latitude", "longitude")
GEOGRAPHY_COLUMNS = ("order_city", "order_state", "order_country", "order_region", "market",
                     "latitude", "longitude")
# Shipping attributes that make one shipping row, in key order.
SHIPPING_COLUMNS = ("shipping_mode", "delivery_status", "days_for_shipment_scheduled",
                    "days_for_shipping_real")
# Date from which seeded versions are valid.
SEED_DATE = dt.date(2019, 1, 1)


def dim_date(staged: DataFrame, ts_col: str = "order_date_dateorders") -> DataFrame:
    """One row per distinct calendar date of a non-NULL order timestamp.

    Days without orders are absent. Weekdays count Sunday 0 to Saturday 6;
    month and day names are English, padded with blanks to 9 characters.
    """
    days = staged.select(F.to_date(ts_col).alias("full_date")).where("full_date IS NOT NULL").distinct()
    return days.select(
        date_key("full_date").alias("date_id"), "full_date",
        F.year("full_date").alias("year"), F.month("full_date").alias("month"),
        month_name_padded("full_date").alias("month_name"),
        F.quarter("full_date").alias("quarter"),
        (F.dayofweek("full_date") - 1).alias("day_of_week"),
        day_name_padded("full_date").alias("day_name"))


def dim_geography(staged: DataFrame) -> DataFrame:
    """Distinct destination tuples (NULLs kept) numbered in key order, NULLs first."""
    tuples = staged.select(*GEOGRAPHY_COLUMNS).distinct()
    keyed = assign_keys(tuples, list(GEOGRAPHY_KEY_ORDER), "geography_id")
    return keyed.select("geography_id", *GEOGRAPHY_COLUMNS)


def dim_shipping(staged: DataFrame) -> DataFrame:
    """Distinct shipping tuples with delay_days = real minus scheduled days."""
    tuples = staged.select(*SHIPPING_COLUMNS).distinct()
    keyed = assign_keys(tuples, list(SHIPPING_COLUMNS), "shipping_id")
    return with_delay(keyed.select("shipping_id", *SHIPPING_COLUMNS))


def with_delay(rows: DataFrame) -> DataFrame:
    """``rows`` with delay_days, the real minus the scheduled shipping days."""
    return rows.withColumn("delay_days", F.col("days_for_shipping_real") - F.col("days_for_shipment_scheduled"))


def first_batch(staged: DataFrame, batch_col: str = "extracted_at") -> DataFrame:
    """Rows of the earliest batch. Its time is read first, so the filter reaches the scan."""
    return staged.where(F.col(batch_col) == wall_clock(staged.agg(F.min(batch_col)).first()[0]))


def latest_per_key(rows: DataFrame, key: str, payload: dict, ts_col: str = "order_date_dateorders",
                   extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per key, the payload of the row with the latest order timestamp.

    A NULL timestamp counts as latest; ties go to the highest order_item_id.
    Copies of that same line are taken as one: each payload value is its
    non-NULL value (the greatest if copies disagree). Each value is a ``max``
    over a struct led by the ordering, which Spark aggregates partially before
    the shuffle, so one very frequent key is reduced map-side rather than in
    one task.
    """
    order = [F.col(ts_col).isNull(), F.col(ts_col), F.col("order_item_id")]
    picked = (rows.where(F.col(key).isNotNull())
              .groupBy(key, *extra_keys)
              .agg(*[F.max(F.struct(*order, expr.alias("v"))).alias(f"_p_{name}")
                     for name, expr in payload.items()]))
    return picked.select(key, *extra_keys, *[F.col(f"_p_{name}.v").alias(name) for name in payload])


def customer_attributes() -> dict:
    """Customer version attributes derived from a staged row."""
    return {
        "customer_name": full_name("customer_fname", "customer_lname"),
        "segment": F.col("customer_segment"),
        "city": F.col("customer_city"),
        "state": F.col("customer_state"),
        "country": F.col("customer_country"),
        "zipcode": zip_text("customer_zipcode"),
    }


def product_attributes() -> dict:
    """Product version attributes derived from a staged row (price to 2 places)."""
    return {
        "product_name": F.col("product_name"),
        "category_name": F.col("category_name"),
        "department_name": F.col("department_name"),
        "product_price": to_decimal(F.col("product_price"), 10, 2, "product_price"),
    }


def _open_versions(df: DataFrame, seed_date: dt.date) -> DataFrame:
    return df.withColumns({
        "effective_from": F.lit(seed_date),
        "effective_to": F.lit(None).cast("date"),
        "is_current": F.lit(True),
    })


CUSTOMER_COLUMNS = ("customer_sk", "customer_id", "customer_name", "segment", "city", "state",
                    "country", "zipcode", "effective_from", "effective_to", "is_current")
PRODUCT_COLUMNS = ("product_sk", "product_id", "product_name", "category_name", "department_name",
                   "product_price", "effective_from", "effective_to", "is_current")


def seed_customers(batch: DataFrame, seed_date: dt.date = SEED_DATE) -> DataFrame:
    """One open version per customer from its latest order in the batch; keys by customer_id."""
    latest = latest_per_key(batch, "customer_id", customer_attributes())
    keyed = assign_keys(latest, ["customer_id"], "customer_sk")
    return _open_versions(keyed, seed_date).select(*CUSTOMER_COLUMNS)


def seed_products(batch: DataFrame, seed_date: dt.date = SEED_DATE) -> DataFrame:
    """One open version per product from its latest order in the batch; keys by product_id."""
    latest = latest_per_key(batch.withColumn("product_id", F.col("product_card_id")),
                            "product_id", product_attributes())
    keyed = assign_keys(latest, ["product_id"], "product_sk")
    return _open_versions(keyed, seed_date).select(*PRODUCT_COLUMNS)


def seed_products_all_variants(batch: DataFrame, seed_date: dt.date = SEED_DATE) -> DataFrame:
    """One open version per distinct product variant (the all-variants seed).

    A product whose rows disagree gets several current versions.
    """
    attrs = product_attributes()
    variants = (batch.where(F.col("product_card_id").isNotNull())
                .select(F.col("product_card_id").alias("product_id"),
                        *[expr.alias(name) for name, expr in attrs.items()])
                .distinct())
    keyed = assign_keys(variants, ["product_id", *attrs], "product_sk")
    return _open_versions(keyed, seed_date).select(*PRODUCT_COLUMNS)
