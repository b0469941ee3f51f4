"""Staging of the monthly history export.

The export carries one row per order line per delivery. Staging keeps every
delivered row, drops two useless columns and types the two timestamp columns.
Later steps pick the latest delivery of each line from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.timestamps import with_parsed_timestamps

# Columns of the export that carry no information (always empty, or an image URL).
DROPPED_COLUMNS = ("product_description", "product_image")
# Export columns holding timestamps as text.
TIMESTAMP_COLUMNS = ("order_date_dateorders", "shipping_date_dateorders")


def drop_columns(df: DataFrame, names=DROPPED_COLUMNS) -> DataFrame:
    """Drop the named columns; names that are absent are ignored."""
    return df.drop(*names)


def parse_timestamps(df: DataFrame, names=TIMESTAMP_COLUMNS) -> DataFrame:
    """Replace each named text column by its parsed timestamp_ntz (NULL if unparseable)."""
    return with_parsed_timestamps(df, names)


def stage_history(order_lines: DataFrame) -> DataFrame:
    """Typed staging rows: every delivered row kept, in the export's column order."""
    return parse_timestamps(drop_columns(order_lines))


def parsed_timestamps(order_lines: DataFrame) -> DataFrame:
    """Per delivered row: the line, its batch and both parsed timestamps."""
    parsed = with_parsed_timestamps(order_lines.select(
        "order_item_id", "extracted_at", F.col("order_date_dateorders").alias("order_ts"),
        F.col("shipping_date_dateorders").alias("ship_ts")), ("order_ts", "ship_ts"))
    return parsed


def latest_deliveries(staged: DataFrame, key: str = "order_item_id",
                      order_cols=("extracted_at", "order_status"), columns=None) -> DataFrame:
    """One row per line: its latest delivery.

    The delivery with the latest extracted_at wins; ties go to the greatest
    order_status (NULL least). Copies still tied describe the same delivery
    and are taken as one: each column keeps its non-NULL value (the greatest
    if copies disagree). Copies are merged first, then each line's deliveries are
    compared as whole rows, so a row carries its delivery order once. Spark aggregates
    both steps partially before their shuffle, so heavily repeated lines collapse
    map-side instead of landing in one task.
    ``columns`` limits the carried columns; name what is needed, since the
    aggregates hide unused columns from Catalyst's column pruning.
    """
    if columns is not None:
        keep = [key, *order_cols, *[c for c in columns if c != key and c not in order_cols]]
        staged = staged.select(*keep)
    payload = [c for c in staged.columns if c != key and c not in order_cols]
    merged = staged.groupBy(key, *order_cols).agg(*[F.max(c).alias(c) for c in payload]) if payload else staged
    picked = merged.groupBy(key).agg(F.max(F.struct(*order_cols, *payload)).alias("_latest"))
    return picked.select(*[F.col(key) if c == key else F.col(f"_latest.{c}").alias(c) for c in staged.columns])


def dedupe_deliveries(order_lines: DataFrame) -> DataFrame:
    """Latest delivery of each order line with the number of deliveries it had."""
    best = F.max(F.struct("extracted_at", "order_status"))
    return (order_lines.groupBy("order_item_id")
            .agg(best.alias("_best"), F.count(F.lit(1)).alias("deliveries"))
            .select("order_item_id", F.col("_best.extracted_at").alias("extracted_at"),
                    F.col("_best.order_status").alias("order_status"), "deliveries"))
