"""Type 1 maintenance of the geography lookup: corrections overwrite in place."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.operators.dimensions import dim_geography
from starhouse.operators.keys import assign_keys, max_key

# Natural key of a destination, in key order.
LOCATION_KEY = ("market", "order_region", "order_country", "order_state", "order_city")
OUTPUT_COLUMNS = ("geography_id", "order_city", "order_state", "order_country", "order_region",
                  "market", "latitude", "longitude")


def _coordinates(rows: DataFrame, pick) -> DataFrame:
    chosen = rows.groupBy(*LOCATION_KEY).agg(
        pick(F.struct("order_item_id", "latitude", "longitude")).alias("_c"))
    return chosen.select(*LOCATION_KEY, F.col("_c.latitude").alias("latitude"),
                         F.col("_c.longitude").alias("longitude"))


def extend_lookup(known: DataFrame, rows: DataFrame, key: str, key_order: Sequence[str]) -> DataFrame:
    """``known`` with the new tuples of ``rows`` numbered after its largest key, in ``key_order``; its own keys stay."""
    old = known.select(*[F.col(c).alias(f"_k_{c}") for c in key_order])
    fresh = rows.select(*key_order).distinct().join(
        old, [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in key_order], "left_anti")
    numbered = assign_keys(fresh, list(key_order), key, start=max_key(known, key))
    return known.unionByName(numbered.select(*known.columns))


def scd1_merge(base: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge batch coordinates into a keyed location dimension.

    Locations in both keep their geography_id and take the batch's
    coordinates; base-only locations are unchanged; new locations get ids
    after the base maximum, in key order (NULLs first).
    """
    b = batch.select(*[F.col(c).alias(f"_n_{c}") for c in (*LOCATION_KEY, "latitude", "longitude")],
                     F.lit(True).alias("_in_batch"))
    cond = [F.col(c).eqNullSafe(F.col(f"_n_{c}")) for c in LOCATION_KEY]
    joined = base.join(b, cond, "full")
    in_base = F.col("geography_id").isNotNull()
    from_batch = F.coalesce("_in_batch", F.lit(False))
    known = joined.where(in_base).select(
        "geography_id", *LOCATION_KEY,
        *[F.when(from_batch, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c)
          for c in ("latitude", "longitude")])
    fresh = joined.where(~in_base).select(
        *[F.col(f"_n_{c}").alias(c) for c in (*LOCATION_KEY, "latitude", "longitude")])
    numbered = assign_keys(fresh, list(LOCATION_KEY), "geography_id", start=max_key(base, "geography_id"))
    return known.unionByName(numbered.select(*known.columns)).select(*OUTPUT_COLUMNS)


def scd1_merge_coordinates(order_lines: DataFrame, split_at: dt.datetime) -> DataFrame:
    """Base dimension from batches before ``split_at``, merged with the later batches.

    Base coordinates of a location come from its row with the smallest
    order_item_id (ties: smallest latitude); batch corrections from its row
    with the largest order_item_id (ties: largest latitude).
    """
    early = order_lines.where(F.col("extracted_at") < F.lit(split_at))
    late = order_lines.where(F.col("extracted_at") >= F.lit(split_at))
    base = assign_keys(_coordinates(early, F.min), list(LOCATION_KEY), "geography_id")
    return scd1_merge(base, _coordinates(late, F.max))


def repeated_coordinates(order_lines: DataFrame) -> DataFrame:
    """One row per coordinate pair of each location reported with more than one, keyed as in dim_geography.

    ``lines`` counts order lines once however often they were delivered.
    """
    tuple_columns = [*LOCATION_KEY, "latitude", "longitude"]
    per_line = order_lines.groupBy(*tuple_columns, "order_item_id").agg(F.max("extracted_at").alias("last"))
    pairs = per_line.groupBy(*tuple_columns).agg(F.count(F.lit(1)).alias("lines"), F.max("last").alias("last_extracted_at"))
    several = pairs.withColumn("_pairs", F.count(F.lit(1)).over(Window.partitionBy(*LOCATION_KEY))).where("_pairs > 1")
    keyed = dim_geography(order_lines).select("geography_id", *[F.col(c).alias(f"_g_{c}") for c in tuple_columns])
    return (several.join(keyed, [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in tuple_columns])
            .select("geography_id", *LOCATION_KEY, "latitude", "longitude", "lines", "last_extracted_at"))
