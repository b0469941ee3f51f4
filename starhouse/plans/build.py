"""The full warehouse build and the steps it shares with the query catalogue."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.timestamps import wall_clock
from starhouse.operators import dimensions as dims
from starhouse.operators import history
from starhouse.sources import extracts
from starhouse.sources.fingerprints import batch_marks
from starhouse.sources.layers import Layers, Release
from starhouse.sources.monthly_parts import store_by_month
from starhouse.sources.staging import stage_history


def publish_staging(layers: Layers, order_lines: DataFrame) -> DataFrame:
    """Stage the export as staging.stg_orders; fail if the stored count differs from the input."""
    layers.ensure_layers()
    expected = order_lines.count()
    stored = layers.publish(stage_history(order_lines), "staging", "stg_orders")
    found = stored.count()
    if found != expected:
        raise RuntimeError(f"staging.stg_orders holds {found} rows, the export {expected}")
    return stored


def seed(staged: DataFrame, spec: history.VersionSpec) -> DataFrame:
    """Seed versions of ``spec`` from the first monthly batch."""
    batch = dims.first_batch(staged)
    return dims.seed_customers(batch) if spec is history.CUSTOMER else dims.seed_products(batch)


def replayed_history(staged: DataFrame, spec: history.VersionSpec) -> DataFrame:
    """Seed from the first batch, then apply every later batch in one set-based pass."""
    return history.replay(seed(staged, spec), staged, spec)


def publish_deliveries(layers: Layers, deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse raw deliveries and publish staging.stg_deliveries and staging.quarantined_deliveries."""
    layers.ensure_layers()
    staged, quarantined = extracts.parse_deliveries(deliveries)
    bad = layers.publish(quarantined, "staging", "quarantined_deliveries")
    good = layers.publish(staged, "staging", "stg_deliveries")
    return good, bad


def clustered_fact(layers: Layers, fact: DataFrame, buckets: int | None = None) -> DataFrame:
    """Store the fact partitioned by order year, bucketed by customer_sk, sorted by date_id.

    A filter on order_year reads only that year's folder; joins and lookups
    by customer_sk on the bucketed table need no shuffle of the fact.
    """
    n = buckets or int(layers.spark.conf.get("spark.sql.shuffle.partitions"))
    with_year = fact.withColumn("order_year", (F.col("date_id") / 10000).cast("int"))
    return layers.publish_bucketed(with_year, "warehouse", "fact_orders_clustered", ["order_year"],
                                   "customer_sk", n, ["date_id"])


MART_NAMES = ("mart_delivery_performance", "mart_product_profitability", "mart_monthly_revenue")


def build_marts(fact: DataFrame, dates: DataFrame, geography: DataFrame, shipping: DataFrame,
                products: DataFrame) -> dict[str, DataFrame]:
    """The three marts over one fact table and its dimensions."""
    from starhouse.operators import marts
    return {
        "mart_delivery_performance": marts.mart_delivery_performance(fact, geography, shipping),
        "mart_product_profitability": marts.mart_product_profitability(fact, products),
        "mart_monthly_revenue": marts.mart_monthly_revenue(fact, dates, geography),
    }


def publish_marts(layers: Layers, built: dict[str, DataFrame]) -> DataFrame:
    """Replace each mart in full; returns (mart_name, rows).

    Each mart is written to a new version before its name moves, so a failed
    rebuild of one mart leaves it and the others readable as they were.
    """
    from starhouse.operators.quality import row_counts
    stored = {name: layers.publish(df, "marts", name) for name, df in built.items()}
    return row_counts(stored).withColumnRenamed("table_name", "mart_name")


def assert_empty(df: DataFrame, what: str) -> None:
    """Fail the build when a check returns violating rows."""
    bad = df.limit(5).collect()
    if bad:
        raise RuntimeError(f"{what} failed: {bad}")


def check_star(star: dict[str, DataFrame]) -> None:
    """Fail on a repeated fact key, a reference to nowhere or a malformed history."""
    from starhouse.operators import quality
    assert_empty(quality.check_primary_key(star["fact_orders"], "order_item_id"), "fact key check")
    assert_empty(quality.check_foreign_key(star["fact_orders"], [
        ("date", "date_id", star["dim_date"], "date_id"),
        ("geography", "geography_id", star["dim_geography"], "geography_id"),
        ("shipping", "shipping_id", star["dim_shipping"], "shipping_id"),
        ("customer", "customer_sk", star["dim_customer"], "customer_sk"),
        ("product", "product_sk", star["dim_product"], "product_sk")]), "fact reference check")
    assert_empty(history.check_history(star["dim_customer"], "customer_id", "customer_sk"), "customer history check")
    assert_empty(history.check_history(star["dim_product"], "product_id", "product_sk"), "product history check")


def write_checked_marts(release: Release, star: dict[str, DataFrame]) -> None:
    """Check the star, then write its marts into the same release."""
    check_star(star)
    built = build_marts(star["fact_orders"], star["dim_date"], star["dim_geography"], star["dim_shipping"], star["dim_product"])
    for name, df in built.items():
        release.write(df, "marts", name)


def build_warehouse(layers: Layers, order_lines: DataFrame) -> DataFrame:
    """Full rebuild from the history export; returns the row count of every written table.

    Order: staging; date, geography and shipping dimensions; customer and
    product histories seeded from the first batch and replayed over every
    later batch; the fact table, stored by order month; key, reference and
    history checks; the three marts. Each layer is written as a named table
    before the next step reads it by name. All tables replace the earlier ones
    together at the end, so a failed check or a stopped run changes nothing.
    """
    from starhouse.operators import fact as facts
    from starhouse.operators import quality
    from starhouse.operators.joins import sized_broadcast

    layers.ensure_layers()
    release, expected = Release(layers), order_lines.count()
    stg = release.write(stage_history(order_lines), "staging", "stg_orders")
    if stg.count() != expected:
        raise RuntimeError(f"staging.stg_orders holds {stg.count()} rows, the export {expected}")
    star = {name: release.write(builder(stg), "warehouse", name) for name, builder in (
        ("dim_date", dims.dim_date), ("dim_geography", dims.dim_geography), ("dim_shipping", dims.dim_shipping))}
    for name, spec in (("dim_customer", history.CUSTOMER), ("dim_product", history.PRODUCT)):
        star[name] = release.write(replayed_history(stg, spec), "warehouse", name)
    fact = facts.fact_orders(stg, star["dim_customer"], star["dim_product"], sized_broadcast(star["dim_geography"]),
                             sized_broadcast(star["dim_shipping"]), customer_rows=star["dim_customer"].count(),
                             product_rows=star["dim_product"].count())
    star["fact_orders"] = release.adopt("warehouse", "fact_orders", store_by_month(layers, fact, "warehouse", "fact_orders"))
    write_checked_marts(release, star)
    return quality.row_counts(release.commit())


REPLAY_LOG_SCHEMA = "number int, last_batch timestamp_ntz, input_mark string, dim_path string, applied_at timestamp"


def replay_resumable(layers: Layers, staged: DataFrame, spec: history.VersionSpec, job: str,
                     chunk: int = 20, batch_col: str = "extracted_at", source: DataFrame | None = None) -> DataFrame:
    """Replay the history batch by batch, saving it every ``chunk`` batches and after the last one.

    A saved dimension is logged with a fingerprint of all batch rows behind
    it, after its last file is written. A later run starts from the longest
    saved history whose batches are still the same, so a stop loses at most
    the chunk in flight, and corrected or added rows of an applied batch are
    replayed from that batch on. Each chunk is one set-based pass; its size
    never changes the result, since applying batches composes. ``source`` may
    pass the rows as delivered, of which only new or changed files are then read
    to find out what has changed.
    """
    if chunk < 1:
        raise ValueError(f"chunk must be at least 1, not {chunk}")
    log_path = f"{layers.root}/warehouse/_replay_log/job={job}"
    name = f"{job}_dim"
    marks = batch_marks(staged if source is None else source, [spec.source_key, "order_date_dateorders", "order_item_id", *spec.inputs],
                        batch_col, f"{layers.root}/warehouse/_file_marks")
    batches = list(marks)
    log = read_log(layers.spark, log_path, REPLAY_LOG_SCHEMA)
    usable = [e for e in log if marks.get(e.last_batch) == e.input_mark]
    number = max((e.number for e in log), default=-1) + 1

    if usable:
        start = max(usable, key=lambda e: (e.last_batch, e.number))
        dim = layers.point("warehouse", name, start.dim_path)
        pending = [b for b in batches if b > start.last_batch]
    else:
        dim = layers.publish(seed(staged, spec), "warehouse", name)
        pending = batches[1:]
        if batches:
            _log_replay(layers, log_path, number, batches[0], marks[batches[0]], name)
    for i in range(0, len(pending), chunk):
        part = pending[i:i + chunk]
        rows = staged.where(F.col(batch_col).between(wall_clock(part[0]), wall_clock(part[-1])))
        variants = (history.staged_variants(rows, spec, (batch_col,))
                    .withColumns({history.SEQ: F.col(batch_col), history.LOAD: F.to_date(batch_col)}))
        dim = layers.publish(history.apply_batches(dim, variants, spec), "warehouse", name)
        number += 1
        _log_replay(layers, log_path, number, part[-1], marks[part[-1]], name)
    return dim


def read_log(spark: SparkSession, path: str, schema: str) -> list[Row]:
    """Entries of a progress log in the order written; none if the log does not exist yet."""
    try:
        log = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return log.orderBy("number").collect()


def _log_replay(layers: Layers, path: str, number: int, last_batch: dt.datetime, mark: str, name: str) -> None:
    entry = (number, last_batch, mark, layers.paths[f"warehouse.{name}"], dt.datetime.now())
    layers.spark.createDataFrame([entry], REPLAY_LOG_SCHEMA).write.mode("append").parquet(path)
