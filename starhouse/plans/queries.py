"""The query catalogue: each function takes (spark, input folder) and returns a DataFrame.

Inputs are the order-line history export (order_lines), the raw CSV
deliveries (order_extracts) and the stored customer and product version
tables. Queries that the warehouse stores as tables (staging, fact, marts)
publish them through ``Layers`` and return the table as read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse import __version__
from starhouse.operators import analytics, customers, dimensions as dims, history, lateness, marts, quality, reports, trends
from starhouse.operators import fact as facts
from starhouse.operators.joins import point_in_time_join as pit_join
from starhouse.operators.keys import new_keys
from starhouse.plans.build import replay_resumable
from starhouse.plans.star import Star
from starhouse.session import reliable_checkpoint
from starhouse.sources import tables
from starhouse.sources.layers import Layers
from starhouse.sources.staging import (dedupe_deliveries as dedupe, drop_columns as drop,
                                       latest_deliveries, parsed_timestamps, stage_history)

# Batches delivered before this instant train and seed; later ones score and update.
SPLIT_AT = dt.datetime(2023, 7, 1)


def _job_name(kind: str, base_dir: str) -> str:
    """Progress-log name of a resumable job over one input folder and library version."""
    return f"{kind}_{hashlib.sha1(f'{base_dir}|{__version__}'.encode()).hexdigest()[:12]}"


# --- staging -----------------------------------------------------------------

def load_history_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the monthly history export as staging.stg_orders and verify its row count."""
    from starhouse.plans.build import publish_staging
    return publish_staging(Layers(spark), tables.order_lines(spark, base_dir))


def parse_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order and shipping timestamps parsed from the export text, per delivered row."""
    return parsed_timestamps(tables.order_lines(spark, base_dir))


def drop_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The export without its empty description and image URL columns."""
    return drop(tables.order_lines(spark, base_dir))


def dedupe_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest delivery of every order line with its number of deliveries."""
    return dedupe(tables.order_lines(spark, base_dir))


def conform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every line typed to the warehouse types; overflow fails the job."""
    inputs = ("order_id", "order_date_dateorders", "type", *[m[1] for m in facts.MEASURES])
    lines = latest_deliveries(stage_history(tables.order_lines(spark, base_dir)), columns=inputs)
    return facts.conform(lines)


def write_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the staged export as staging.stg_orders and read it back by name."""
    layers = Layers(spark)
    layers.ensure_layers()
    return layers.publish(stage_history(tables.order_lines(spark, base_dir)), "staging", "stg_orders")


# --- dimensions ----------------------------------------------------------------

def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return Star(spark, base_dir).dates


def dim_geography(spark: SparkSession, base_dir: str) -> DataFrame:
    return Star(spark, base_dir).geography


def dim_shipping(spark: SparkSession, base_dir: str) -> DataFrame:
    return Star(spark, base_dir).shipping


def dim_customer_seed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer versions seeded from the first monthly batch."""
    return dims.seed_customers(dims.first_batch(Star(spark, base_dir).staged))


def dim_product_seed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product versions seeded from the first monthly batch."""
    return dims.seed_products(dims.first_batch(Star(spark, base_dir).staged))


def dim_product_seed_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product versions seeded with every distinct variant of the first batch."""
    return dims.seed_products_all_variants(dims.first_batch(Star(spark, base_dir).staged))


def assign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surrogate keys for the customers of the export, after the stored maximum."""
    return new_keys(tables.order_lines(spark, base_dir), tables.customer_versions(spark, base_dir),
                    "customer_id", "customer_sk")


def scd1_upsert_geography(spark: SparkSession, base_dir: str,
                          split_at: dt.datetime = SPLIT_AT) -> DataFrame:
    """Type 1 merge of destination coordinates from later batches, stored as one replacement."""
    from starhouse.operators.lookups import scd1_merge_coordinates
    merged = scd1_merge_coordinates(tables.order_lines(spark, base_dir), split_at)
    return Layers(spark).publish(merged, "warehouse", "dim_location")


def geography_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Destinations reported with several coordinates, with the lines behind each pair."""
    from starhouse.operators.lookups import repeated_coordinates
    return repeated_coordinates(tables.order_lines(spark, base_dir))


# --- type 2 history --------------------------------------------------------------

def _last_batch(star: Star) -> tuple[DataFrame, dt.date]:
    extracted_at, load_date = star.last_batch
    return star.batch_rows(extracted_at), load_date


def upsert_dim_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer versions after the type 2 upsert of the latest monthly batch, stored as one replacement."""
    star = Star(spark, base_dir)
    batch, load_date = _last_batch(star)
    return Layers(spark).publish(history.upsert(star.customers, batch, history.CUSTOMER, load_date),
                                 "warehouse", "customer_versions")


def upsert_dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product versions after the type 2 upsert of the latest monthly batch, stored as one replacement."""
    star = Star(spark, base_dir)
    batch, load_date = _last_batch(star)
    return Layers(spark).publish(history.upsert(star.products, batch, history.PRODUCT, load_date),
                                 "warehouse", "product_versions")


def upsert_dim_product_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    """The all-variants product upsert of the latest batch (may leave several current rows per key)."""
    star = Star(spark, base_dir)
    batch, load_date = _last_batch(star)
    return history.upsert_all_variants(star.products, batch, history.PRODUCT, load_date)


def upsert_dim_customer_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    """The all-variants customer upsert of the latest batch (may leave several current rows per key)."""
    star = Star(spark, base_dir)
    batch, load_date = _last_batch(star)
    return history.upsert_all_variants(star.customers, batch, history.CUSTOMER, load_date)


def scd2_expire(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer versions with the changed keys of the latest batch closed, none added."""
    star = Star(spark, base_dir)
    batch, load_date = _last_batch(star)
    return history.expire(star.customers, batch, history.CUSTOMER, load_date)


def scd2_new_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The new open customer versions the latest batch adds."""
    star = Star(spark, base_dir)
    batch, load_date = _last_batch(star)
    return history.new_versions(star.customers, batch, history.CUSTOMER, load_date)


def changed_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current customer rows that some variant of the latest batch differs from."""
    star = Star(spark, base_dir)
    batch, _ = _last_batch(star)
    return history.changed_keys(star.customers, batch, history.CUSTOMER)


def unmatched_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customer variants of the latest batch with no equal current row."""
    star = Star(spark, base_dir)
    batch, _ = _last_batch(star)
    return history.unmatched_rows(batch, star.customers, history.CUSTOMER)


def current_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.current_rows(tables.customer_versions(spark, base_dir))


def replay_customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer history rebuilt from the first batch and every later monthly batch; a stopped run resumes."""
    return replay_resumable(Layers(spark), Star(spark, base_dir).staged, history.CUSTOMER,
                            _job_name("replay_customer", base_dir), source=tables.order_lines(spark, base_dir))


def replay_customer_history_chunked(spark: SparkSession, base_dir: str, batches: int = 12) -> DataFrame:
    """The same customer history saved after every ``batches`` monthly batches (by default a year)."""
    return replay_resumable(Layers(spark), Star(spark, base_dir).staged, history.CUSTOMER,
                            _job_name("replay_customer_chunked", base_dir), chunk=batches,
                            source=tables.order_lines(spark, base_dir))


def replay_product_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product history rebuilt from the first batch and every later monthly batch; a stopped run resumes."""
    return replay_resumable(Layers(spark), Star(spark, base_dir).staged, history.PRODUCT,
                            _job_name("replay_product", base_dir), source=tables.order_lines(spark, base_dir))


def check_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.check_history(tables.customer_versions(spark, base_dir), "customer_id", "customer_sk")


def check_history_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.check_history(tables.product_versions(spark, base_dir), "product_id", "product_sk")


def segment_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.segment_migration(tables.customer_versions(spark, base_dir))


# --- joins and fact --------------------------------------------------------------

def point_in_time_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order line bound to every customer version valid on its order date."""
    star = Star(spark, base_dir)
    lines = (latest_deliveries(star.staged, columns=("customer_id", "order_date_dateorders"))
             .where(F.col("customer_id").isNotNull() & F.col("order_date_dateorders").isNotNull())
             .select("order_item_id", "customer_id",
                     F.to_date("order_date_dateorders").alias("_order_day")))
    bound = pit_join(lines, star.customers, "customer_id", "customer_id", "_order_day")
    return bound.select("r.order_item_id", "v.customer_sk", F.col("r._order_day").alias("order_date"))


def _geography_keys(spark: SparkSession, base_dir: str, literal: bool) -> DataFrame:
    star = Star(spark, base_dir)
    lines = latest_deliveries(star.staged, columns=dims.GEOGRAPHY_COLUMNS)
    return facts.lookup_geography(lines, star.geography, literal=literal) \
        .select("order_item_id", "geography_id")


def lookup_geography(spark: SparkSession, base_dir: str) -> DataFrame:
    """Destination key of every line, matched on the whole destination tuple."""
    return _geography_keys(spark, base_dir, literal=False)


def lookup_geography_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Destination keys matched on city, country and region only (lines may multiply)."""
    return _geography_keys(spark, base_dir, literal=True)


def lookup_shipping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipping key of every line by its four shipping attributes."""
    star = Star(spark, base_dir)
    lines = latest_deliveries(star.staged, columns=dims.SHIPPING_COLUMNS)
    return facts.lookup_shipping(lines, star.shipping) \
        .select("order_item_id", "shipping_id")


def fact_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table over the stored dimensions, published as warehouse.fact_orders."""
    layers = Layers(spark)
    return layers.publish(Star(spark, base_dir).fact(), "warehouse", "fact_orders")


def fact_orders_rebuilt(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table bound to customer and product histories replayed from the batches."""
    from starhouse.plans.build import replayed_history
    base = Star(spark, base_dir)
    star = Star(spark, base_dir,
                customers=reliable_checkpoint(replayed_history(base.staged, history.CUSTOMER)),
                products=reliable_checkpoint(replayed_history(base.staged, history.PRODUCT)))
    return star.fact()


def attributes_at_order_time(spark: SparkSession, base_dir: str) -> DataFrame:
    star = Star(spark, base_dir)
    return analytics.attributes_at_order_time(star.fact(), star.customers)


def star_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows denormalized with attributes of all five dimensions."""
    star = Star(spark, base_dir)
    fact = star.fact()
    return (fact.select("order_item_id", "date_id", "geography_id", "shipping_id", "customer_sk",
                        "product_sk", "sales", "profit")
            .join(star.dates.select("date_id", "full_date"), "date_id")
            .join(star.geography.select("geography_id", "market", "order_region"), "geography_id")
            .join(star.shipping.select("shipping_id", "shipping_mode", "delay_days"), "shipping_id")
            .join(star.customers.select("customer_sk", "segment"), "customer_sk")
            .join(star.products.select("product_sk", "category_name"), "product_sk")
            .select("order_item_id", "full_date", "market", "order_region", "shipping_mode",
                    "delay_days", "segment", "category_name", "sales", "profit"))


# --- marts -----------------------------------------------------------------------

def mart_delivery_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    star = Star(spark, base_dir)
    mart = marts.mart_delivery_performance(star.fact(), star.geography, star.shipping)
    return Layers(spark).publish(mart, "marts", "mart_delivery_performance")


def mart_delivery_performance_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delivery mart over facts multiplied by the three-column geography join."""
    star = Star(spark, base_dir)
    return marts.mart_delivery_performance(star.fact(literal_geography=True), star.geography,
                                           star.shipping)


def mart_product_profitability(spark: SparkSession, base_dir: str) -> DataFrame:
    star = Star(spark, base_dir)
    mart = marts.mart_product_profitability(star.fact(), star.products)
    return Layers(spark).publish(mart, "marts", "mart_product_profitability") \
        .orderBy(F.col("total_profit").desc_nulls_first())


def mart_product_profitability_all_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    star = Star(spark, base_dir)
    return marts.mart_product_profitability(star.fact(), star.products, current_only=False)


def mart_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    star = Star(spark, base_dir)
    mart = marts.mart_monthly_revenue(star.fact(), star.dates, star.geography)
    return Layers(spark).publish(mart, "marts", "mart_monthly_revenue") \
        .orderBy("year", "month", F.col("market").asc_nulls_first())


# --- reports ---------------------------------------------------------------------

def _delivery_mart(star: Star) -> DataFrame:
    return marts.mart_delivery_performance(star.fact(), star.geography, star.shipping)


def _monthly_mart(star: Star) -> DataFrame:
    return marts.mart_monthly_revenue(star.fact(), star.dates, star.geography)


def late_delivery_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.late_delivery_ranking(_delivery_mart(Star(spark, base_dir)))


def category_profit_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    star = Star(spark, base_dir)
    return reports.category_profit_ranking(marts.mart_product_profitability(star.fact(), star.products))


def monthly_market_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_market_trend(_monthly_mart(Star(spark, base_dir)))


def month_over_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.month_over_month(_monthly_mart(Star(spark, base_dir)))


def late_risk_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.late_risk_share(Star(spark, base_dir).fact())


def delay_by_shipping_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    star = Star(spark, base_dir)
    return reports.delay_by_shipping_mode(star.fact(), star.shipping)


def category_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    star = Star(spark, base_dir)
    return reports.category_leaders(star.fact(), star.products)


def top_markets(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    star = Star(spark, base_dir)
    return reports.top_markets(star.fact(), star.geography, k)


def fraud_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.fraud_summary(Star(spark, base_dir).fact())


def revenue_by_segment_then_and_now(spark: SparkSession, base_dir: str) -> DataFrame:
    star = Star(spark, base_dir)
    return analytics.revenue_by_segment_then_and_now(star.fact(), star.customers)


def revenue_by_product_version(spark: SparkSession, base_dir: str) -> DataFrame:
    star = Star(spark, base_dir)
    return analytics.revenue_by_product_version(star.fact(), star.products)


def late_rate_trend_by_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly late rate per shipping mode with its change against the previous week."""
    star = Star(spark, base_dir)
    return trends.late_rate_trend_by_mode(star.fact(), star.shipping)


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many customers of each first-order month order again, and what they spend."""
    star = Star(spark, base_dir)
    return trends.customer_retention(star.fact(), star.customers)


def revenue_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late and repeated deliveries changed each order month's revenue and profit."""
    return trends.revenue_restatements(Star(spark, base_dir).staged)


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product pairs that share orders, with their lift."""
    return trends.products_bought_together(tables.order_lines(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.late_arrivals(Star(spark, base_dir).staged)


def late_delivery_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Combinations of line attributes with more late lines than the overall rate explains."""
    lines = latest_deliveries(tables.order_lines(spark, base_dir), columns=lateness.DRIVER_INPUTS)
    return lateness.late_delivery_drivers(lines)


def late_risk_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """What was known about each line's customer and route when it was ordered."""
    return lateness.late_risk_features(latest_deliveries(Star(spark, base_dir).staged, columns=lateness.FEATURE_INPUTS))


def customer_value_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer rated by how recently, how often and for how much they ordered."""
    star = Star(spark, base_dir)
    return customers.customer_value_scores(star.fact(), star.customers)


# --- quality ---------------------------------------------------------------------

def delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each raw delivery lacks, repeats or newly brings, before it is loaded."""
    from starhouse.sources.inspection import delivery_report as report
    expected = [c for c in tables.order_lines(spark, base_dir).columns if c != "extracted_at"]
    return report(tables.order_extracts(spark, base_dir), expected, tables.customer_versions(spark, base_dir),
                  tables.product_versions(spark, base_dir))


def order_time_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts bound to a version that contradicts the attributes delivered with the order."""
    star = Star(spark, base_dir)
    lines = latest_deliveries(star.staged, columns=quality.MISMATCH_INPUTS)
    return quality.order_time_mismatches(facts.bindable(lines), star.customers, star.products, star.customers.count(), star.products.count())


def row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of staging, the five dimensions and the fact table."""
    star = Star(spark, base_dir)
    return quality.row_counts({
        "stg_orders": star.order_lines, "dim_date": star.dates, "dim_geography": star.geography,
        "dim_shipping": star.shipping, "dim_customer": star.customers,
        "dim_product": star.products, "fact_orders": star.fact()})


def orphan_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.orphan_count(Star(spark, base_dir).fact())


def check_primary_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-line ids that break the one-row-per-line grain of the export."""
    return quality.check_primary_key(tables.order_lines(spark, base_dir), "order_item_id")


def check_foreign_key(spark: SparkSession, base_dir: str) -> DataFrame:
    star = Star(spark, base_dir)
    return quality.check_foreign_key(reliable_checkpoint(star.fact()), [
        ("date", "date_id", star.dates, "date_id"),
        ("geography", "geography_id", star.geography, "geography_id"),
        ("shipping", "shipping_id", star.shipping, "shipping_id"),
        ("customer", "customer_sk", star.customers, "customer_sk"),
        ("product", "product_sk", star.products, "product_sk")])


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_not_null([
        ("customer_versions", tables.customer_versions(spark, base_dir), "customer_sk",
         ["customer_id", "effective_from", "is_current"]),
        ("product_versions", tables.product_versions(spark, base_dir), "product_sk",
         ["product_id", "effective_from", "is_current"])])


def reconcile_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    star = Star(spark, base_dir)
    return quality.reconcile_fact(star.staged, star.fact())


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.profile_columns(tables.order_lines(spark, base_dir))


def quarantine_bad_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows failing a validation rule, one row per failed rule; both they and the passing rows are stored."""
    passing, rejected = quality.quarantine(Star(spark, base_dir).staged)
    layers = Layers(spark)
    layers.publish(passing, "staging", "checked_lines")
    return layers.publish(rejected, "staging", "quarantined_lines")


# --- warehouse jobs ----------------------------------------------------------------

def build_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full rebuild from the history export; the row count of every written table."""
    from starhouse.plans.build import build_warehouse as build
    return build(Layers(spark), tables.order_lines(spark, base_dir))


def refresh_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recompute and replace the three marts; one row per mart with its row count."""
    from starhouse.plans.build import build_marts, publish_marts
    star = Star(spark, base_dir)
    built = build_marts(reliable_checkpoint(star.fact()), star.dates, star.geography, star.shipping, star.products)
    return publish_marts(Layers(spark), built)


def write_clustered(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table stored partitioned by order year, bucketed by customer and sorted by date."""
    from starhouse.operators.fact import FACT_COLUMNS
    from starhouse.plans.build import clustered_fact
    stored = clustered_fact(Layers(spark), Star(spark, base_dir).fact())
    return stored.select(*FACT_COLUMNS)


# --- approximate statistics and model ----------------------------------------------

def approx_distinct_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    from starhouse.operators import approx
    return approx.approx_distinct_customers(Star(spark, base_dir).staged)


def approx_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    from starhouse.operators import approx
    return approx.approx_delay_quantiles(tables.order_lines(spark, base_dir))


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    from starhouse.operators import approx
    return approx.approx_top_products(tables.order_lines(spark, base_dir))


def late_risk_model(spark: SparkSession, base_dir: str, split_at: dt.datetime = SPLIT_AT) -> DataFrame:
    """Late-delivery probability of every labelled line delivered after ``split_at``."""
    from starhouse.operators.model import train_and_score
    layers = Layers(spark)
    _, path = layers.new_version("models", "late_risk")
    from starhouse.operators.model import MODEL_INPUTS
    lines = latest_deliveries(Star(spark, base_dir).staged, columns=MODEL_INPUTS)
    _, scored = train_and_score(lines, split_at, model_path=path)
    return scored.select("order_item_id", "late_probability")


def forecast_demand(spark: SparkSession, base_dir: str,
                    known_until: dt.datetime = dt.datetime(2023, 7, 1, 2, 15)) -> DataFrame:
    """Expected units of every product in the six months after the batch of ``known_until``."""
    from starhouse.operators.forecast import forecast_demand as forecast
    return forecast(tables.order_lines(spark, base_dir), known_until)
