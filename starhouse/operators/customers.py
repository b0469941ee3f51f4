"""Scores customers by what they ordered, and removes the personal data of those who stopped."""

from __future__ import annotations

import datetime as dt
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.operators.keys import assign_keys
from starhouse.session import reliable_checkpoint

SCORES = 5
# Personal data in the customer versions and in staged order lines.
VERSION_PERSONAL = ("customer_name", "city", "zipcode")
STAGED_PERSONAL = ("customer_fname", "customer_lname", "customer_street", "customer_city", "customer_zipcode",
                   "customer_email", "customer_password")


def _cuts(customers: DataFrame, measure: str, count: int) -> list:
    """The values a customer must exceed for each further score, at most ``SCORES - 1``.

    At least k fifths of all customers have a smaller value exactly when the value at
    place ``ceil(k * count / 5)`` is smaller. The places come from a distributed sort,
    so no task sees all customers.
    """
    places = {ceil(k * count / SCORES) for k in range(1, SCORES)}
    placed = assign_keys(customers.select(measure, "customer_id"), [measure, "customer_id"], "_place", materialized=True)
    found = {r["_place"]: r[measure] for r in placed.where(F.col("_place").isin(*places)).collect()}
    return [found[ceil(k * count / SCORES)] for k in range(1, SCORES)]


def customer_value_scores(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Recency, frequency and revenue of every customer with an order, each rated from 1 to 5.

    A score is 1 plus the whole part of 5 times the share of customers with a strictly
    smaller value, so equal values get equal scores. All versions of a customer count as
    one; ``segment`` is that of the current version with the largest key, NULL if none is
    current. Missing sales add nothing.
    """
    owned = fact.select("customer_sk", "order_id", "date_id", "sales").join(versions.select("customer_sk", "customer_id"), "customer_sk")
    # One row per order first, so a customer with very many orders is counted in many tasks.
    orders = owned.groupBy("customer_id", "order_id").agg(F.max("date_id").alias("date_id"), F.sum("sales").alias("sales"))
    totals = reliable_checkpoint(orders.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.to_date(F.max("date_id").cast("string"), "yyyyMMdd").alias("last_order_date"),
        F.count("order_id").alias("orders"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(18,2)").alias("revenue")))
    count = totals.count()

    def score(measure: str) -> Column:
        cuts = _cuts(totals, measure, count) if count else []
        return sum((F.when(F.col(measure) > F.lit(cut), 1).otherwise(0) for cut in cuts), F.lit(1)).cast("int")

    current = versions.where("is_current").groupBy("customer_id").agg(F.max_by("segment", "customer_sk").alias("segment"))
    return totals.join(current, "customer_id", "left").select(
        "customer_id", "segment", "last_order_date", "orders", "revenue", score("last_order_date").alias("recency_score"),
        score("orders").alias("frequency_score"), score("revenue").alias("revenue_score"))


def active_customers(staged: DataFrame, cutoff: dt.date) -> DataFrame:
    """Ids of customers with an order on or after ``cutoff``; where the order date is missing, the delivery's counts."""
    day = F.to_date(F.coalesce("order_date_dateorders", "extracted_at"))
    return (staged.where(day >= F.lit(cutoff)).select(F.coalesce("customer_id", "order_customer_id").alias("_active"))
            .where("_active IS NOT NULL").distinct())


def blank_inactive(rows: DataFrame, owner: Column, active: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``rows`` with ``columns`` emptied where ``owner`` is a customer missing from ``active``; rows without one stay."""
    joined = rows.join(active, owner == F.col("_active"), "left")
    gone = F.col("_active").isNull() & owner.isNotNull()
    return joined.select(*[F.when(~gone, F.col(c)).alias(c) if c in columns else F.col(c) for c in rows.columns])
