"""The star schema derived from one input folder, built lazily piece by piece."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.timestamps import wall_clock
from starhouse.operators import dimensions as dims
from starhouse.operators.fact import fact_orders
from starhouse.operators.joins import sized_broadcast
from starhouse.sources import tables
from starhouse.sources.staging import stage_history


class Star:
    """Staging, dimensions and fact over the tables of ``base_dir``.

    Customer and product versions default to the stored dimension tables;
    pass others (for example a replayed history) to bind the fact to them.
    """

    def __init__(self, spark: SparkSession, base_dir: str, customers: DataFrame | None = None,
                 products: DataFrame | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._customers = customers
        self._products = products

    @cached_property
    def order_lines(self) -> DataFrame:
        return tables.order_lines(self.spark, self.base_dir)

    @cached_property
    def staged(self) -> DataFrame:
        return stage_history(self.order_lines)

    @cached_property
    def customers(self) -> DataFrame:
        if self._customers is not None:
            return self._customers
        return tables.customer_versions(self.spark, self.base_dir)

    @cached_property
    def products(self) -> DataFrame:
        if self._products is not None:
            return self._products
        return tables.product_versions(self.spark, self.base_dir)

    @cached_property
    def dates(self) -> DataFrame:
        return dims.dim_date(self.staged)

    @cached_property
    def geography(self) -> DataFrame:
        return dims.dim_geography(self.staged)

    @cached_property
    def shipping(self) -> DataFrame:
        return dims.dim_shipping(self.staged)

    def fact(self, literal_geography: bool = False) -> DataFrame:
        """The fact table; lookup dimensions are broadcast only within the size limit."""
        return fact_orders(self.staged, self.customers, self.products,
                           sized_broadcast(self.geography), sized_broadcast(self.shipping),
                           literal_geography=literal_geography,
                           customer_rows=self.customers.count(),
                           product_rows=self.products.count())

    @cached_property
    def last_batch(self) -> tuple[dt.datetime, dt.date]:
        """Timestamp of the latest monthly batch and its load date."""
        latest = self.order_lines.agg(F.max("extracted_at")).first()[0]
        return latest, latest.date()

    def batch_rows(self, extracted_at: dt.datetime) -> DataFrame:
        """Staged rows delivered by one batch."""
        return self.staged.where(F.col("extracted_at") == wall_clock(extracted_at))
