"""Named input tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_LINES = "order_lines"
ORDER_EXTRACTS = "order_extracts"
CUSTOMER_VERSIONS = "customer_versions"
PRODUCT_VERSIONS = "product_versions"


def path(base_dir: str, name: str) -> str:
    """Where a table's Parquet data lies."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table by name; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(path(base_dir, name))


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ORDER_LINES)


def order_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ORDER_EXTRACTS)


def customer_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CUSTOMER_VERSIONS)


def product_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PRODUCT_VERSIONS)
