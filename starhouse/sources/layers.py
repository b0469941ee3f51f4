"""Named tables in the staging, warehouse and marts layers.

Parquet tables cannot be updated in place or overwritten while being read.
Every write therefore goes to a new version folder, and only then is the
table name repointed at it with one catalog statement, so readers see the
old or the new table, never a mix, and a failed rebuild leaves the previous
version readable. Older version folders are left for readers still on them;
removing them is an operator's retention decision.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("staging", "warehouse", "marts")


class Layers:
    """Publishes and reads named tables under a root folder.

    ``root`` defaults to the session's spark.sql.warehouse.dir, the shared
    location the cluster configures for tables.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
        self.paths: dict[str, str] = {}

    def ensure_layers(self) -> None:
        """Create the three layers (catalog databases) if absent."""
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")

    def new_version(self, layer: str, name: str) -> tuple[str, str]:
        """A fresh (version id, folder) for the next write of ``layer.name``."""
        version = f"{time.strftime('%Y%m%dT%H%M%S')}_{uuid.uuid4().hex[:8]}"
        return version, f"{self.root}/{layer}/{name}/_v{version}"

    def publish(self, df: DataFrame, layer: str, name: str,
                partition_by: list[str] | None = None) -> DataFrame:
        """Write df as a new version of ``layer.name`` and repoint the name at it."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        _, path = self.new_version(layer, name)
        writer = df.write.format("parquet").mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return self.point(layer, name, path)

    def point(self, layer: str, name: str, path: str, columns: str = "*") -> DataFrame:
        """Point ``layer.name`` at an existing Parquet version folder, or at some ``columns`` of it."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS SELECT {columns} FROM parquet.`{path}`")
        self.paths[f"{layer}.{name}"] = path
        return self.table(layer, name)

    def path(self, layer: str, name: str) -> str:
        """The folder, or list of folders, that ``layer.name`` points at, also if another process moved it there."""
        known = self.paths.get(f"{layer}.{name}")
        if known is None:
            described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {layer}.{name}").where("col_name = 'View Text'").first()
            known = described["data_type"].split("parquet.`", 1)[1].rstrip("`")
        return known

    def append(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Append rows to the current version of ``layer.name`` (created if absent)."""
        path = self.paths.get(f"{layer}.{name}")
        if path is None:
            return self.publish(df, layer, name)
        df.write.format("parquet").mode("append").save(path)
        self.spark.sql(f"REFRESH TABLE {layer}.{name}")
        return self.point(layer, name, path)

    def publish_bucketed(self, df: DataFrame, layer: str, name: str, partition_by: list[str],
                         bucket_by: str, buckets: int, sort_by: list[str]) -> DataFrame:
        """Write a partitioned, bucketed and sorted version, then repoint the name.

        Bucketing lives in the catalog, so each version is its own external
        table and the name is a view over the newest one. Rows are first
        hash-partitioned on the bucket column with as many partitions as
        buckets, so each task writes one bucket file per table partition.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        version, path = self.new_version(layer, name)
        physical = f"{layer}.{name}__v{version}"
        (df.repartition(buckets, bucket_by).write.format("parquet").mode("errorifexists")
         .option("path", path).partitionBy(*partition_by).bucketBy(buckets, bucket_by)
         .sortBy(*sort_by).saveAsTable(physical))
        self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS SELECT * FROM {physical}")
        return self.table(layer, name)

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(f"{layer}.{name}")

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{layer}.{name}")


class Release:
    """New versions of several tables that replace the old ones together, once all are written and checked.

    Until ``commit`` each new version has a name of its own, ``<table>__next``, by
    which later steps read it; the tables' names still lead to the old versions. A
    failed job therefore leaves every table as it was.
    """

    def __init__(self, layers: Layers):
        self.layers = layers
        self.paths: dict[str, str] = {}

    def write(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Write the next version of a table; returns it as read back."""
        _, path = self.layers.new_version(layer, name)
        df.write.format("parquet").mode("errorifexists").save(path)
        return self.adopt(layer, name, path)

    def adopt(self, layer: str, name: str, path: str) -> DataFrame:
        """Take files that are already written as the next version of a table."""
        spark = self.layers.spark
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name}__next AS SELECT * FROM parquet.`{path}`")
        self.paths[f"{layer}.{name}"] = path
        return spark.table(f"{layer}.{name}__next")

    def commit(self) -> dict[str, DataFrame]:
        """Move all names to the new versions; returns the tables by name."""
        moved = {}
        for full, path in self.paths.items():
            layer, name = full.split(".")
            moved[name] = self.layers.point(layer, name, path)
            self.layers.spark.sql(f"DROP VIEW IF EXISTS {full}__next")
        return moved
