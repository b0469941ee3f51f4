"""Fingerprints of input rows, so that resumable jobs notice when their input has changed."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK_SCHEMA = "path string, size long, modified timestamp, batch timestamp_ntz, rows long, total decimal(38,0)"
_FILE = ["path", "size", "modified"]


def _row_hash(columns: list[Column]) -> Column:
    """Spark's hash skips NULLs, so each column also enters with its NULL flag."""
    return F.xxhash64(*columns, *[c.isNull() for c in columns]).cast("decimal(20,0)")


def content_hash(columns: list[Column]) -> Column:
    """Aggregate: one text for a group's rows, whatever their order; repeated rows count."""
    return F.concat_ws(":", F.count(F.lit(1)), F.sum(_row_hash(columns)))


def table_mark(df: DataFrame) -> str:
    """Fingerprint of a whole table."""
    return df.agg(content_hash([F.col(c) for c in df.columns])).first()[0]


def _same_path(path: Column) -> Column:
    """Readers write file:/a and file:///a for one file."""
    return F.regexp_replace(path, "^([a-z0-9]+):/+", "$1:/")


def input_files(df: DataFrame) -> DataFrame | None:
    """path, size and modified of the files behind ``df``, without reading them; None if it has none."""
    files = df.inputFiles()
    if not files:
        return None
    return df.sparkSession.read.format("binaryFile").load(files).select(
        _same_path(F.col("path")).alias("path"), F.col("length").alias("size"), F.col("modificationTime").alias("modified"))


def files_mark(df: DataFrame) -> str:
    """Fingerprint of the files behind ``df``, or of its rows if there are none."""
    files = input_files(df)
    return table_mark(df if files is None else files)


def batch_marks(rows: DataFrame, columns: list[str], batch_col: str, cache: str) -> dict[dt.datetime, str]:
    """Every batch, oldest first, with a fingerprint of its rows and of all batches before it.

    ``cache`` is a folder that keeps each file's share of every batch. A file is
    read once and again only when its size or time has changed, so a run over a
    grown history reads the new files alone.
    """
    # Short rows: one per file and batch, not per order line.
    parts = [F.count(F.lit(1)).alias("rows"), F.sum(_row_hash([F.col(c) for c in columns])).cast("decimal(38,0)").alias("total")]
    files = input_files(rows)
    if files is None:
        shares = rows.groupBy(F.col(batch_col).alias("batch")).agg(*parts)
    else:
        place = f"{cache}/columns={hashlib.sha256(repr(columns).encode()).hexdigest()[:16]}"
        spark = rows.sparkSession

        def known() -> DataFrame:
            try:
                return spark.read.schema(MARK_SCHEMA).parquet(place).distinct()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                return spark.createDataFrame([], MARK_SCHEMA)

        new = files.join(known(), _FILE, "left_anti").collect()
        if new:
            unread = rows if len(new) == len(rows.inputFiles()) else rows.where(
                _same_path(F.col("_metadata.file_path")).isin([f.path for f in new]))
            found = unread.groupBy(_same_path(F.col("_metadata.file_path")).alias("path"), F.col(batch_col).alias("batch")).agg(*parts)
            (found.join(F.broadcast(spark.createDataFrame(new, files.schema)), "path").select(*_FILE, "batch", "rows", "total")
             .coalesce(1).write.mode("append").parquet(place))
        shares = known().join(files, _FILE, "left_semi")
    found = (shares.where("batch IS NOT NULL").groupBy("batch").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
             .orderBy("batch").collect())
    return dict(zip([r.batch for r in found], chain([f"{r.batch}|{r.rows}:{r.total}" for r in found]), strict=True))


def chain(marks: list[str]) -> list[str]:
    """For each position, one fingerprint of all marks up to and including it."""
    found, running = [], hashlib.sha256()
    for mark in marks:
        running.update(f"{len(mark)}:{mark}".encode())
        found.append(running.hexdigest())
    return found
