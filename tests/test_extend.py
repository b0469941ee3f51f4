"""Loads that change stored tables: the extended warehouse, month-wise facts, file marks and joint releases."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from comparing import rows
from pyspark.sql import functions as F

from starhouse.operators import history
from starhouse.plans import build
from starhouse.sources import tables
from starhouse.sources.fingerprints import batch_marks
from starhouse.sources.layers import Layers

FACT = "order_item_id long, date_id int, sales double"


def test_a_failed_check_leaves_every_table_as_it_was(spark, data_dir, scratch_dir, monkeypatch):
    lines, layers = tables.order_lines(spark, f"{data_dir}/sf0.001"), Layers(spark, scratch_dir)
    build.build_warehouse(layers, lines)
    names = dict(layers.paths)
    before = {full: spark.table(full).count() for full in names}
    monkeypatch.setattr(history, "check_history", lambda dim, key, sk: dim.limit(1))
    with pytest.raises(RuntimeError, match="history check failed"):
        build.build_warehouse(layers, lines.limit(500))
    assert layers.paths == names and {full: spark.table(full).count() for full in names} == before


def test_marks_read_new_files_only_and_notice_corrections(spark, scratch_dir):
    folder, cache = f"{scratch_dir}/lines", f"{scratch_dir}/marks"

    def deliver(month, value):
        (spark.createDataFrame([(dt.datetime(2024, month, 1), i, value) for i in range(5)], "at timestamp_ntz, id long, v string")
         .coalesce(1).write.mode("append").parquet(folder))
        return batch_marks(spark.read.parquet(folder), ["id", "v"], "at", cache)

    first, second = deliver(1, "x"), deliver(2, None)
    assert list(second) == [dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)] and first.items() <= second.items()
    assert spark.read.parquet(cache).groupBy("path").count().where("count > 1").isEmpty()  # no file was read twice
    assert second == batch_marks(spark.createDataFrame(spark.read.parquet(folder).collect(), "at timestamp_ntz, id long, v string"),
                                 ["id", "v"], "at", cache)
    january = spark.read.parquet(folder).where(F.month("at") == 1)
    target = january.select("_metadata.file_path").first()[0].removeprefix("file:").replace("///", "/", 1)
    text = pa.table({"at": pa.array([r[0] for r in january.collect()], pa.timestamp("us")), "id": range(5), "v": ["corrected text"] * 5})
    pq.write_table(text, f"{target}.new")
    os.replace(f"{target}.new", target)
    os.remove(os.path.join(os.path.dirname(target), f".{os.path.basename(target)}.crc"))  # the checksum of the file as it was
    third = batch_marks(spark.read.parquet(folder), ["id", "v"], "at", cache)
    assert not set(third.values()) & set(second.values()) and list(third) == list(second)
