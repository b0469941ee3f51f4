"""The corpus preparation as a whole, on made-up documents with clashing names and missing ids."""

from __future__ import annotations

import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F


def test_all_stages_keep_other_columns_and_drop_copies(spark, scratch_dir, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").withColumns(
        {"quality_score": F.lit(-5), "_words": F.lit("w"), "row_key": F.col("doc_id")})
    odd = docs.limit(40).withColumn("doc_id", F.lit(None).cast("long"))
    docs.unionByName(odd).unionByName(docs.limit(30)).coalesce(2).write.parquet(f"{scratch_dir}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    got = corpus_pipeline.run(spark, scratch_dir)
    assert set(got.columns) == {*docs.columns, "token_ids"} - {"text"}
    rows = got.collect()
    assert {r.quality_score for r in rows} == {-5} and {r["_words"] for r in rows} == {"w"}
    assert len(rows) == len({bytes(r.token_ids) for r in rows}) > 100
    assert all(np.frombuffer(r.token_ids, "<u4").max(initial=0) < 50_256 for r in rows)


def test_repeated_rows_and_missing_ids_do_not_change_which_texts_stay(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    more = docs.unionByName(docs.limit(40).withColumn("doc_id", F.lit(None).cast("long"))).unionByName(docs.limit(30))
    for stage in (corpus_pipeline.keep_one_copy, corpus_pipeline.drop_benchmark):
        once, repeated = (stage(spark, d, f"{data_dir}/sf0.001").select("text").collect() for d in (docs, more))
        assert {r.text for r in once} == {r.text for r in repeated}
