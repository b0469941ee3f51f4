"""Corpus preparation: keep good documents once, without benchmark items, and encode them.

Each stage takes (spark, docs, base_dir), where docs has the columns of documents,
and returns the rows it keeps; ``run`` stores each stage's result before the next
one reads it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from starhouse.llm import bpe, decontaminate, jaccard_join, quality
from starhouse.session import checkpoint_dir
from starhouse.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality ranking puts above its cut, learned from the labelled ones among them.

    Null and empty texts are scored as well; repeated rows and rows without doc_id are judged each.
    """
    model = quality.train_quality(docs, read_table(spark, base_dir, "labels"))
    scored = quality.score_quality(docs.select(F.struct([F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text"), model)
    return scored.filter(F.col("quality_score") >= quality.CUT_SCORE).select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Null and empty texts stay. Rows without a doc_id of their own are compared too; repeated rows stay once.
    """
    return jaccard_join.keep_one_per_group(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without benchmark items. Null and empty texts stay; rows without a doc_id of their own are searched too."""
    return decontaminate.drop_leaking(docs, read_table(spark, base_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents' columns with token ids in place of the text (null: none); a column token_ids is replaced."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.encode(docs, bpe.read_vocabulary(path))


STAGES = [("quality", keep_good), ("near duplicates", keep_one_copy), ("benchmark", drop_benchmark), ("encode", encode)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; intermediate tables go to the shared checkpoint folder."""
    docs = read_table(spark, base_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
