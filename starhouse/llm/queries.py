"""Each operator over the corpus tables of one folder: functions of (spark, folder)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from starhouse.llm import (bpe, decontaminate, exact_copies as copies, jaccard_join, lattice, licenses, nn_descent, packing, phrases,
                           url_rules, warc)
from starhouse.session import checkpoint_dir
from starhouse.sources.tables import read_table

#: Site rules: whole registries allowed, some sections blocked.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]
END_OF_TEXT = 50256


def _vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    return bpe.read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def warc_revisits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, store repeated payloads once, and read the archives back: one row per page."""
    pages = read_table(spark, base_dir, "pages").select(
        "page_id", F.col("url").alias("target_uri"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("warc_date"))
    folder = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(pages, f"{folder}/crawled")
    warc.deduplicate_archives(spark, f"{folder}/crawled", f"{folder}/deduplicated")
    return (warc.resolve_revisits(warc.read_archives(spark, f"{folder}/deduplicated", payloads=False))
            .select("page_id", "payload_bytes", "payload_digest", "record_type", F.col("refers_to_page").alias("refers_to")))


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known licenses that documents are or name."""
    return licenses.find_licenses(read_table(spark, base_dir, "documents"), licenses.known_licenses(spark))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    both = bpe.encode(docs, _vocabulary(), decoded="decoded")
    return both.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as training sequences of 4,096 token ids."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return packing.pack_sequences(bpe.encode(docs, _vocabulary()), length=4096, pad_id=END_OF_TEXT, end_id=END_OF_TEXT)


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The site rule that decides about each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, base_dir, "pages").select("page_id", "url"), rules).drop("url")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the items."""
    return decontaminate.find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return jaccard_join.jaccard_components(read_table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    return nn_descent.search(nn_descent.build_graph(vectors), vectors.filter("vec_id % 50 = 0"), k=5)


def text_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document under a subword model and a word model of the training documents."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = lattice.train(docs.filter(~held_out | held_out.isNull()), path)
    return lattice.score(docs, model).withColumn("held_out", held_out)


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The document that stays for each document, where texts are equal but for blanks."""
    return copies.find_copies(read_table(spark, base_dir, "documents"))


def collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return phrases.find_phrases(read_table(spark, base_dir, "documents"))
