"""The operators with their production settings, applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworth.llm import (
    collocations, decontamination, language, near_vectors, neighbours, packing, repeats, sharding, simhash, toxicity, urls)
from basketworth.session import configure, stored

SHARDS = 8

#: Hosts and paths with a fixed verdict; the longest rule that fits an address wins.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]

TOXIC_SCORE = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def _remainder(parts: int) -> Column:
    """Deals documents into parts by a checksum of doc_id, to hold some out from training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes; equal texts share a shard."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32("text").alias("text_crc32"), F.xxhash64("text").alias("key"))
    return sharding.minimax_shards(stored(docs, "sizes"), SHARDS, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences of at most 4096, with a checksum of each piece."""
    return packing.pack_documents(_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps when passages of 100 bytes and more that occur earlier are removed."""
    found = repeats.remove_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                        F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["length"]).alias("n_removed"),
                        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every 20th embedding."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    model = language.fit_languages(docs.filter(_remainder(4) != 2))
    return language.identify_languages(docs, model).select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to allow or block, by their addresses alone."""
    return urls.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of two thirds of them."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").filter(_remainder(3) != 1))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "spans")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by SimHash fingerprints at most 3 bits apart."""
    return simhash.near_duplicates(_table(spark, folder, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document also stands in benchmark items, and in which."""
    found = decontamination.benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hit = decontamination.hit_words()
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """For each language the 2000 phrases whose words belong together most."""
    return collocations.collocations(_table(spark, folder, "documents"))


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every embedding, and whether it is the one to keep."""
    found = near_vectors.near_vectors(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
