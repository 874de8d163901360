"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder), with what the stage before it kept,
and returns a DataFrame; ``run`` writes each result to the shared checkpoint
folder before the next stage reads it.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworth.llm import decontamination, language, packing, repeats, simhash
from basketworth.llm.batches import restored
from basketworth.session import configure, stored

#: A document goes if its letters are e^60 times likelier to be drawn at random than to be in the predicted language.
LEAST_EVIDENCE = -60.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the corpus is labelled with.

    Those without letters go, and those whose letters do not read like the
    language predicted for them.  Short texts give little evidence, so they stay.
    """
    found = language.identify_languages(docs, language.fit_languages(docs), rest=True)
    return restored(found.filter((F.col("lang_pred") != "und") & (F.col("evidence") >= LEAST_EVIDENCE)), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest id, null only if no row has one."""
    # Ids may be null or repeated, so the rows are told apart by a key of their own, stored so that it stays the same.
    rows = stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")
    groups = simhash.near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row_key")
    named = groups.join(rows.select("row_key", "doc_id"), "row_key")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("least")
    first = named.groupBy("component_id").agg(least).select("least.row_key")
    # As a table of known size, so that texts are only shuffled where the keys are too many to send to every task.
    others = stored(named.select("row_key").join(first, "row_key", "left_anti"), "near-duplicates")
    return rows.join(others, "row_key", "left_anti").select(docs.columns)


def remove_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that occur earlier; those of which nothing is left go."""
    kept = repeats.remove_repeats(docs, whole_characters=True, rest=True).withColumn("text", F.col("kept").cast("string"))
    return restored(kept.filter("text <> ''"), docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items; those that are mostly benchmark text go."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences for training."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeats),
    ("benchmark passages", remove_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = configure(spark).read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
