"""From raw documents to training batches: filter, deduplicate, decontaminate, pack.

Each stage takes the documents that its predecessor kept. All but the last return documents; the last returns where
each document's words go in the batches.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineledger.llm import decontamination, ngram_join, packing, passages, quality_rules
from lineledger.llm.tables import saved, sources


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rule or meet a learned one."""
    return quality_rules.passing(docs, spark.read.parquet(sources(sf_dir, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents whose five-word shingles are 80% alike, keep the one with the smallest doc_id."""
    groups = ngram_join.similar_groups(docs, 5, Fraction(4, 5))
    # A struct equals another with the same null, and one shuffle by it serves both the join and the copies.
    first = groups.where("doc_id <=> component_id").select(F.struct("doc_id").alias("_id")).distinct()
    return docs.withColumn("_id", F.struct("doc_id")).join(first, "_id", "left_semi").dropDuplicates(["_id", "text"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has too."""
    cut = passages.without_passages(docs, passages.repeated_passages(docs))
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item of five words or more."""
    benchmark = spark.read.parquet(sources(sf_dir, "benchmark"))
    found = decontamination.contaminated(docs, benchmark, least_words=decontamination.LEAST_WORDS)
    leaks = found.select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["_leak"]), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents' words out to training batches."""
    return packing.packed(docs)


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(sources(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
