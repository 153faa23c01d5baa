"""Corpus preparation from raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundleflow.llm import decontamination, near_dedup, packing, quality_rules, secret_scan
from bundleflow.llm.frames import checkpointed
from bundleflow.session import work_dir


def _keep(docs: DataFrame, verdicts: DataFrame, wanted) -> DataFrame:
    """Rows of ``docs`` whose document (id and text) has a verdict that is ``wanted``."""
    good = verdicts.filter(wanted).select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")).distinct()
    same = docs["doc_id"].eqNullSafe(good["_doc"]) & (F.xxhash64(docs["text"]) == good["_key"])
    return docs.join(good, same, "left_semi")


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and are no outliers of their language and source."""
    return _keep(docs, quality_rules.judge_documents(docs), F.col("kept"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, alike by 0.8 or more: that of the smallest id.

    NULL ids come last, a hash of the text settles ties, and repeated rows become one.
    """
    groups = near_dedup.group_documents(docs, percent=80)
    rows = groups.groupBy("group_key", "doc_id", "text_key").agg(F.count("*").alias("n"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "n")
    first = checkpointed(rows.groupBy("group_key").agg(F.min(order).alias("first")).select("first.*"))
    kept = _keep(docs, first, F.col("n") == 1)
    if first.filter("n > 1").isEmpty():
        return kept
    # Maps have no order, so rows that differ elsewhere are chosen by their JSON text.
    row = F.struct(*docs.columns)
    repeated = _keep(docs, first, F.col("n") > 1).groupBy("doc_id", "text").agg(F.min_by(row, F.to_json(row)).alias("row"))
    return kept.unionByName(repeated.select("row.*"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no notable share of benchmark passages."""
    items = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return _keep(docs, decontamination.find_items(docs, items), ~F.col("contaminated"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked and ``n_chars`` counted anew."""
    return secret_scan.redact_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens, one row per piece of a document."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, writing and rereading each stage's result."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
