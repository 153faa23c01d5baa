"""Corpus jobs: each is a function of (spark, tables_dir) over the whole tables it names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bundleflow.llm import (
    decontamination,
    near_dedup,
    packing,
    passage_dedup,
    quality_model,
    quality_rules,
    resampling,
    secret_scan,
    sharding,
    suffix_dedup,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of it repeats 13-word passages of the benchmark items, and which items."""
    found = decontamination.find_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.drop("text_key")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its text statistics and whether quality rules and the outlier test keep it."""
    return quality_rules.judge_documents(_table(spark, tables_dir, "documents")).drop("text_key")


def mixture_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty training shards of equal row counts, each with the source mixture of all documents."""
    return sharding.shard_documents(_table(spark, tables_dir, "documents"), shards=40)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its group of documents with at least 85 % of five-word shingles in common."""
    return near_dedup.group_documents(_table(spark, tables_dir, "documents")).drop("text_key", "group_key")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, what is left without 400-byte strings that occur more than once in the corpus."""
    return suffix_dedup.remove_repeated_strings(_table(spark, tables_dir, "documents")).drop("spans")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as tokens in training sequences of 1024, one row per piece."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), capacity=1024)


def known_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, what is left without 50-word passages that an earlier document holds."""
    return passage_dedup.remove_known_passages(_table(spark, tables_dir, "documents")).drop("kept_text")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, a quality score learned from the labels of documents that are not held out."""
    return quality_model.score_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the credentials in its text."""
    return secret_scan.scan_documents(_table(spark, tables_dir, "documents"))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much its words resemble the benchmark's, and its rank in a sample drawn by that."""
    return resampling.resample_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
