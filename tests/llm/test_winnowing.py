"""Winnowed fingerprints against a plain reading of the method."""

from __future__ import annotations

import random
import re
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from bundleflow.llm import winnowing
from tests.llm.conftest import corpus_texts, words


def run_hash(run: list[str]) -> int:
    seed = 42
    for word in run:
        word_hash = xxhash.xxh64_intdigest(word.encode(), seed=42)
        seed = xxhash.xxh64_intdigest(struct.pack("<Q", word_hash), seed=seed)
    return seed >> 33


def plain_marks(text: str | None, size: int, window: int) -> list[tuple[int, int]]:
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [run_hash(found[i : i + size]) for i in range(max(len(found) - size + 1, min(len(found), 1)))]
    kept = []
    for last in range(len(runs) + window - 1 if runs else 0):
        inside = range(max(last - window + 1, 0), min(last + 1, len(runs)))
        least = min(runs[i] for i in inside)
        mark = (least, max(i for i in inside if runs[i] == least))
        if mark not in kept:
            kept.append(mark)
    return kept


@pytest.mark.parametrize("size, window", [(5, 8), (3, 5), (1, 1)])
def test_marks_are_the_rightmost_minima_of_all_windows(spark, odd_corpus, size, window):
    rows = winnowing.fingerprint_documents(odd_corpus, size, window).select("text", winnowing.as_text(F.col("marks")).alias("marks"))
    cache = {t: " ".join(f"{h:x}:{at}" for h, at in plain_marks(t, size, window)) for t in {*[r.text for r in odd_corpus.collect()]}}
    got = rows.collect()
    assert len(got) == odd_corpus.count()
    assert all(r.marks == cache[r.text] for r in got)


def test_empty_corpus_and_clashing_columns(spark, empty_corpus, corpus):
    assert winnowing.fingerprint_documents(empty_corpus).collect() == []
    clashing = corpus.withColumn("marks", F.lit("x"))
    assert winnowing.fingerprint_documents(clashing).columns == [*corpus.columns, "marks"]


def test_texts_sharing_a_run_of_twelve_words_share_a_hash(spark):
    shared, rows = words(7, 12), []
    for i in range(60):
        before, after = random.Random(i).randint(0, 30), random.Random(-i - 1).randint(0, 30)
        rows.append((f"{words(1000 + i, before)} {shared} {words(2000 + i, after)}",))
    kept = winnowing.fingerprint_documents(spark.createDataFrame(rows, "text string")).collect()
    hashes = [{mark >> 31 for mark in r.marks} for r in kept]
    assert all(a & b for a in hashes for b in hashes)


def test_likeness(spark):
    texts = corpus_texts()
    pairs = [(texts[5], texts[5], 1.0), (texts[5], texts[6], 0.0), ("", " \t", 1.0), (None, texts[1], 0.0), (None, None, 1.0)]
    rows = spark.createDataFrame(pairs, "a string, b string, wanted double")
    got = rows.select(winnowing.likeness(winnowing.marks(F.col("a")), winnowing.marks(F.col("b"))).alias("got"), "wanted").collect()
    assert all(r.got == r.wanted for r in got)
    half = rows.limit(1).select(winnowing.likeness(F.expr("array(1L << 31, 2L << 31 | 7, 2L << 31 | 9)"), F.expr("array(2L << 31, 3L << 31)")))
    assert half.first()[0] == pytest.approx(1 / 3)
