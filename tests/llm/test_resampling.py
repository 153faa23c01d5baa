"""Importance resampling against a plain reading of its formulas."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from bundleflow.llm import resampling
from tests.llm.conftest import SCHEMA, words

ITEMS = "item_id int, text string"


def features(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return found + [" ".join(pair) for pair in zip(found, found[1:])]


def plain_result(documents: list, target: list, percent: int, least_words: int, buckets: int = 10_000) -> list[tuple]:
    bucket = lambda feature: zlib.crc32(feature.encode()) % buckets
    corpus = Counter(bucket(f) for _, text in documents for f in features(text))
    wanted = Counter(bucket(f) for text in target for f in features(text))
    s, t = corpus.total() + buckets, wanted.total() + buckets
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * t**-1 * s / (corpus[b] + 1)))
    rows = []
    for doc_id, text in documents:
        found = features(text)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((doc_id, len(found), weight, score))
    long_enough = [r for r in rows if (r[1] + 1) // 2 >= least_words]
    order = sorted(long_enough, key=lambda r: (-r[3], r[0] is None, r[0] or 0))[: len(long_enough) * percent // 100]
    drawn, ranks = Counter(), {}
    for rank, row in enumerate(order, 1):
        ranks[row, drawn[row]] = rank
        drawn[row] += 1
    seen, out = Counter(), []
    for row in rows:
        out.append((*row, ranks.get((row, seen[row]))))
        seen[row] += 1
    return out


def test_scores_and_ranks_follow_the_formulas(spark, odd_corpus):
    target = [words(3, 60), words(24, 200), None, "漢字 Two", ""]
    items = spark.createDataFrame([(i, t) for i, t in enumerate(target)], ITEMS)
    documents = [(r.doc_id, r.text) for r in odd_corpus.collect()]
    for percent, least in [(25, 20), (100, 0), (60, 3)]:
        got = resampling.resample_documents(odd_corpus, items, percent, least).collect()
        assert Counter(map(tuple, got)) == Counter(plain_result(documents, target, percent, least))


def test_documents_like_the_target_are_drawn_more_often(spark):
    """Made-up documents in two vocabularies, of which the target uses the first."""
    rows = [(i, words(i % 2 * 100, 400)[i % 50 :], None, None, None, None, None, None, None) for i in range(400)]
    target = spark.createDataFrame([(1, " ".join([words(0, 400)] * 100))], ITEMS)
    drawn = resampling.resample_documents(spark.createDataFrame(rows, SCHEMA), target).filter("rank is not null").collect()
    assert len(drawn) == 100 and sum(r.doc_id % 2 == 0 for r in drawn) > 90


def test_empty_tables(spark, corpus, empty_corpus):
    nothing = spark.createDataFrame([], ITEMS)
    assert resampling.resample_documents(empty_corpus, nothing).collect() == []
    assert resampling.resample_documents(corpus, nothing).count() == corpus.count()


def test_very_long_words_and_texts(monkeypatch):
    monkeypatch.setattr(resampling, "WORDS_AT_ONCE", 7)
    texts = ["x" * 5000 + " É " + "Y" * 5000, words(1, 100), "", "-", "a"]
    got = Counter()
    for owner, crcs in resampling.feature_crcs([t.encode() for t in texts]):
        got.update(zip(owner.tolist(), crcs.tolist()))
    assert got == Counter((i, zlib.crc32(f.encode())) for i, t in enumerate(texts) for f in features(t))
