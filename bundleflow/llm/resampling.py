"""Draw documents so that the sample resembles a target collection: importance resampling on hashed n-grams.

Single words and pairs of words are hashed into buckets. A bucket's gain is the logarithm of how much more frequent it
is in the target than in the corpus, and a document's weight is the mean gain of its features. Random Gumbel noise on
top of the weights makes the highest scores a sample without replacement, in which likely documents are likelier.

The hashes are CRC-32 values. Features of a batch of texts are grouped by length, equal ones merged, and each group is
a matrix of bytes whose rows are hashed together, one column at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bundleflow.llm.frames import checkpointed
from bundleflow.llm.hashing import slices
from bundleflow.session import ship_package

#: Bytes of the words that features are made of: ASCII letters and digits, and all of non-ASCII characters.
WORD = np.zeros(256, bool)
WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = True
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

#: Words whose features are hashed at a time, which bounds the matrices however long a text is.
WORDS_AT_ONCE = 1 << 18
#: Beyond this length the columns of a matrix outnumber its rows, so features are hashed one by one.
LONG_FEATURE = 512


def _crc_steps() -> np.ndarray:
    """What each value of the lowest byte adds to a reflected CRC-32 when it is shifted out."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = (steps >> np.uint32(1)) ^ np.where(steps & 1, np.uint32(0xEDB88320), np.uint32(0))
    return steps


STEPS = _crc_steps()


def row_crcs(rows: np.ndarray) -> np.ndarray:
    """The CRC-32 of every row of a matrix of bytes."""
    crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
    for column in rows.T:
        crc = STEPS[(crc ^ column) & 0xFF] ^ (crc >> np.uint32(8))
    return ~crc


def run_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each run of ``data`` from ``starts`` to ``ends``; runs hold no zero bytes."""
    lengths = ends - starts
    crcs = np.empty(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    edges = np.flatnonzero(np.diff(lengths[order], prepend=-1, append=-1))
    for first, last in zip(edges[:-1], edges[1:], strict=True):
        group = order[first:last]
        length = int(lengths[group[0]])
        if length > LONG_FEATURE:
            crcs[group] = [_long_crc(data, start, length) for start in starts[group]]
            continue
        rows = np.lib.stride_tricks.sliding_window_view(data, length)[starts[group]]
        distinct, place = np.unique(rows.view(f"S{length}").ravel(), return_inverse=True)
        crcs[group] = row_crcs(distinct.view(np.uint8).reshape(-1, length))[place]
    return crcs


def _long_crc(data: np.ndarray, start: int, length: int) -> int:
    import zlib

    return zlib.crc32(data[start : start + length].tobytes())


def feature_crcs(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The CRC-32 of every word and every pair of neighbouring words in ``texts``, with the index of its text."""
    for first, part in slices(texts):
        data = np.frombuffer(b"\n".join([b"", *part, b""]), np.uint8)
        inside = WORD[data]
        # Each word is kept with the character before it, which becomes a space, so that pairs are runs too.
        kept = inside.copy()
        kept[:-1] |= inside[1:]
        owner = np.cumsum([0] + [len(text) + 1 for text in part])
        place = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        texts_of = np.searchsorted(owner, place, "right") - 1 + first
        data, inside = np.where(inside, LOWER[data], 32).astype(np.uint8)[kept], inside[kept]
        edges = np.flatnonzero(np.diff(inside, append=False))
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        for at in range(0, len(starts), WORDS_AT_ONCE):
            here = slice(at, at + WORDS_AT_ONCE)
            yield texts_of[here], run_crcs(data, starts[here], ends[here])
            pairs = np.flatnonzero(texts_of[here][: len(texts_of) - at - 1] == texts_of[at + 1 : at + 1 + WORDS_AT_ONCE]) + at
            yield texts_of[pairs], run_crcs(data, starts[pairs], ends[pairs + 1])


def _utf8(column: pa.Array) -> list[bytes]:
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of the ``text`` column fall into each bucket; one count per bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, crcs in feature_crcs(_utf8(batch.column(0))):
                counts += np.bincount(crcs % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "features"])

    rows = texts.select("text").mapInArrow(count, "bucket long, features long").groupBy("bucket").agg(F.sum("features").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in rows.collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold logarithm, rounded down, of each bucket's frequency in the target over that in the corpus.

    Every bucket counts one feature more than were seen, so none has the frequency zero.
    """
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratios = (target + 1.0) * all_corpus / ((corpus + 1.0) * all_target)
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios.tolist()], np.int64)


def weigh_documents(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """Rows doc_id, n_words, n_features and weight, the mean gain of the features, rounded down."""
    ship_package(documents.sparkSession)
    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sums = np.zeros((2, batch.num_rows), np.int64)
            for owner, crcs in feature_crcs(_utf8(batch.column(1))):
                counts += np.bincount(owner, minlength=batch.num_rows)
                np.add.at(sums, owner, gains[crcs % np.uint32(len(gains))])
            weights = sums // np.maximum(counts, 1)
            arrays = [batch.column(0), *map(pa.array, ((counts + 1) // 2, counts, weights))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "n_features", "weight"])

    return rows.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def rank_highest(rows: DataFrame, score: str, tie: str, eligible: str, percent: int) -> DataFrame:
    """Add ``rank``, from 1, to the ``percent`` of eligible rows with the highest scores; it is NULL for the others.

    ``rows`` are read several times, so they should be stored. Scores are whole numbers of a bounded range: their
    histogram says how many rows precede a score, and only rows of one score are put in order together.
    """
    chosen = rows.filter(eligible)
    histogram = chosen.groupBy(score).agg(F.count("*").alias("_count"))
    higher = Window.orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    places = histogram.select(
        F.col(score).alias("_score"),
        F.coalesce(F.sum("_count").over(higher), F.lit(0)).alias("_before"),
        F.floor(F.sum("_count").over(everywhere) * percent / 100).alias("_drawn"),
    )
    places = checkpointed(places.filter("_before < _drawn"))
    alike = Window.partitionBy(score).orderBy(F.col(tie).asc_nulls_last())
    rank = F.col("_before") + F.row_number().over(alike)
    ranked = chosen.join(places, F.col(score) == F.col("_score")).withColumn("rank", F.when(rank <= F.col("_drawn"), rank))
    lowest = F.coalesce(places.agg(F.min("_score")).scalar(), F.lit(2**63 - 1))
    others = rows.filter(~F.expr(eligible) | (F.col(score) < lowest)).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*rows.columns, "rank").unionByName(others)


def resample_documents(
    documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000, seed: int = 7
) -> DataFrame:
    """Score all documents by likeness to the ``target`` texts and draw ``percent`` of those with ``least_words``.

    Returns doc_id, n_features, weight, score and rank: 1 for the highest score, NULL for documents not drawn. Of
    equal scores the smaller ``doc_id`` comes first, NULL last. Repeated rows are drawn one by one. A NULL text is
    empty; a text without words has weight 0. The noise depends on ``seed`` and ``doc_id`` alone.
    """
    ship_package(documents.sparkSession)
    gains = bucket_gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / float(2**32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = checkpointed(weigh_documents(documents, gains).withColumn("score", F.col("weight") + noise))
    ranked = rank_highest(scored, "score", "doc_id", f"n_words >= {least_words}", percent)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
