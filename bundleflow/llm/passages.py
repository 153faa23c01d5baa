"""Candidates for repeated passages: where a window of text may occur again, and the text around it.

Every window holds one anchor, the run of ``gram`` elements with the least hash in it. Equal windows
have equal anchors at the same place, so a window can only repeat if its anchor does. Anchors are sparse,
so a corpus is searched through a small table, and only text around repeated anchors is compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundleflow.llm.frames import checkpointed


def anchors(hashes: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all windows over ``hashes``, the gram hashes of a text; a window has ``reach`` grams.

    Returns each anchor's place and the first and last window start that it serves. Among equal
    hashes the leftmost counts.
    """
    windows = len(hashes) - reach + 1
    if windows <= 0:
        return (np.empty(0, np.int64),) * 3
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < reach:
        least = np.minimum(least[: windows], least[reach - width :][:windows])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return at[first], first, np.append(first[1:], windows) - 1


def keyed_documents(documents: DataFrame) -> DataFrame:
    """``documents`` as doc_id, text and ``key`` (64-bit, of both), laid out by key for repeated joins."""
    return documents.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text").repartition("key")


AnchorsOf = Callable[[list[str | None]], Iterator[tuple[np.ndarray, ...]]]


def repeated_anchors(documents: DataFrame, find: AnchorsOf, repeated: Column) -> DataFrame:
    """Rows doc_id, key, gram, passage, at, first, last of all anchors whose gram is ``repeated``, an aggregate condition.

    ``find`` gives for each text the anchors' gram hashes, the hashes of the whole passages that they serve, their
    places, and their first and last window starts. Grams are counted with partial aggregates before they meet.
    """
    rows = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(find(batch.column(2).to_pylist()))
            owner = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            hashes = [np.concatenate([f[i] for f in found]) if found else np.empty(0, np.uint64) for i in range(2)]
            places = [np.concatenate([f[i] for f in found]) if found else np.empty(0, np.int64) for i in range(2, 5)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(owner),
                    batch.column(1).take(owner),
                    *[pa.array(h.view(np.int64)) for h in hashes],
                    *[pa.array(p.astype(np.int32)) for p in places],
                ],
                ["doc_id", "key", "gram", "passage", "at", "first", "last"],
            )

    found = rows.mapInArrow(scan, f"doc_id {kind}, key long, gram long, passage long, at int, first int, last int")
    # Stored first, so that the join below can split a gram that very many documents hold.
    wanted = checkpointed(found.groupBy("gram").agg(repeated.alias("repeated")).filter("repeated").select("gram"))
    return found.join(wanted, "gram")


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of half-open spans as maximal disjoint runs, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out
