"""Remove long byte strings that occur more than once, by a distributed merge sort of suffixes.

Suffixes are sorted where a repeated string can be anchored (see ``passages``), not at every byte. Each
task sorts the suffixes it has found and front-codes them: a suffix is stored as the length it shares
with the one before and its remaining bytes. These runs are exchanged, and a loser tree merges them.
Its players carry the length they share with the last winner, so a known prefix is never compared
again, and the merge yields the shared length of all neighbours as a by-product. With the same lengths
for the text before the anchors, every string around an anchor is a pair of small numbers, and equal
pairs are repeated strings. An anchor with more different passages around it than one merge should hold
is split into its strings, which are counted on their own.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundleflow.llm.frames import checkpointed
from bundleflow.llm.hashing import prefix_sums, run_hashes
from bundleflow.llm.passages import anchors, keyed_documents, merged, repeated_anchors
from bundleflow.session import ship_package

#: Documents of the corpus for each merge; more documents make more merges, not longer ones.
DOCUMENTS_PER_MERGE = 2000
#: Different passages around one anchor that are merged; anchors with more are split into their strings.
#: A passage takes about 2 KB in a merge, so this bounds one to some 100 MB; splitting costs more disk.
PASSAGES_PER_ANCHOR = 50_000

#: A suffix: text from the anchor on, text before it backwards, document key, place, first and last start.
Suffix = tuple[bytes, bytes, int, int, int, int]


def shared(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of ``a`` and ``b``, of which ``known`` bytes are known to be equal."""
    end, step = min(len(a), len(b)), 32
    while known < end and a[known : known + step] == b[known : known + step]:
        known += step
        step *= 2
    if known >= end:
        return end
    low, high = known, min(known + step, end)  # they differ in here, or one ends
    while low < high:
        middle = (low + high + 1) // 2
        if a[known:middle] == b[known:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def front_code(suffixes: list[Suffix]) -> bytes:
    """A sorted run in which each suffix keeps only the bytes after what it shares with the one before."""
    run, last = [], b""
    for text, *rest in sorted(suffixes):
        same = shared(last, text)
        run.append((same, text[same:], *rest))
        last = text
    return pickle.dumps(run, protocol=5)


def _suffixes(run: bytes) -> Iterator[tuple[int, Suffix]]:
    last = b""
    for same, tail, *rest in pickle.loads(run):
        last = last[:same] + tail
        yield same, (last, *rest)


def merge_runs(runs: list[bytes]) -> Iterator[tuple[int, Suffix]]:
    """All suffixes of front-coded ``runs`` in order, each with the length it shares with the one before."""
    players = [_suffixes(run) for run in runs]
    size = 1 << max(0, len(players) - 1).bit_length()
    done = (-1, None)
    heads: list = [next(p, done) for p in players] + [done] * (size - len(players))

    def play(x: int, y: int) -> tuple[int, int]:
        """Winner and loser; the loser's head then holds what it shares with the winner."""
        (same_x, a), (same_y, b) = heads[x], heads[y]
        if a is None or b is None:
            return (y, x) if a is None else (x, y)
        if same_x != same_y:  # the one that shares more with the last winner comes first
            return (x, y) if same_x > same_y else (y, x)
        same = shared(a[0], b[0], same_x)
        if a[0][same : same + 1] <= b[0][same : same + 1]:
            heads[y] = (same, b)
            return x, y
        heads[x] = (same, a)
        return y, x

    losers, up = [0] * size, list(range(size))
    level = size
    while level > 1:
        level //= 2
        winners = []
        for i in range(level):
            winner, losers[level + i] = play(up[2 * i], up[2 * i + 1])
            winners.append(winner)
        up = winners
    winner = up[0]
    while heads[winner][1] is not None:
        yield heads[winner]
        heads[winner] = next(players[winner], done)
        at = (winner + size) // 2
        while at:
            winner, losers[at] = play(winner, losers[at])
            at //= 2


def repeated_spans(runs: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """(key, start, end) of text covered by strings of ``length`` bytes that occur twice in ``runs``."""
    after, rows, seen = [], [], set()
    gap = length
    for same, suffix in merge_runs(runs):
        gap = min(gap, same)  # rows listed twice are one occurrence; the next one shares the least of both
        if suffix[2:4] not in seen:
            seen.add(suffix[2:4])
            after.append(gap)
            rows.append(suffix)
            gap = length
    n = len(rows)
    if n < 2:
        return
    order = sorted(range(n), key=lambda i: rows[i][1])
    before = np.array([0] + [shared(rows[i][1], rows[j][1]) for i, j in zip(order, order[1:], strict=False)])
    place, after, order = np.array([r[3:] for r in rows]), np.array(after), np.array(order)
    furthest, nearest = place[:, 0] - place[:, 1], place[:, 0] - place[:, 2]
    low, high = max(0, int(nearest.min())), int(furthest.max())
    twice = np.zeros((high - low + 3, n), bool)  # a margin of one on both sides closes every run
    left = np.empty(n, np.int64)
    for back in range(low, high + 1):
        # Strings that begin ``back`` bytes before their anchor are equal if both halves are.
        right = np.cumsum(after < length - back)
        left[order] = np.cumsum(before < back)
        some = np.flatnonzero((nearest <= back) & (back <= furthest))
        pairs = right[some] * (n + 1) + left[some]
        by = np.argsort(pairs, kind="stable")
        equal = np.diff(pairs[by]) == 0
        twice[back - low + 1, some[by[1:][equal]]] = True
        twice[back - low + 1, some[by[:-1][equal]]] = True
    which, edge = np.nonzero(np.diff(twice, axis=0).T)
    for i, nearer, further in zip(which[::2].tolist(), edge[::2].tolist(), edge[1::2].tolist(), strict=True):
        anchor = rows[i][3]
        yield rows[i][2], anchor - (further + low - 1), anchor - (nearer + low) + length


def _crowded_spans(texts: DataFrame, length: int) -> DataFrame:
    """``repeated_spans`` (key, start, end) of crowded anchors, from ``texts`` with key, text and anchors."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, places in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                starts = [np.arange(p["first"], p["last"] + 1) for p in places]
                grams = np.repeat(np.array([p["gram"] for p in places]), [len(s) for s in starts])
                start = np.concatenate(starts)
                sums = prefix_sums(np.frombuffer(text.encode("utf-8", "replace"), np.uint8))
                strings = run_hashes(sums, start, start + length).view(np.int64)
                columns = (np.full(len(start), key), start, grams, strings)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key", "start", "gram", "string"])

    strings = checkpointed(texts.mapInArrow(split, "key long, start long, gram long, string long"))
    # Stored first, so that the join can split a string that very many documents hold.
    repeated = checkpointed(strings.groupBy("gram", "string").count().filter("count > 1").select("gram", "string"))
    return strings.join(repeated, ["gram", "string"]).select("key", "start", (F.col("start") + length).alias("end"))


def remove_repeated_strings(documents: DataFrame, length: int = 400) -> DataFrame:
    """Cut from ``documents`` (doc_id, text) every byte inside a ``length``-byte string that starts elsewhere too.

    Texts are UTF-8 bytes and matches never cross documents; strings are judged on the input. Returns one row
    per row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` and
    ``spans`` (start and end of each run). NULL texts count as empty. Rows that repeat both doc_id and text are
    one document, and get the same result; other columns are ignored.
    """
    ship_package(documents.sparkSession)
    gram = 2 * length // 5
    buckets = max(16, documents.count() // DOCUMENTS_PER_MERGE)

    def find(texts: list[str | None]) -> Iterator[tuple[np.ndarray, ...]]:
        for text in texts:
            data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
            if len(data) < length:
                yield np.empty(0, np.uint64), np.empty(0, np.uint64), *anchors(np.empty(0, np.uint64), 1)
                continue
            starts = np.arange(len(data) - gram + 1)
            sums = prefix_sums(data)
            hashes = run_hashes(sums, starts, starts + gram)
            at, first, last = anchors(hashes, length - gram + 1)
            yield hashes[at], run_hashes(sums, first, last + length), at, first, last

    keyed = keyed_documents(documents)
    found = checkpointed(repeated_anchors(documents, find, F.count("*") > 1).drop("doc_id"))
    # Of equal passages only one is sorted; as it occurs twice, all of its copies go as a whole.
    place = F.struct("key", "at", "first", "last")
    passages = checkpointed(
        found.groupBy("gram", "passage").agg(F.min(place).alias("one"), (F.min(place) < F.max(place)).alias("copied"))
    )
    copies = found.join(passages.filter("copied").select("gram", "passage"), ["gram", "passage"]).select(
        "key", F.col("first").cast("long").alias("start"), (F.col("last") + length).cast("long").alias("end")
    )
    crowded = checkpointed(passages.groupBy("gram").count().filter(F.col("count") > PASSAGES_PER_ANCHOR).select("gram"))

    def with_text(wanted: DataFrame) -> DataFrame:
        chosen = wanted.select("gram", "one.*").groupBy("key").agg(F.collect_list(F.struct("gram", "at", "first", "last")).alias("anchors"))
        # All columns of ``keyed`` are asked for, as at the end, so that Spark lays the texts out once.
        return keyed.join(chosen, "key").select("key", "text", "anchors", "doc_id")

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(runs.keys(), pa.int64()), pa.array(map(front_code, runs.values()), pa.binary())], ["bucket", "run"]
            )

        runs: dict[int, list[Suffix]] = {}
        held = 0
        for batch in batches:
            for key, text, places in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                data = text.encode("utf-8", "replace")
                for p in places:
                    at, first, last = p["at"], p["first"], p["last"]
                    suffix = (data[at : last + length], data[first:at][::-1], key, at, first, last)
                    runs.setdefault(p["gram"] % buckets, []).append(suffix)
                    held += 1
                if held > 200_000:
                    yield flush()
                    runs, held = {}, 0
        if runs:
            yield flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(runs: list[bytes]) -> pa.RecordBatch:
            columns = list(zip(*repeated_spans(runs, length), strict=True)) or [(), (), ()]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key", "start", "end"])

        current, runs = None, []
        for batch in batches:
            for bucket, run in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if bucket != current and runs:
                    yield spans(runs)
                    runs = []
                current = bucket
                runs.append(run)
        if runs:
            yield spans(runs)

    runs = with_text(passages.join(crowded, "gram", "left_anti")).mapInArrow(sort, "bucket long, run binary")
    spans = (
        runs.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(merge, "key long, start long, end long")
        .union(copies)
    )
    if not crowded.isEmpty():
        # Rows that repeat both doc_id and text are one document.
        split = with_text(passages.join(crowded, "gram", "left_semi")).dropDuplicates(["key"])
        spans = spans.union(_crowded_spans(split, length))
    cuts = spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("cuts"))
    kind = keyed.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, ...] = ([], [], [], [], [])
            for text, places in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                data, at, kept = (text or "").encode("utf-8", "replace"), 0, hashlib.sha256()
                spans = merged([(p["start"], p["end"]) for p in places or []])
                for start, end in spans:
                    kept.update(data[at:start])
                    at = end
                kept.update(data[at:])
                for column, value in zip(
                    out, (len(data), sum(e - s for s, e in spans), len(spans), kept.hexdigest(), [list(s) for s in spans]), strict=True
                ):
                    column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(out, kinds, strict=True)]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"],
            )

    return (
        keyed.join(cuts, "key", "left")
        .select("doc_id", "text", "cuts")
        .mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<array<long>>")
    )
