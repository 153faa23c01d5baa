"""Remove passages that an earlier document holds already, by matching against suffix automata.

Passages around repeated anchors (see ``passages``) form reference shards. The different passages of one
anchor become a suffix automaton whose states know the first document that holds their strings. The
passages stream through it: the matching statistics tell at each word how long a known passage ends there,
and spans of the threshold or more that an earlier document holds are removed. Copies of a passage are
settled by its first document and never gather in one place. An anchor with more different passages than
an automaton should hold is split into shards of one window each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundleflow.llm.frames import checkpointed
from bundleflow.llm.hashing import grams, prefix_sums, run_hashes, words_of
from bundleflow.llm.passages import anchors, keyed_documents, merged, repeated_anchors
from bundleflow.session import ship_package

#: Different passages around one anchor that share an automaton; anchors with more are split by window.
PASSAGES_PER_AUTOMATON = 2000


class Automaton:
    """Suffix automaton of word sequences; texts are added in the order of their documents."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.first = [-1], [0], [-1]

    def _state(self, following: dict[bytes, int], link: int, length: int, first: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.first.append(first)
        return len(self.link) - 1

    def _after(self, state: int, word: bytes) -> int:
        """The state for ``word`` after the strings of ``state`` alone, split off if longer ones share it."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        split = self._state(dict(self.next[old]), self.link[old], self.length[state] + 1, self.first[old])
        self.link[old] = split
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = split
            state = self.link[state]
        return split

    def add(self, words: list[bytes], document: int) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._after(last, word)
                continue
            new, state = self._state({}, 0, self.length[last] + 1, document), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._after(state, word)
            last = new

    def earlier(self, words: list[bytes], document: int, length: int) -> Iterator[int]:
        """Starts of the ``length``-word windows of ``words`` that a document before ``document`` holds."""
        state = matched = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            while self.length[self.link[state]] >= length:
                state = self.link[state]
                matched = self.length[state]
            if matched >= length and self.first[state] < document:
                yield i - length + 1


def known_spans(passages: list[tuple[int, int, bytes]], length: int) -> Iterator[tuple[int, int, int]]:
    """(passage, start, end) of words that an earlier document holds, from different passages around one anchor.

    A passage is the rank of its first document, its hash, and its words joined by spaces.
    """
    if len(passages) < 2:
        return
    passages.sort()
    automaton = Automaton()
    for rank, _, text in passages:
        automaton.add(text.split(), rank)
    for rank, passage, text in passages:
        for start, end in merged([(s, s + length) for s in automaton.earlier(text.split(), rank, length)]):
            yield passage, start, end


def _known_windows(passages: DataFrame, length: int) -> DataFrame:
    """``known_spans`` of the passages (gram, passage, rank, words) of crowded anchors, each window a shard."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(5)]
            for *passage, text in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                words = text.split()
                for start in range(len(words) - length + 1):
                    window = hashlib.blake2b(b" ".join(words[start : start + length]), digest_size=16).digest()
                    for column, value in zip(columns, (*passage, start, window), strict=True):
                        column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["gram", "passage", "rank", "start", "window"]
            )

    windows = checkpointed(passages.mapInArrow(split, "gram long, passage long, rank long, start int, window binary"))
    least = F.min("rank").alias("least")
    # Stored first, so that the join can split a window that very many passages hold.
    known = checkpointed(windows.groupBy("window").agg(least, F.max("rank").alias("most")).filter("least < most"))
    return (
        windows.join(known, "window")
        .filter("least < rank")
        .select("gram", "passage", F.col("start").cast("long"), (F.col("start") + length).cast("long").alias("end"))
    )


def remove_known_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """Cut from ``documents`` (doc_id, text) every word inside a ``length``-word passage of an earlier document.

    Words are split at ASCII white space; documents are ordered by doc_id, and passages are judged on the input.
    Returns one row per row: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept words joined by
    single spaces) and ``kept_text``. NULL and empty texts have no words; rows with a NULL doc_id come last and
    rows of one doc_id never remove each other's words; other columns are ignored. doc_id is an integer.
    """
    ship_package(documents.sparkSession)
    gram = 2 * length // 5
    last_rank = (1 << 63) - 1

    def find(texts: list[str | None]) -> Iterator[tuple[np.ndarray, ...]]:
        for hashes, _, _ in words_of([(t or "").encode("utf-8", "replace") for t in texts]):
            runs = grams(hashes, gram)
            at, first, last = anchors(runs, length - gram + 1)
            yield runs[at], run_hashes(prefix_sums(hashes), first, last + length), at, first, last

    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(last_rank))
    keyed = keyed_documents(documents)
    found = checkpointed(
        repeated_anchors(documents, find, F.min(rank) < F.max(rank)).select(
            "gram", "passage", rank.alias("rank"), "key", "first", "last"
        )
    )
    # Of equal passages only the first is compared.
    firsts = checkpointed(
        found.groupBy("gram", "passage").agg(F.min(F.struct("rank", "key", "first", "last")).alias("one")).select("gram", "passage", "one.*")
    )
    # A passage that is the only one around its anchor has nothing to be matched with.
    several = checkpointed(
        firsts.groupBy("gram").count().filter("count > 1").select("gram", (F.col("count") > PASSAGES_PER_AUTOMATON).alias("crowded"))
    )

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(5)]
            for text, places in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = text.encode("utf-8", "replace").split()
                for p in places:
                    passage = b" ".join(words[p["first"] : p["last"] + length])
                    for column, value in zip(columns, (p["gram"], p["passage"], p["rank"], passage, p["crowded"]), strict=True):
                        column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["gram", "passage", "rank", "words", "crowded"]
            )

    places = (
        firsts.join(several, "gram")
        .groupBy("key")
        .agg(F.collect_list(F.struct("gram", "passage", "rank", "first", "last", "crowded")).alias("places"))
    )
    texts = keyed.join(places, "key").dropDuplicates(["key"]).select("text", "places")
    # Stored, so that the texts are laid out once for all anchors, crowded or not.
    compared = checkpointed(texts.mapInArrow(passages, "gram long, passage long, rank long, words binary, crowded boolean"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, out = None, [], []

        def settle() -> None:
            out.extend((current, *span) for span in known_spans(held, length))
            held.clear()

        def flush() -> pa.RecordBatch:
            made = [pa.array(c, pa.int64()) for c in (zip(*out, strict=True) if out else ((), (), (), ()))]
            out.clear()
            return pa.RecordBatch.from_arrays(made, ["gram", "passage", "start", "end"])

        for batch in batches:
            for gram_hash, passage, first, text in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                if gram_hash != current:
                    settle()
                current = gram_hash
                held.append((first, passage, text))
            yield flush()
        settle()
        yield flush()

    known = (
        compared.filter("not crowded")
        .repartition("gram")
        .sortWithinPartitions("gram")
        .mapInArrow(match, "gram long, passage long, start long, end long")
    )
    if not several.filter("crowded").isEmpty():
        known = known.union(_known_windows(compared.filter("crowded"), length))
    inside = known.groupBy("gram", "passage").agg(F.collect_list(F.struct("start", "end")).alias("inside"))
    # Stored first, so that the join can split a passage that very many documents hold.
    judged = checkpointed(firsts.select("gram", "passage", F.col("rank").alias("least")).join(inside, ["gram", "passage"], "left"))
    whole = F.array(F.struct(F.col("first").cast("long").alias("start"), (F.col("last") + length).cast("long").alias("end")))
    moved = F.transform("inside", lambda s: F.struct((s["start"] + F.col("first")).alias("start"), (s["end"] + F.col("first")).alias("end")))
    spans = (
        found.join(judged, ["gram", "passage"])
        .select("key", F.explode(F.when(F.col("rank") > F.col("least"), whole).otherwise(moved)).alias("cut"))
        .groupBy("key")
        .agg(F.collect_set("cut").alias("cuts"))
    )
    kind = keyed.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, places in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words, left, at = (text or "").encode("utf-8", "replace").split(), [], 0
                for start, end in merged([(p["start"], p["end"]) for p in places or []]):
                    left += words[at:start]
                    at = end
                left += words[at:]
                counts.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
                    pa.array([k.decode() for k in kept], pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
            )

    return (
        keyed.join(spans, "key", "left")
        .select("doc_id", "text", "cuts")
        .mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string, kept_text string")
    )
