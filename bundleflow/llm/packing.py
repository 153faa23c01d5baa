"""Pack tokenised documents into training sequences of a fixed length with no padding to speak of.

Documents fall into random groups by a seeded hash, and each group is packed on its own, so packing
scales with the number of groups. In a group, whole sequences are cut from long documents; what is
left is placed first-fit decreasing: a tournament tree over the free room of all bins finds the first
bin that fits in logarithmic time. The gaps that remain are filled by cutting documents of the
emptiest bins, and the group's last partial bin becomes sequences whose lengths are powers of two.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundleflow.session import ship_package

#: Split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
UNSURE = re.compile(r" (?:\s|\Z)")
WORD_STARTS = re.compile(r" (?=\S)")
#: Words whose ids a worker remembers before it starts afresh, about 200 bytes each.
REMEMBERED = 400_000


class Tokenizer:
    """Byte-level BPE of a ``tokenizers`` JSON file; ids as little-endian unsigned 32-bit bytes.

    A space before a visible character always starts a new token, so texts are cut there and the ids
    of each piece are remembered. Added tokens of the file, such as an end-of-text mark, get their own id
    wherever a text spells them.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        added = model.get("added_tokens", [])
        if any(t.get(flag) for t in added for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that match only whole words or take in white space are not supported")
        self._added = {t["content"]: array("I", [t["id"]]).tobytes() for t in added}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._marks = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if added else None
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the file spells as themselves
        spelled = {chr(b): b for b in shown}
        spelled |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(shown))}
        ranks = {bytes(spelled[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in self._added}
        self._encode = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._known: dict[str, bytes] = {}

    def _ids(self, piece: str) -> bytes:
        return array("I", self._encode(piece)).tobytes()

    def encode(self, text: str) -> bytes:
        if self._marks is None or not self._marks.search(text):
            return self._plain(text)
        return b"".join(self._added.get(part) or self._plain(part) for part in self._marks.split(text) if part)

    def _plain(self, text: str) -> bytes:
        first, *words = WORD_STARTS.split(text) if UNSURE.search(text) else text.split(" ")
        known = self._known
        if len(known) > REMEMBERED:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._ids(" " + word)
        return self._ids(first) + b"".join(map(known.__getitem__, words))


class Bins:
    """Bins of equal capacity under a tournament tree: each inner node holds the most room below it."""

    def __init__(self, count: int, capacity: int):
        self.leaves = 1 << max(0, count - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """The first bin with room for ``size``, which is then taken."""
        room, at = self.room, 1
        while at < self.leaves:
            at *= 2
            if room[at] < size:
                at += 1
        room[at] -= size
        found = at - self.leaves
        while at > 1:
            at //= 2
            room[at] = max(room[2 * at], room[2 * at + 1])
        return found


Piece = tuple[int, int, int]  # document, first id, number of ids


def pack(lengths: list[int], capacity: int) -> list[list[Piece]]:
    """Sequences of pieces that hold every id of the documents once.

    All sequences are full, but for those of at most one bin, whose lengths are distinct powers of two.
    """
    full = [[(d, s, capacity)] for d, n in enumerate(lengths) for s in range(0, n - capacity + 1, capacity)]
    rest = [(d, n - n % capacity, n % capacity) for d, n in enumerate(lengths) if n % capacity]
    rest.sort(key=lambda piece: -piece[2])
    tree, bins = Bins(len(rest), capacity), [[] for _ in rest]
    for piece in rest:
        bins[tree.place(piece[2])].append(piece)
    bins = sorted((b for b in bins if b), key=lambda b: -sum(p[2] for p in b))

    # The emptiest bins fill the gaps of the fullest.
    free = [capacity - sum(p[2] for p in b) for b in bins]
    into, last = 0, len(bins) - 1
    while into < last:
        if not free[into]:
            into += 1
        elif not bins[last]:
            last -= 1
        else:
            d, start, size = bins[last].pop()
            moved = min(size, free[into])
            bins[into].append((d, start, moved))
            free[into] -= moved
            free[last] += moved
            if moved < size:
                bins[last].append((d, start + moved, size - moved))
    packed = full + [b for b, f in zip(bins, free, strict=True) if b and not f]
    for b in (b for b, f in zip(bins, free, strict=True) if b and f):
        left, size = list(reversed(b)), sum(p[2] for p in b)
        for power in (1 << i for i in reversed(range(size.bit_length())) if size >> i & 1):
            packed.append([])
            while power:
                d, start, n = left.pop()
                taken = min(n, power)
                packed[-1].append((d, start, taken))
                power -= taken
                if taken < n:
                    left.append((d, start + taken, n - taken))
    return packed


def pack_documents(
    documents: DataFrame, tokenizer: str | None = None, capacity: int = 1024, group_size: int = 1000, end_id: int = 0, seed: int = 0
) -> DataFrame:
    """Tokenise ``documents`` (doc_id, text), end each with ``end_id``, and pack them into sequences.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence, gapless from 0. NULL and empty texts hold just ``end_id``; repeated
    rows are packed one by one; other columns are ignored. ``tokenizer`` is a JSON file that every
    executor can read, by default byte_bpe_50k.json in the folder TOKENIZER_DIR. Groups hold about
    ``group_size`` documents; a group is cut when more than that many arrive, so memory stays bounded.
    """
    spark = documents.sparkSession
    ship_package(spark)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = documents.select("doc_id", "text")
    groups = max(1, rows.count() // group_size)
    kind = rows.schema["doc_id"].dataType.simpleString()
    mixed = F.xxhash64(F.lit(seed), "doc_id", "text")
    # Sorted, so that a task that runs again after a lost executor packs the same sequences.
    dealt = (
        rows.select("doc_id", "text", F.pmod(mixed, F.lit(groups)).alias("group"), mixed.alias("order"))
        .repartition("group")
        .sortWithinPartitions("group", "order", "doc_id")
    )

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = Tokenizer(path), array("I", [end_id]).tobytes()
        current, part, ids, keys = None, 0, [], []

        def flush() -> pa.RecordBatch:
            columns: list[list] = [[] for _ in range(6)]
            where = []
            for number, pieces in enumerate(pack([len(x) // 4 for x in ids], capacity)):
                at = 0
                for d, start, size in pieces:
                    crc = zlib.crc32(ids[d][4 * start : 4 * (start + size)])
                    # Group, part of the group, and sequence in the part make a unique number.
                    sequence = (current << 36) + (part << 24) + number
                    for column, value in zip(columns, (start, size, crc, len(ids[d]) // 4, sequence, at), strict=True):
                        column.append(value)
                    where.append(d)
                    at += size
            owner = pa.array(keys, doc_type).take(pa.array(where, pa.int64()))
            return pa.RecordBatch.from_arrays([owner, *[pa.array(c, pa.int64()) for c in columns]], names)

        doc_type = None
        for batch in batches:
            doc_type = batch.schema.field(0).type
            for key, text, group in zip(*[batch.column(i).to_pylist() for i in range(3)], strict=True):
                if keys and (group != current or len(keys) >= 4 * group_size):
                    yield flush()
                    part = part + 1 if group == current else 0
                    ids, keys = [], []
                current = group
                ids.append(encoder.encode(text or "") + end)
                keys.append(key)
        if keys:
            yield flush()

    return dealt.mapInArrow(
        packed, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )
