"""Group near-duplicate documents by a chosen-path set similarity join.

Each document is the set of its word shingles. Independent trees branch documents by their minwise
token under a new hash at every level, so similar sets tend to walk the same path. A node is split
further only while it is large; in small nodes all sets are compared. Sets with Jaccard similarity s
share a node at depth d with probability s**d in each tree, so a dozen trees miss next to nothing.

Nodes compare short sketches, with a margin that the true similarity does not cross; every link is
then confirmed on full sets. First each set checks the most similar earlier one, which connects most
groups; afterwards sets that look alike but are not connected are compared in full within their nodes.

Sets that share a template can fill a node that no drawn token splits. Such a node is compared in parts
first, which connects most of it. Sets left outside the node's largest group are then compared with all of
the node, tile by tile, on parities: hashed into buckets, two sets differ in at least as many tokens as there
are buckets that hold an odd number in only one of them. So no link is lost, and few other pairs remain to be
checked in full.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundleflow.llm.components import connected_components, forest_roots
from bundleflow.llm.frames import checkpointed, release_shuffles
from bundleflow.llm.hashing import grams, mix, words_of
from bundleflow.session import ship_package

TREES, LEVELS = 12, 4
#: Sets that a node compares with each other.
SMALL = 32
SKETCH = 64
#: Buckets of a set's parities; more of them tell longer sets apart.
PARITIES = 4096
#: Sets on each side of a tile of a large node.
TILE = 4096
#: Standard deviations of the sketch's estimate by which a candidate may fall short.
MARGIN = 4.5

_random = np.random.RandomState(7).randint(1, 1 << 62, (2, TREES * LEVELS + SKETCH)).astype(np.uint64)
FLIP, TIMES = _random[0][:, None], (_random[1] * np.uint64(2) + np.uint64(1))[:, None]


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingles of a document's word hashes; a shorter document is one shingle."""
    if 0 < len(hashes) < size:
        return grams(hashes, len(hashes)) + np.uint64(len(hashes))
    return np.unique(grams(hashes, size))


def _sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    for hashes, _, _ in words_of([(t or "").encode("utf-8", "replace").lower() for t in texts]):
        yield shingle_set(hashes, size)


def _minima(tokens: np.ndarray) -> np.ndarray:
    """The least hash of ``tokens`` under each of the hash functions."""
    out = np.full(len(FLIP), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(tokens), 2048):  # stays in the processor's cache
        np.minimum(out, ((tokens[None, at : at + 2048] ^ FLIP) * TIMES).min(axis=1), out=out)
    return out


def _paths(minima: np.ndarray) -> np.ndarray:
    """The node a set reaches in each tree and level, hashed from all minwise tokens on the way."""
    tokens = minima[: TREES * LEVELS].reshape(TREES, LEVELS)
    nodes, at = np.empty_like(tokens), mix(np.arange(1, TREES + 1, dtype=np.uint64))
    for level in range(LEVELS):
        at = mix(at ^ tokens[:, level])
        nodes[:, level] = at
    return nodes.view(np.int64)


def _describe(documents: DataFrame, size: int) -> DataFrame:
    """Per row: its set's size, 128-bit key, sketch and tree paths."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, sketches, paths = [], [], [], []
            for tokens in _sets(batch.column(2).to_pylist(), size):
                counts.append(len(tokens))
                keys.append(hashlib.blake2b(tokens.tobytes(), digest_size=16).digest() if len(tokens) else None)
                minima = _minima(tokens) if len(tokens) else None
                sketches.append(None if minima is None else (mix(minima[TREES * LEVELS :]) >> np.uint64(48)).astype(np.uint16).tobytes())
                paths.append(None if minima is None else _paths(minima).tolist())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(counts, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(sketches, pa.binary()),
                    pa.array(paths, pa.list_(pa.list_(pa.int64()))),
                ],
                ["doc_id", "text_key", "n_shingles", "set_key", "sketch", "paths"],
            )

    return documents.mapInArrow(
        describe,
        f"doc_id {kind}, text_key long, n_shingles long, set_key binary, sketch binary, paths array<array<long>>",
    )


def _nodes(sets: DataFrame) -> DataFrame:
    """The final nodes of all trees with two sets or more: ``node``, ``part`` and ``set_key``.

    Nodes still large at the last level hold sets that are alike in every token drawn. They are cut into
    random parts of about SMALL sets, other parts in each tree, which all hold the node's first set.
    """
    waiting = sets.select("set_key", F.explode("paths").alias("path"))
    done = []
    for level in range(LEVELS):
        node = F.col("path")[level]
        counts = waiting.groupBy(node.alias("node")).agg(F.count("*").alias("n"), F.min("set_key").alias("first")).filter("n > 1")
        met = waiting.withColumn("node", node).join(counts, "node")
        done.append(met.filter(F.col("n") <= SMALL).select("node", F.lit(0).cast("long").alias("part"), "set_key"))
        large = checkpointed(met.filter(F.col("n") > SMALL))
        waiting = large.select("set_key", "path")
        if large.isEmpty():
            break
    else:
        parts = F.ceil(F.col("n") / (SMALL - 1)).cast("long")
        done.append(large.select("node", F.pmod(F.xxhash64("node", "set_key"), parts).alias("part"), "set_key"))
        first = large.groupBy("node").agg(F.min("first").alias("set_key"), F.max(parts).alias("parts"))
        done.append(first.select("node", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "set_key"))
    out = done[0]
    for more in done[1:]:
        out = out.unionAll(more)
    return out.distinct()


def _node_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each node part with two members or more; a node may go on in the next batch."""
    left: pa.Table | None = None
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            table = pa.Table.from_batches([batch])
            left = table if left is None else pa.concat_tables([left, table])
        if left is None or not len(left):
            continue
        node, part = left["node"].to_numpy(), left["part"].to_numpy()
        cuts = [0, *(np.flatnonzero((np.diff(node) != 0) | (np.diff(part) != 0)) + 1).tolist()]
        if batch is None:
            cuts.append(len(left))
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b - a > 1:
                yield left.slice(a, b - a)
        left = left.slice(cuts[-1]).combine_chunks()


def _by_node(members: DataFrame, *columns: str) -> DataFrame:
    rows = members.repartition("node", "part").sortWithinPartitions("node", "part", "set_key")
    return rows.select("node", "part", "set_key", *columns)


def _alike(node: pa.Table) -> np.ndarray:
    """Share of equal sketch values of all pairs of a node."""
    sketches = np.frombuffer(b"".join(node["sketch"].to_pylist()), np.uint16).reshape(-1, SKETCH)
    return (sketches[:, None] == sketches[None]).mean(axis=2)


def _nearest(members: DataFrame, least: float) -> DataFrame:
    """For each set ``b`` the most ``alike`` earlier set ``a`` in each of its nodes, if the sketches allow a link."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[bytes, bytes, float]] = []
        for node in _node_members(batches):
            alike, keys = np.tril(_alike(node), -1), node["set_key"].to_pylist()  # keys rise
            best = alike.argmax(axis=1)
            out += [(keys[j], keys[i], float(alike[i, j])) for i, j in enumerate(best.tolist()) if alike[i, j] >= least]
            if len(out) > 20_000:
                yield pa.RecordBatch.from_pylist([dict(zip("abc", r, strict=True)) for r in out], pair)
                out = []
        yield pa.RecordBatch.from_pylist([dict(zip("abc", r, strict=True)) for r in out], pair)

    pair = pa.schema([("a", pa.binary()), ("b", pa.binary()), ("c", pa.float64())])
    return _by_node(members, "sketch").mapInArrow(choose, "a binary, b binary, c double").withColumnRenamed("c", "alike")


def _open_members(members: DataFrame, least: float) -> DataFrame:
    """Members that may have a link to a set of another ``label`` in their node, by the sketches."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in _node_members(batches):
            _, label = np.unique(np.array(node["label"].to_pylist(), object), return_inverse=True)
            if label.any():
                some = ((_alike(node) >= least) & (label[:, None] != label[None])).any(axis=1)
                yield from node.select(["node", "part", "set_key", "label"]).filter(pa.array(some)).combine_chunks().to_batches()

    return _by_node(members, "sketch", "label").mapInArrow(choose, "node long, part long, set_key binary, label binary")


def _links_in_nodes(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of different labels (``u``, ``v``) with a link in one node, by full ``tokens``; enough to connect all."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in _node_members(batches):
            sets = [np.frombuffer(t, np.uint64) for t in node["tokens"].to_pylist()]
            size = np.array([len(t) for t in sets])
            distinct, column = np.unique(np.concatenate(sets), return_inverse=True)
            holds = np.zeros((len(sets), len(distinct)), np.float32)
            holds[np.repeat(np.arange(len(sets)), size), column] = 1
            both = np.rint(holds @ holds.T).astype(np.int64)
            linked = np.tril(100 * both >= percent * (size[:, None] + size[None] - both), -1)
            own, found = node["label"].to_pylist(), []
            label = own
            for i, j in np.argwhere(linked).tolist():
                if label[i] != label[j]:
                    found.append({"u": own[i], "v": own[j]})
                    label = [label[j] if x == label[i] else x for x in label]
            yield pa.RecordBatch.from_pylist(found, pa.schema([("u", pa.binary()), ("v", pa.binary())]))

    return _by_node(members, "label", "tokens").mapInArrow(compare, "u binary, v binary")


def _full_sets(wanted: DataFrame, sets: DataFrame, documents: DataFrame, size: int) -> DataFrame:
    """The ``tokens`` of the ``wanted`` sets, made again from one document of each."""
    owners = sets.join(wanted, "set_key", "left_semi").select("set_key", F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"))
    same = documents["doc_id"].eqNullSafe(owners["_doc"]) & (documents["text_key"] == owners["_key"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [t.tobytes() for t in _sets(batch.column(1).to_pylist(), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens, pa.binary())], ["set_key", "tokens"])

    texts = documents.join(owners, same).select("set_key", "text").dropDuplicates(["set_key"])
    return texts.mapInArrow(collect, "set_key binary, tokens binary")


def _confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` of their union."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["component", "node"]).filter(pa.array(keep, pa.bool_()))

    first = full.select(F.col("set_key").alias("a"), F.col("tokens").alias("tokens_a"))
    second = full.select(F.col("set_key").alias("b"), F.col("tokens").alias("tokens_b"))
    return (
        pairs.select("a", "b").join(first, "a").join(second, "b").select("a", "b", "tokens_a", "tokens_b").mapInArrow(confirm, "component binary, node binary")
    )


def _parities(full: DataFrame) -> DataFrame:
    """The ``size`` and ``parities`` of sets: one bit per bucket, set if it holds an odd number of their tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(t, np.uint64) for t in batch.column(1).to_pylist()]
            odd = [np.packbits(np.bincount((t % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES) & 1).tobytes() for t in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in sets], pa.int64()), pa.array(odd, pa.binary())], ["set_key", "size", "parities"]
            )

    return full.select("set_key", "tokens").mapInArrow(count, "set_key binary, size long, parities binary")


def _tiles(crowded: DataFrame) -> DataFrame:
    """``crowded`` (node, set_key, label) in tiles (``part``) that pair each set outside its node's largest group with all others.

    The sets outside fill the first blocks of a node. A tile holds two blocks, the first of them one of these.
    """
    groups = crowded.groupBy("node", "label").agg(F.count("*").alias("n"))
    nodes = groups.groupBy("node").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.max("n").alias("inside"), F.sum("n").alias("n"))
    nodes = nodes.select("node", "main", F.ceil((F.col("n") - F.col("inside")) / TILE).alias("few"), F.ceil(F.col("inside") / TILE).alias("many"))
    mixed, inside = F.xxhash64("set_key"), F.col("label") == F.col("main")
    block = F.when(inside, F.col("few") + F.pmod(mixed, "many")).otherwise(F.pmod(mixed, "few"))
    placed = crowded.join(nodes, "node").withColumn("block", block)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("few") + F.col("many") - 1))
    tiles = placed.withColumn("other", other).withColumn("first", F.least("block", "other")).filter("first < few")
    return tiles.select("node", F.expr("(first << 32) + greatest(block, other)").alias("part"), "set_key", "label", "block")


def _close_pairs(tiles: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of different labels in a tile whose parities allow a link, and how many ``differ``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _node_members(batches):
            part, block = tile["part"][0].as_py(), tile["block"].to_numpy()
            keys, size = tile["set_key"].to_pylist(), tile["size"].to_numpy()
            _, label = np.unique(np.array(tile["label"].to_pylist(), object), return_inverse=True)
            odd = np.frombuffer(b"".join(tile["parities"].to_pylist()), np.uint64).reshape(len(keys), -1)
            others, found = np.flatnonzero(block == part & 0xFFFFFFFF), []
            columns = odd[others]
            for i in np.flatnonzero(block == part >> 32).tolist():
                differ = np.bitwise_count(columns ^ odd[i]).sum(axis=1, dtype=np.int64)
                near = (differ * (100 + percent) <= (100 - percent) * (size[others] + size[i])) & (label[others] != label[i])
                found += [{"a": keys[i], "b": keys[j], "differ": d} for j, d in zip(others[near].tolist(), differ[near].tolist(), strict=True)]
                if len(found) > 20_000:
                    yield pa.RecordBatch.from_pylist(found, pair)
                    found = []
            yield pa.RecordBatch.from_pylist(found, pair)

    pair = pa.schema([("a", pa.binary()), ("b", pa.binary()), ("differ", pa.int64())])
    return _by_node(tiles, "label", "block", "size", "parities").mapInArrow(compare, "a binary, b binary, differ long").distinct()


def _joined_in_crowds(links: DataFrame, members: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """``links`` after all links between the parts of ``members``' large nodes."""
    crowded = checkpointed(_crowded(_labelled(members, links)))
    if crowded.isEmpty():
        return links
    described = checkpointed(_parities(full.join(crowded.select("set_key").distinct(), "set_key", "left_semi")))
    pairs = checkpointed(_close_pairs(_tiles(crowded).join(described, "set_key"), percent))
    release_shuffles(members.sparkSession)
    # The closest pair of each set connects most groups; then the others are checked that still lie apart.
    for closest in (True, False):
        ends = [links.select(F.col("node").alias(end), F.col("component").alias(label)) for end, label in (("a", "u"), ("b", "v"))]
        apart = pairs.join(ends[0], "a", "left").join(ends[1], "b", "left")
        apart = apart.select("a", "b", "differ", F.coalesce("u", "a").alias("u"), F.coalesce("v", "b").alias("v")).filter("u != v")
        if closest:
            apart = apart.groupBy("a").agg(F.min(F.struct("differ", "b", "u", "v")).alias("to")).select("a", "to.*")
        apart = checkpointed(apart)
        if apart.isEmpty():
            break
        linked = _confirmed(apart, full, percent).select(F.col("component").alias("a"), F.col("node").alias("b"))
        links = checkpointed(_joined(links, apart.join(linked, ["a", "b"]).select("u", "v")))
    return links


def _labelled(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the ``label`` of their component so far."""
    found = members.join(links.withColumnRenamed("node", "set_key"), "set_key", "left")
    return found.withColumn("label", F.coalesce("component", "set_key")).drop("component")


def _crowded(members: DataFrame) -> DataFrame:
    """The sets (``node``, ``set_key``, ``label``) of nodes that were cut into parts and hold several labels."""
    nodes = members.groupBy("node").agg(F.max("part").alias("parts"), F.min("label").alias("a"), F.max("label").alias("b"))
    return members.join(nodes.filter("parts > 0 AND a != b").select("node"), "node").select("node", "set_key", "label").distinct()


def _joined(links: DataFrame, edges: DataFrame) -> DataFrame:
    """``links`` after joining the components that ``edges`` (``u``, ``v``) connect."""
    joined = connected_components(edges)
    further = joined.select(F.col("node").alias("component"), F.col("component").alias("further"))
    moved = links.join(further, "component", "left").select("node", F.coalesce("further", "component").alias("component"))
    return moved.unionAll(joined)


def group_documents(documents: DataFrame, size: int = 5, percent: int = 85) -> DataFrame:
    """Connected groups of documents (doc_id, text) whose shingle sets are at least ``percent`` alike.

    Words are split at ASCII white space, A-Z in lower case; a set holds distinct ``size``-word shingles,
    or the whole sequence of a shorter text. Returns one row per row of ``documents``: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest doc_id reachable over links), ``kept`` (it is the
    document's own), ``text_key`` and ``group_key``, which tells groups apart even without ids. NULL and empty texts have no shingles and stay alone; NULL ids are
    never a component's id unless alone, and such rows are kept only then; repeated rows are judged alike;
    other columns are ignored.
    """
    ship_package(documents.sparkSession)
    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    described = checkpointed(_describe(keyed, size))
    sets = checkpointed(
        described.filter("set_key is not null")
        .groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "text_key")).alias("d"), F.first("sketch").alias("sketch"), F.first("paths").alias("paths"))
        .select("set_key", "d.*", "sketch", "paths")
    )
    members = checkpointed(_nodes(sets).join(sets.select("set_key", "sketch"), "set_key"))
    release_shuffles(documents.sparkSession)
    expected = percent / 100
    least = expected - MARGIN * (expected * (1 - expected) / SKETCH) ** 0.5

    nearest = _nearest(members, least)
    nearest = checkpointed(nearest.groupBy("b").agg(F.max_by("a", F.struct("alike", "a")).alias("a")).select("a", "b"))
    wanted = nearest.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    links = forest_roots(_confirmed(nearest, _full_sets(wanted, sets, keyed, size), percent))
    release_shuffles(documents.sparkSession)

    # Sets that are alike but not connected yet are compared within their nodes.
    labelled = _labelled(members, links)
    waiting = checkpointed(_open_members(labelled, least))
    wanted = checkpointed(waiting.select("set_key").unionAll(_crowded(labelled).select("set_key")).distinct())
    if not wanted.isEmpty():
        full = checkpointed(_full_sets(wanted, sets, keyed, size))
        links = checkpointed(_joined(links, _links_in_nodes(waiting.join(full, "set_key"), percent)))
        release_shuffles(documents.sparkSession)
        links = _joined_in_crowds(links, members, full, percent)

    rows = described.select("doc_id", "text_key", "n_shingles", "set_key")
    placed = rows.join(links.withColumnRenamed("node", "set_key"), "set_key", "left")
    # Documents without shingles are groups of their own.
    alone = F.concat(F.lit("alone "), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary")
    placed = placed.withColumn("component", F.coalesce("component", "set_key", alone))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component").select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_key",
        F.col("component").alias("group_key"),
    )
