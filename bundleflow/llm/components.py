"""Connected components of large graphs with DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundleflow.llm.frames import checkpointed


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every vertex of ``edges`` (columns ``u`` and ``v``, not NULL) to its smallest reachable vertex.

    Returns ``node`` and ``component``, without rows for vertices that are their own component's
    smallest. Alternates large-star and small-star steps: each vertex hands its neighbours on to the
    smallest one, until every component is a star. Vertices with very many neighbours are only ever
    aggregated or joined, and each round is checkpointed.
    """
    edges = checkpointed(
        edges.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    )
    seen = None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            both.filter("v > u")
            .join(_smallest(both), "u")
            .select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
            .unionAll(both.filter("v < u").join(_smallest(both), "u").filter("v = m").select("u", "v"))
            .distinct()
        )
        centre = _smallest(large)
        small = large.join(centre, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u != v")
        edges = checkpointed(small.unionAll(centre.select("u", F.col("m").alias("v"))).distinct())
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state


def forest_roots(parents: DataFrame) -> DataFrame:
    """Map every ``node`` of a forest to its root, as ``component``.

    ``parents`` has one row per node that has a parent: ``node`` and ``component``, the parent. Each round
    halves the remaining depth: nodes take over their parent's parent.
    """
    jumps = checkpointed(parents.select("node", "component"))
    while True:
        above = jumps.select(F.col("node").alias("component"), F.col("component").alias("above"))
        jumped = checkpointed(jumps.join(above, "component", "left").select("node", F.coalesce("above", "component").alias("component"), "above"))
        jumps = jumped.select("node", "component")
        if jumped.filter("above is not null").isEmpty():
            return jumps
