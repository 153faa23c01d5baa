"""Find passages of evaluation items inside training documents.

A prefix-filtered set join. Both sides are cut into word shingles. Every item window needs all its
shingles inside a document, so its prefix is one shingle: the rarest one in the corpus. Documents
meet only those windows whose rarest shingle they hold; positions then bound where the window could
lie, and its words are compared one by one.

Everything is built-in Spark SQL. Shingles travel as 64-bit hashes, which can only add candidates:
a candidate counts after its words have been compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundleflow.llm.frames import checkpointed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def content_words(text: Column) -> Column:
    """Runs of ASCII letters and digits and non-ASCII characters, A-Z in lower case; NULL has none."""
    split = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_WORD)
    return F.array_remove(split, "")


def _shingles(words: str, size: int) -> Column:
    """64-bit hashes of the ``size``-word shingles of column ``words``, in order; none if shorter."""
    parts = ", ".join(f"{words}[i + {k}]" for k in range(size))
    return F.expr(
        f"CASE WHEN size({words}) >= {size} THEN "
        f"transform(sequence(0, size({words}) - {size}), i -> xxhash64({parts})) ELSE array() END"
    )


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """Distinct windows of the items: ``words`` (the window) and ``item_ids`` (the items holding it).

    An item of fewer words than ``window`` is one window; an item without words has none.
    """
    words = items.select(F.col("item_id").cast("string").alias("item_id"), content_words(F.col("text")).alias("w"))
    starts = F.expr(f"sequence(0, greatest(size(w) - {window}, 0))")
    cut = words.filter(F.size("w") > 0).select("item_id", "w", F.explode(starts).alias("at"))
    return cut.select("item_id", F.expr(f"slice(w, at + 1, {window})").alias("words")).distinct()


def find_items(documents: DataFrame, items: DataFrame, window: int = 13, shingle: int = 3) -> DataFrame:
    """Locate windows of ``items`` (item_id, text) in ``documents`` (doc_id, text).

    Returns one row per row of ``documents``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of an item window), ``n_items`` (items with an occurring window), ``items_sha256`` (of
    those item ids as strings, sorted and joined by commas) and ``contaminated``: a hit, and at least
    one word in twenty hit. Rows that share a doc_id and a text count as one document and get the same
    values; NULL texts have no words; NULL item ids are left out of the items but their windows hit.
    Other columns of either table are ignored.
    """
    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    windows = checkpointed(
        item_windows(items, window)
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("window_id", F.xxhash64("words"))
    )
    sizes = [r[0] for r in windows.select(F.least(F.size("words"), F.lit(shingle))).distinct().collect()]

    # The shingles of each window, with their place in it. Windows shorter than a shingle are one.
    needed = windows.select(
        "window_id",
        F.posexplode(
            F.coalesce(*[F.when(F.least(F.size("words"), F.lit(shingle)) == n, _shingles("words", n)) for n in range(1, shingle + 1)])
        ).alias("place", "shingle"),
    )
    vocabulary = needed.select("shingle").distinct()

    words = keyed.select("doc_id", "text_key", content_words(F.col("text")).alias("w"))
    shingles = [words.select("doc_id", "text_key", F.posexplode(_shingles("w", n)).alias("at", "shingle")) for n in sizes]
    if not shingles:
        shingles = [words.select("doc_id", "text_key", F.lit(0).alias("at"), F.lit(0).cast("long").alias("shingle")).limit(0)]
    found = checkpointed(reduce(DataFrame.unionAll, shingles).join(vocabulary, "shingle"))

    # The prefix of a window: its rarest shingle, ties to the lowest hash and first place.
    frequency = found.groupBy("shingle").agg(F.count("*").alias("uses"))
    prefixes = (
        needed.join(frequency, "shingle")
        .groupBy("window_id")
        .agg(F.min(F.struct("uses", "shingle", "place")).alias("p"), F.countDistinct("shingle").alias("present"))
        .join(needed.groupBy("window_id").agg(F.countDistinct("shingle").alias("wanted")), "window_id")
        .filter("present = wanted")
        .select("window_id", "p.shingle", "p.place")
    )
    candidates = (
        found.join(prefixes, "shingle")
        .select("doc_id", "text_key", (F.col("at") - F.col("place")).alias("start"), "window_id")
        .filter("start >= 0")
        .join(windows.select("window_id", F.col("words").alias("window")), "window_id")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("start", "window", "window_id")).alias("candidates"))
    )
    same_document = keyed["doc_id"].eqNullSafe(candidates["doc_id"]) & (keyed["text_key"] == candidates["text_key"])
    checked = (
        keyed.join(candidates, same_document, "left")
        .select(keyed["doc_id"], keyed["text_key"], content_words(F.col("text")).alias("w"), "candidates")
        .select(
            "doc_id",
            "text_key",
            F.size("w").cast("long").alias("n_words"),
            F.expr(
                "filter(candidates, c -> c.start + size(c.window) <= size(w)"
                " AND slice(w, c.start + 1, size(c.window)) = c.window)"
            ).alias("hits"),
        )
        .select(
            "doc_id",
            "text_key",
            "n_words",
            F.expr(
                "size(array_distinct(flatten(transform(coalesce(hits, array()),"
                " h -> sequence(h.start, h.start + size(h.window) - 1)))))"
            ).cast("long").alias("n_hit"),
            F.expr("array_distinct(transform(coalesce(hits, array()), h -> h.window_id))").alias("hit_windows"),
        )
    )
    checked = checkpointed(checked)
    named = (
        checked.filter("n_hit > 0")
        .select("doc_id", "text_key", F.explode("hit_windows").alias("window_id"))
        .join(windows.select("window_id", "item_ids"), "window_id")
        .select("doc_id", "text_key", F.explode("item_ids").alias("item_id"))
        .groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"))
        .agg(F.array_sort(F.collect_set("item_id")).alias("ids"))
    )
    ids = F.coalesce(F.col("ids"), F.expr("array()").cast("array<string>"))
    return checked.join(
        named, checked["doc_id"].eqNullSafe(named["_doc"]) & (checked["text_key"] == named["_key"]), "left"
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids).cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        "text_key",
    )
