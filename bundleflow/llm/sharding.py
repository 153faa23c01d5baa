"""Deal a corpus into shards that all hold the same mixture of sources.

Proportional stratified interleaving: rows are shuffled within their source by a seeded hash and
ranked; the row of rank r among n gets the fraction (r - 1/2) / n; ordering all rows by that
fraction interleaves the sources in proportion to their size, so equal cuts of the order are
shards of equal row counts whose mixture matches the corpus.

No rank is computed by sending a source, or the whole corpus, through one task. Ranks are made in
two levels: rows fall into many small buckets of the sort value, bucket sizes are added up, and
rows are numbered only inside their bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one ranking bucket should hold; buckets are numbered within one task each.
ROWS_PER_BUCKET = 20_000


def _ranked(rows: DataFrame, strata: list[str], bucket: str, order: list[Column], name: str) -> DataFrame:
    """Number ``rows`` from 1 within ``strata``, ordered by ``bucket`` and then by ``order``.

    ``bucket`` must rise with the wanted order. Only the bucket counts are summed in a window.
    """
    counts = rows.groupBy(*strata, bucket).agg(F.count("*").alias("_count"))
    before = Window.partitionBy(*strata).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *strata, bucket, F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before")
    )
    within = Window.partitionBy(*strata, bucket).orderBy(*order)
    numbered = rows.withColumn("_within", F.row_number().over(within))
    return (
        numbered.join(starts, [*strata, bucket])
        .withColumn(name, F.col("_before") + F.col("_within"))
        .drop("_before", "_within")
    )


def interleave(rows: DataFrame, source: str, identity: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in its shard) to ``rows``.

    Shard sizes differ by one row at most. ``identity`` names the columns whose seeded hash shuffles
    the rows of a source; rows equal in all of them are interchangeable. A NULL ``source`` is a
    source of its own. An empty table stays empty. ``rows`` must not have columns named ``shard`` or
    ``slot``; rows are read twice, so they should be cheap to recompute.
    """
    total = rows.count()
    buckets = max(1, total // ROWS_PER_BUCKET)
    span = F.lit(1 << 40)
    shuffled = rows.withColumn("_stratum", F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))).withColumn(
        "_random", F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 24)
    )
    shuffled = shuffled.withColumn("_bucket", F.floor(F.col("_random") * buckets / span).cast("long"))
    ties = [F.col("_random"), *[F.col(c) for c in identity]]
    ranked = _ranked(shuffled, ["_stratum"], "_bucket", ties, "_rank").drop("_bucket")

    sizes = ranked.groupBy("_stratum").agg(F.count("*").alias("_size"))
    placed = ranked.join(sizes, "_stratum").withColumn("_fraction", (F.col("_rank") - 0.5) / F.col("_size"))
    placed = placed.withColumn("_bucket", F.floor(F.col("_fraction") * buckets).cast("long")).withColumn("_all", F.lit(0))
    position = _ranked(placed, ["_all"], "_bucket", [F.col("_fraction"), F.col("_stratum"), *ties], "_position")

    # Position p of n belongs to shard floor(p * shards / n), which starts at ceil(shard * n / shards).
    p = F.col("_position") - 1
    return (
        position.withColumn("shard", F.expr(f"(_position - 1) * {shards} div {max(total, 1)}").cast("int"))
        .withColumn("slot", p - F.expr(f"(shard * {max(total, 1)}L + {shards - 1}) div {shards}"))
        .drop("_stratum", "_random", "_bucket", "_rank", "_size", "_fraction", "_all", "_position")
    )


def shard_documents(documents: DataFrame, shards: int = 40, seed: int = 0) -> DataFrame:
    """Assign every document to a shard whose source mixture matches the corpus.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32`` (unsigned, of the
    UTF-8 text; a NULL text counts as empty), ``law`` ('rows': shard row counts differ by one at
    most), ``shard``, ``slot``, ``grown_shard`` (NULL, as this law moves rows when a shard is
    added) and ``source``. Only these narrow columns are shuffled, never texts. Repeated rows are
    dealt one by one; other columns of ``documents`` are ignored.
    """
    text = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    narrow = documents.select(
        "doc_id",
        (F.length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        "source",
    )
    return interleave(narrow, "source", ["doc_id", "text_crc32", "size"], shards, seed).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
