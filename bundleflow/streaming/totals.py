"""Bundle totals kept current while the manifest table grows, from what each batch changes.

The stream reads the rows that the manifest table gains. Every batch stores its distinct builds and withdrawals,
without expiry, and compares them with those of the batches before it: a build counts when it is first seen, unless
a withdrawal names it already, and is taken back when its withdrawal comes later. A batch publishes only these
changes; the totals are their sums. Earlier rows stay on disk and are looked up by joins, which read them once for a
whole batch; if the batch is small enough to broadcast, earlier builds are filtered as they are scanned, not shuffled.

Two rules concern the whole manifest and are applied when totals are read, from counts among the changes: a withdrawal
without a target empties the result, and builds without an ``entry_id`` count only while there are no withdrawals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bundleflow.operators.reconcile import builds_of, dedupe_manifest, withdrawals_of
from bundleflow.schemas import MANIFEST, MANIFEST_COLUMNS
from bundleflow.sources.manifest import QUARANTINE, by_week, load_key, stored_loads
from bundleflow.sources.stores import make_folder
from bundleflow.streaming.common import batch_complete, batch_path, completed_batches

#: After this many batches their changes are summed up into one table, and their rows gathered in another.
FOLD_EVERY = 50

BUILD, UNNAMED, WITHDRAWAL, NO_TARGET = "build", "unnamed", "withdrawal", "no target"

#: Changes of one bundle: builds, those with a size, and the sum of their sizes.
CHANGES = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("bundle_id", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("builds", "sized", "bytes")]
)

#: Stored rows: the manifest columns.
ROWS = T.StructType([MANIFEST[c] for c in MANIFEST_COLUMNS])


def _changes(rows: DataFrame, kind, sign: int) -> DataFrame:
    size = F.col("size_bytes").cast("long")
    return rows.select(
        kind.alias("kind"), "bundle_id", F.lit(sign).cast("long").alias("builds"),
        F.when(size.isNotNull(), F.lit(sign)).cast("long").alias("sized"), (size * sign).alias("bytes"),
    )


def _alike(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """``left`` joined with equal rows of ``right``, NULLs being equal; their hashes come first, as they sort faster."""
    hashes = [F.xxhash64(*[f"{side}.{c}" for c in left.columns]) for side in ("left", "right")]
    same = [hashes[0] == hashes[1]] + [F.col(f"left.{c}").eqNullSafe(F.col(f"right.{c}")) for c in left.columns]
    return left.alias("left").join(right.alias("right"), same, how)


def _targets(rows: DataFrame) -> DataFrame:
    return withdrawals_of(rows).where("supersedes_id is not null").select(F.col("supersedes_id").alias("entry_id"))


def total_changes(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """What ``rows`` change in the bundle totals (:data:`CHANGES`), after the ``earlier`` rows of the manifest.

    Both have the manifest columns. ``rows`` are distinct; among ``earlier`` a row may occur again.
    """
    builds, counted, targets, known = builds_of(rows), builds_of(earlier), _targets(rows), _targets(earlier)
    # Earlier builds are first reduced to those that these rows repeat, so that a small batch shuffles few of them.
    new = _alike(builds, _alike(counted, builds, "left_semi"), "left_anti")
    new = new.join(known.unionByName(targets), "entry_id", "left_anti")
    withdrawn = counted.join(targets.join(known, "entry_id", "left_anti"), "entry_id", "left_semi").distinct()
    kind = F.when(F.col("entry_id").isNull(), F.lit(UNNAMED)).otherwise(F.lit(BUILD))
    no_target = F.when(F.col("supersedes_id").isNull(), F.lit(NO_TARGET)).otherwise(F.lit(WITHDRAWAL))
    return (
        _changes(new, kind, 1)
        .unionByName(_changes(withdrawn, kind, -1))
        .unionByName(_changes(withdrawals_of(rows), no_target, 1).withColumn("bundle_id", F.lit(None).cast("string")))
    )


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("kind", "bundle_id").agg(*[F.sum(c).alias(c) for c in ("builds", "sized", "bytes")])


def published_changes(spark: SparkSession, folder: str) -> DataFrame | None:
    """All changes published under ``folder`` so far; None before the first batch."""
    folds, batches = completed_batches(spark, f"{folder}/folded"), completed_batches(spark, f"{folder}/changes")
    since = folds[-1][0] if folds else -1
    found = [path for _, path in folds[-1:]] + [path for batch, path in batches if batch > since]
    return spark.read.schema(CHANGES).parquet(*found) if found else None


def totals_of(changes: DataFrame) -> DataFrame:
    """Bundle totals (``bundle_id``, ``artifact_count``, ``total_bytes``) from summed changes and the two whole rules."""
    rules = changes.agg(
        F.struct(
            F.count_if(F.col("kind") == NO_TARGET).alias("no_target"),
            F.count_if(F.col("kind").isin(WITHDRAWAL, NO_TARGET)).alias("withdrawals"),
        )
    ).scalar()
    counted = (F.col("kind") == BUILD) | ((F.col("kind") == UNNAMED) & (rules.getField("withdrawals") == 0))
    totals = changes.where(counted & (rules.getField("no_target") == 0)).groupBy("bundle_id").agg(
        F.sum("builds").alias("artifact_count"), F.sum("sized").alias("_sized"), F.sum("bytes").alias("_bytes")
    )
    return totals.where("artifact_count > 0").select("bundle_id", "artifact_count", F.expr("if(_sized > 0, _bytes, NULL)").alias("total_bytes"))


class TotalsStream:
    """The running stream of one manifest table, with its state and changes under ``root``.

    Loads that turn out to be bad after some of their rows were counted cannot be taken back row by row. Then the
    stream starts over on the table without them, in a new folder; until it has caught up, the former totals stand.
    """

    def __init__(self, spark: SparkSession, table: str, quarantine: str, root: str):
        self.spark, self.table, self.quarantine, self.root = spark, table, quarantine, root
        starts = completed_batches(spark, root, "excluded/_SUCCESS")
        self.folder = starts[-1][1] if starts else self._begin(0)
        self.query = self._start()

    def _begin(self, batch_id: int) -> str:
        folder = batch_path(self.root, batch_id)
        excluded = stored_loads(self.spark, self.quarantine, QUARANTINE).select(load_key().alias("_load")).distinct()
        excluded.write.mode("overwrite").parquet(f"{folder}/excluded")
        return folder

    def _start(self) -> StreamingQuery:
        make_folder(self.spark, self.table)
        excluded = self.spark.read.schema("_load string").parquet(f"{self.folder}/excluded")
        rows = self.spark.readStream.schema(by_week(MANIFEST)).parquet(self.table)
        rows = rows.join(excluded, load_key() == F.col("_load"), "left_anti")
        writer = rows.writeStream.foreachBatch(self._publish).option("checkpointLocation", f"{self.folder}/checkpoint")
        return writer.trigger(processingTime="1 second").start()

    def _earlier(self, batch_id: int) -> list[str]:
        """The folders of the rows that the batches before ``batch_id`` stored."""
        folds, batches = (
            [(batch, path) for batch, path in completed_batches(self.spark, f"{self.folder}/{name}") if batch < batch_id]
            for name in ("gathered", "rows")
        )
        since = folds[-1][0] if folds else -1
        return [path for _, path in folds] + [path for batch, path in batches if batch > since]

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        stored, read = batch_path(f"{self.folder}/rows", batch_id), self.spark.read.schema(ROWS).parquet
        dedupe_manifest(batch).write.mode("overwrite").parquet(stored)
        rows, found = read(stored), self._earlier(batch_id)
        changes = total_changes(rows, read(*found) if found else rows.where(F.lit(False)))
        _summed(changes).write.mode("overwrite").parquet(batch_path(f"{self.folder}/changes", batch_id))
        if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
            folded = _summed(published_changes(self.spark, self.folder))
            folded.write.mode("overwrite").parquet(batch_path(f"{self.folder}/folded", batch_id))
            last = [path for number, path in completed_batches(self.spark, f"{self.folder}/rows") if batch_id - FOLD_EVERY < number <= batch_id]
            read(*last).hint("rebalance").write.mode("overwrite").parquet(batch_path(f"{self.folder}/gathered", batch_id))

    def catch_up(self) -> None:
        """Wait until all rows of the table are counted."""
        self.query.processAllAvailable()

    def start_over(self, batch_id: int) -> None:
        """Count again without the loads quarantined by now; repeated for the same batch, it goes on."""
        if not batch_complete(self.spark, f"{batch_path(self.root, batch_id)}/excluded"):
            self.query.stop()
            self.folder = self._begin(batch_id)
            self.query = self._start()


def current_changes(spark: SparkSession, root: str) -> DataFrame | None:
    """The changes of the latest start of the stream that has published any."""
    for _, folder in reversed(completed_batches(spark, root, "excluded/_SUCCESS")):
        if (changes := published_changes(spark, folder)) is not None:
            return changes
    return None
