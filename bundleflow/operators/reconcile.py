"""Reconciliation: from manifest rows to publishable bundle totals.

The rules, applied to the rows of clean loads:

* exact duplicate rows (all eight manifest columns, NULLs equal) count once; rows that share
  an ``entry_id`` but differ elsewhere all count;
* builds are rows whose ``record_type`` is exactly ``BUILD``, withdrawals exactly
  ``WITHDRAWAL``; anything else is ignored;
* a withdrawal retracts every build with ``entry_id`` equal to its ``supersedes_id``,
  whatever the bundle, time or order;
* with ``null_targets='block'`` (the release job's rule, SQL ``NOT IN``) a withdrawal with a
  NULL target empties the result and a build with a NULL ``entry_id`` survives only when
  there are no withdrawals at all; with ``null_targets='ignore'`` NULL targets match nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundleflow.schemas import MANIFEST_COLUMNS

BUILD = "BUILD"
WITHDRAWAL = "WITHDRAWAL"


def dedupe_manifest(rows: DataFrame) -> DataFrame:
    """Distinct rows over the eight manifest columns; provenance columns take no part."""
    return rows.select(*MANIFEST_COLUMNS).distinct()


def builds_of(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("record_type") == F.lit(BUILD))


def withdrawals_of(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("record_type") == F.lit(WITHDRAWAL))


def split_records(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(builds, withdrawals) by exact, case-sensitive record type; other rows land in neither."""
    return builds_of(rows), withdrawals_of(rows)


def withdrawn_ids(withdrawals: DataFrame) -> DataFrame:
    """Distinct withdrawal targets, named ``entry_id``; a NULL target is kept as one row."""
    return withdrawals.select(F.col("supersedes_id").alias("entry_id")).distinct()


def withdrawal_guard(withdrawals: DataFrame):
    """A scalar subquery over the withdrawals: a struct of how many there are and how many
    have a NULL target. Evaluated once, as a one-row aggregate, and compared in each task."""
    return withdrawals.agg(
        F.struct(
            F.count(F.lit(1)).alias("targets"),
            F.count_if(F.col("supersedes_id").isNull()).alias("null_targets"),
        )
    ).scalar()


def apply_withdrawals(
    builds: DataFrame, withdrawals: DataFrame, null_targets: str = "block"
) -> DataFrame:
    """Drop every build whose ``entry_id`` is withdrawn.

    The distinct target set feeds a plain anti-join (the optimizer broadcasts it when small,
    else shuffles both sides on ``entry_id``; builds with a NULL id never match). In
    ``block`` mode a scalar subquery over the withdrawals then empties the result when a
    target is NULL and keeps NULL-id builds only when there are no withdrawals at all (SQL
    ``NOT IN`` semantics) without any join.
    """
    if null_targets not in ("block", "ignore"):
        raise ValueError("null_targets must be 'block' or 'ignore'")
    targets = withdrawn_ids(withdrawals).where(F.col("entry_id").isNotNull())
    survivors = builds.join(targets, "entry_id", "left_anti")
    if null_targets == "ignore":
        return survivors
    guard = withdrawal_guard(withdrawals)
    keep = (guard.getField("targets") == 0) | (
        (guard.getField("null_targets") == 0) & F.col("entry_id").isNotNull()
    )
    return survivors.where(keep)


def live_builds(rows: DataFrame, null_targets: str = "block") -> DataFrame:
    """Distinct build rows that survive withdrawal."""
    return apply_withdrawals(
        builds_of(dedupe_manifest(rows)), withdrawals_of(rows), null_targets
    )


def summarize_bundles(live: DataFrame) -> DataFrame:
    """Per bundle (NULL is one group): surviving rows and the 64-bit sum of their sizes."""
    return live.groupBy("bundle_id").agg(
        F.count(F.lit(1)).alias("artifact_count"),
        F.sum(F.col("size_bytes").cast("bigint")).alias("total_bytes"),
    )


def order_bundles(bundles: DataFrame) -> DataFrame:
    """Code-point order of ``bundle_id`` (so ``BND-10`` precedes ``BND-9``), NULL last."""
    return bundles.orderBy(F.col("bundle_id").asc_nulls_last())


def reconcile(rows: DataFrame, null_targets: str = "block", ordered: bool = True) -> DataFrame:
    """Manifest rows of clean loads to bundle totals: dedupe, withdraw, total, order."""
    bundles = summarize_bundles(live_builds(rows, null_targets))
    return order_bundles(bundles) if ordered else bundles


def publishable(rows: DataFrame) -> DataFrame:
    """Bundles a publication run may publish: reconciled totals with a non-NULL id."""
    return reconcile(rows, ordered=False).where(F.col("bundle_id").isNotNull())


def first_publication_totals(rows: DataFrame) -> DataFrame:
    """What each bundle would have been published with, had publication run after every load.

    ``rows`` are those of clean loads, with ``loaded_at``. A distinct build counts from its first load until a
    withdrawal ends it: one of its ``entry_id``, one with a NULL target, or, for a build without an id, any. A
    bundle is published when its first build counts, with the builds that count then. Returns ``bundle_id``,
    ``published_at``, ``artifact_count``, ``total_bytes``, and the totals of today, ``current_count`` and
    ``current_bytes``, NULL if the bundle is no longer publishable. The loads are not replayed one by one, so
    the work does not grow with their number.
    """
    builds = builds_of(rows).groupBy(*MANIFEST_COLUMNS).agg(F.min("loaded_at").alias("since"))
    withdrawals = withdrawals_of(rows)
    ends = withdrawals.groupBy(F.col("supersedes_id").alias("entry_id")).agg(F.min("loaded_at").alias("withdrawn"))
    bounds = withdrawals.agg(
        F.struct(
            F.min("loaded_at").alias("any"),
            F.min(F.when(F.col("supersedes_id").isNull(), F.col("loaded_at"))).alias("null_target"),
        )
    ).scalar()
    end = F.least("withdrawn", bounds.getField("null_target"), F.when(F.col("entry_id").isNull(), bounds.getField("any")))
    counted = builds.join(ends, "entry_id", "left").where(F.col("bundle_id").isNotNull() & (end.isNull() | (F.col("since") < end)))
    first = (
        counted.groupBy("bundle_id", "since")
        .agg(F.count(F.lit(1)).alias("artifact_count"), F.sum("size_bytes").alias("total_bytes"))
        .groupBy("bundle_id")
        .agg(F.min(F.struct("since", "artifact_count", "total_bytes")).alias("_f"))
    )
    current = reconcile(rows, ordered=False).select(
        "bundle_id", F.col("artifact_count").alias("current_count"), F.col("total_bytes").alias("current_bytes")
    )
    return first.join(current, "bundle_id", "left").select(
        "bundle_id", F.col("_f.since").alias("published_at"), "_f.artifact_count", "_f.total_bytes", "current_count", "current_bytes"
    )
