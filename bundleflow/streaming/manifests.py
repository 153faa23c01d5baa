"""Streams of manifest loads: append clean loads exactly once, keep bundle totals current.

Input is a file stream of raw manifest rows (:data:`bundleflow.schemas.RAW_MANIFEST`; a load
may be spread over files) or of CSV files (:func:`manifest_csv_stream`). Each micro-batch
appends its clean loads to the manifest table and quarantines the rest
(:func:`bundleflow.sources.manifest.append_loads`, which skips rows already present, so a
replayed batch adds nothing). Totals follow the table through a stream of their own
(:mod:`bundleflow.streaming.totals`), which looks up earlier builds and withdrawals on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundleflow.schemas import BUNDLES, RAW_MANIFEST
from bundleflow.sources.manifest import LOADS, append_loads, judge_loads, manifest_csv
from bundleflow.streaming.common import batch_complete, batch_path, limit_files as _limit, run_available
from bundleflow.streaming.totals import TotalsStream, current_changes, totals_of


class ManifestPaths:
    """Folders of one manifest stream: table, quarantine, totals and stream checkpoint."""

    def __init__(self, root: str):
        root = root.rstrip("/")
        self.table = f"{root}/manifest"
        self.quarantine = f"{root}/quarantine"
        self.totals = f"{root}/totals"
        self.deltas = f"{root}/deltas"
        self.checkpoint = f"{root}/checkpoint"


def raw_load_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Raw manifest rows landing as Parquet files in ``source``, read with an explicit schema."""
    return _limit(spark.readStream.schema(RAW_MANIFEST), max_files).parquet(source)


def manifest_csv_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Headed manifest CSV files landing in ``source``; each file is one load, stamped now."""
    return manifest_csv(_limit(spark.readStream, max_files), source, F.current_timestamp())


def load_stream(stream: DataFrame, paths: ManifestPaths, with_totals: bool = False) -> None:
    """Run the stream until drained: append clean loads, quarantine failing ones, optionally
    publish current bundle totals after each batch.

    Each batch first records its loads and which of them had arrived in part before (under its
    batch id). If such a load is rejected now, rows of it may have been counted, and the totals
    start over without it.
    """
    spark = stream.sparkSession
    totals = TotalsStream(spark, paths.table, paths.quarantine, paths.totals) if with_totals else None

    def handle(batch: DataFrame, batch_id: int) -> None:
        record, loads = batch_path(paths.deltas, batch_id), None
        if not batch_complete(spark, record):
            judge_loads(batch, paths.table, paths.quarantine).write.mode("overwrite").parquet(record)
            loads = spark.read.schema(LOADS).parquet(record)
        append_loads(batch, paths.table, paths.quarantine, loads)
        if totals is not None:
            if not spark.read.schema(LOADS).parquet(record).where("stored and rejected").isEmpty():
                totals.start_over(batch_id + 1)
            totals.catch_up()

    try:
        run_available(stream, handle, paths.checkpoint)
        if totals is not None:
            totals.catch_up()
    finally:
        if totals is not None:
            totals.query.stop()


def current_totals(spark: SparkSession, paths: ManifestPaths) -> DataFrame:
    """Bundle totals as last published (empty before the first batch)."""
    changes = current_changes(spark, paths.totals)
    return spark.createDataFrame([], BUNDLES) if changes is None else totals_of(changes)
