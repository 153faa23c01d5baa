"""Helpers shared by the streams: per-batch output folders and a run-until-drained trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bundleflow.sources.stores import folders_in, path_exists


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:09d}"


def batch_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def completed_batches(spark: SparkSession, root: str, mark: str = "_SUCCESS") -> list[tuple[int, str]]:
    """(batch id, path) of the per-batch folders under ``root`` that hold the file ``mark``, in batch order."""
    found = [(int(path.rsplit("batch=", 1)[1]), path) for path in folders_in(spark, root) if "batch=" in path.rsplit("/", 1)[1]]
    return sorted((batch_id, path) for batch_id, path in found if path_exists(spark, f"{path}/{mark}"))


def run_available(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
) -> None:
    """Process everything available now in micro-batches, then stop (restartable)."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")


def limit_files(reader, max_files: int | None):
    """Cap the files per micro-batch; without a cap a batch takes every file available."""
    return reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
