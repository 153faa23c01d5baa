"""Session helpers: the shared work folder, stored intermediate results and CPU-bound stages.

Jobs that write (receipt stores, ledgers, quarantines, stream state) put their output under
the session's checkpoint folder (``spark.checkpoint.dir``), which on a cluster is shared
storage that every executor and the driver can reach. Only a local session without one gets
a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a private one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bundleflow-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a writing job, under the checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/bundleflow-{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under a fresh work folder and return it read back.

    Used where a result feeds several later steps or a side effect, so that expensive work
    (Python parsing, verification) runs once and the lineage is cut at shared storage. Spark
    also knows the size of what it reads back, and so whether a join can broadcast it.
    """
    path = f"{work_dir(df.sparkSession, name)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin the rows of a CPU-bound stage over the session's shuffle partitions, or over
    twice as many as it has cores if that is more.

    An explicit partition count is kept by adaptive execution, which would otherwise merge rows
    that are few but costly into a single task.
    """
    spark = df.sparkSession
    return df.repartition(max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Jobs that run Python on the executors (parsing, signing, delivery) call this first. The
    package is zipped once per application into the work folder and added with
    ``addPyFile``; a worker that already has the package installed is unaffected. When the
    work folder is remote storage, the package must be installed on the executors.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    root = checkpoint_root(spark)
    if "://" in root and not root.startswith("file:"):
        # Shared storage the driver cannot write with plain file APIs: the package is
        # expected to be installed on the executors, as on any production cluster.
        _SHIPPED.add(app)
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = work_dir(spark, "python").removeprefix("file:")
    archive = os.path.join(target, "bundleflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
