"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bundleflow.session import checkpoint_root

#: Lets Spark delete the shuffle files of a query at its end; read when a DataFrame is made.
DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder, so that lost executors cost no rework.

    The shuffle files of the computation are deleted at once, as the stored rows replace them.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(DELETE_SHUFFLES, "false")
    spark.conf.set(DELETE_SHUFFLES, "true")
    try:
        once = df.select("*")
    finally:
        spark.conf.set(DELETE_SHUFFLES, before)
    return once.checkpoint(eager=True)


def release_shuffles(spark: SparkSession) -> None:
    """Free the disk that finished steps hold: Spark deletes shuffle files once the driver has collected their plans."""
    spark.sparkContext._jvm.System.gc()
