"""Which request tokens are published already, answered from streaming state instead of the ledger table.

A stream reads the ledger as it grows, together with the requests of each admission batch, and keeps per token its
publication in Spark's state store, without expiry. For the tokens of a batch it publishes what it knows, so a batch
costs what its own requests cost, however large the ledger is. The requests of one token are merged before they are
shuffled, so a token that most requests name is no special case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bundleflow.schemas import LEDGER
from bundleflow.sources.stores import folders_in, make_folder
from bundleflow.streaming.common import batch_path, completed_batches

#: Known tokens: their publication, NULL if there is none yet, and the last batch with a request for them.
TOKENS = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("request_token", "publication_id", "status")]
    + [T.StructField("batch", T.LongType())]
)


def token_states(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Per token its publication and last batch (:data:`TOKENS`), from ledger rows and requests with their ``batch``."""
    asked = requests.where("request_token is not null").select("request_token", F.col("batch").cast("long").alias("batch"))
    published = ledger.select("request_token", "publication_id", "status")
    return published.unionByName(asked, allowMissingColumns=True).groupBy("request_token").agg(
        F.max("publication_id").alias("publication_id"), F.max("status").alias("status"), F.max("batch").alias("batch")
    )


class TokenStream:
    """The running stream of one ledger and of the requests stored per batch under ``requests``."""

    def __init__(self, spark: SparkSession, ledger: str, requests: str, root: str):
        self.spark, self.root = spark, root
        for folder in (ledger, requests):
            make_folder(spark, folder)
        published = spark.readStream.schema(LEDGER).parquet(ledger)
        asked = spark.readStream.schema("request_token string, batch long").parquet(requests)
        writer = token_states(published, asked).writeStream.outputMode("update").foreachBatch(self._publish)
        self.query = writer.option("checkpointLocation", f"{root}/checkpoint").trigger(processingTime="1 second").start()

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        batch.where("batch is not null").write.mode("overwrite").parquet(batch_path(f"{self.root}/known", batch_id))

    def _answers(self) -> list[tuple[int, str]]:
        return completed_batches(self.spark, f"{self.root}/known")

    def expect(self, batch_id: int) -> None:
        """Note, before the requests of a batch are stored, from where on the answers to it will be found."""
        noted = batch_path(f"{self.root}/expected", batch_id)
        if not folders_in(self.spark, noted):
            make_folder(self.spark, f"{noted}/after={max([-1, *(number for number, _ in self._answers())])}")

    def published(self, batch_id: int) -> DataFrame:
        """The publications of the tokens that a stored batch of requests names (a part of the ledger, without descriptors)."""
        self.query.processAllAvailable()
        after = int(folders_in(self.spark, batch_path(f"{self.root}/expected", batch_id))[0].rsplit("=", 1)[1])
        paths = [path for number, path in self._answers() if number > after]
        if not paths:  # the batch names no token
            return self.spark.createDataFrame([], TOKENS)
        answers = self.spark.read.schema(TOKENS).parquet(*paths).where((F.col("batch") == batch_id) & F.col("publication_id").isNotNull())
        return answers.dropDuplicates(["request_token"])
