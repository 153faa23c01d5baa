"""Delivery of signed submissions to an external publication endpoint, partition-parallel.

The caller supplies ``make_sender``: a picklable function that, called once in each task,
returns a ``send(bodies) -> responses`` callable (for example an HTTP client posting to the
endpoint). Each body is the JSON the gateway expects (``descriptor`` as a string,
``signature``, ``request_token``); each response is a dict with ``publication_id``,
``request_token`` and ``status`` for a receipt, or ``error`` and ``message`` for a
rejection. The request token makes a resend after a task retry safe: the endpoint replays
the receipt instead of publishing twice.

Responses are stored task by task, as soon as a task has sent its share, so a run that stops
half way keeps the receipts of all finished tasks. A call that fails costs no other receipt:
its bodies are sent again in smaller calls, and one that fails alone is recorded as an error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bundleflow.session import ship_package, spread_for_cpu, work_dir

RESPONSES = T.StructType(
    [T.StructField(c, T.StringType()) for c in
     ("bundle_id", "request_token", "publication_id", "status", "error", "message", "key_id")]
)

RESPONSE_FIELDS = ["publication_id", "request_token", "status", "error", "message"]

# Bodies sent per call of ``send``.
BATCH_SIZE = 64

#: The error recorded for a submission whose call raised an exception even when sent alone.
CALL_FAILED = "CALL_FAILED"


def submission_bodies(signed: DataFrame) -> DataFrame:
    """(bundle_id, request_token, key_id, body) with the body serialised in the JVM."""
    body = F.to_json(F.struct("descriptor", "signature", "request_token"))
    key_id = F.col("key_id") if "key_id" in signed.columns else F.lit(None).cast("string").alias("key_id")
    return signed.select("bundle_id", "request_token", key_id, body.alias("body"))


def answers(send: Callable[[list[str]], list[dict]], bodies: list[str]) -> list[dict]:
    """One response per body; a call that raises is repeated in halves until the failing bodies are alone."""
    try:
        responses = send(bodies)
    except Exception as err:
        if len(bodies) == 1:
            return [{"error": CALL_FAILED, "message": f"{type(err).__name__}: {err}"}]
        half = len(bodies) // 2
        return answers(send, bodies[:half]) + answers(send, bodies[half:])
    if len(responses) != len(bodies):
        raise RuntimeError(f"the endpoint gave {len(responses)} responses to {len(bodies)} submissions")
    return responses


def deliver(
    signed: DataFrame,
    make_sender: Callable[[], Callable[[list[str]], list[dict]]],
    partitions: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Send every signed submission once and return the stored responses.

    ``folder`` is a new folder for them. If this fails, it holds the responses of the finished tasks.
    """
    spark = signed.sparkSession
    ship_package(spark)
    bodies = submission_bodies(signed)
    bodies = bodies.repartition(partitions) if partitions else spread_for_cpu(bodies)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = make_sender()
        for batch in batches:
            out = []
            for start in range(0, len(batch), BATCH_SIZE):
                part = batch.iloc[start:start + BATCH_SIZE]
                responses = answers(send, list(part["body"]))
                for bundle_id, token, key_id, response in zip(part["bundle_id"], part["request_token"], part["key_id"], responses):
                    row = {"bundle_id": bundle_id, "request_token": token, "key_id": key_id}
                    row.update({k: response.get(k) for k in RESPONSE_FIELDS if k != "request_token"})
                    if response.get("request_token") is not None:
                        row["request_token"] = response["request_token"]
                    out.append(row)
            yield pd.DataFrame(out, columns=RESPONSES.fieldNames())

    path = folder or f"{work_dir(spark, 'deliveries')}/data"
    # This version of the commit moves a task's file into place when the task ends, not when all have ended.
    writer = bodies.mapInPandas(run, RESPONSES).write.option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    writer.parquet(path)
    return spark.read.schema(RESPONSES).parquet(path)
