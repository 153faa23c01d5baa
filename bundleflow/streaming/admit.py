"""Admission as a stream: requests arrive in seq order and are admitted batch by batch.

Token state follows the ledger table through a stream of its own (:mod:`bundleflow.streaming.tokens`),
never expires and survives restarts: each micro-batch is admitted against the publications of its
tokens (:func:`bundleflow.operators.admission.admit`), its outcomes are stored under its batch id,
and only then are its new publications appended. A batch replayed after a failure finds its stored
outcomes and reuses them, and an append that may have happened before skips tokens already present,
so no commit repeats. One stream must be the ledger's only writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bundleflow.functions.requests import PARSED_BODY
from bundleflow.operators.admission import OUTCOME_COLUMNS, PARSED_COLUMNS, admit, admitted_publications, parse_requests
from bundleflow.schemas import GATEWAY_REQUESTS
from bundleflow.sources.stores import append_publications, make_folder, path_exists, read_ledger
from bundleflow.streaming.common import batch_complete, batch_path, limit_files as _limit, run_available
from bundleflow.streaming.tokens import TokenStream

# Parsed requests (the output of parse_requests), as stored between steps.
PARSED_REQUESTS = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("received_at", T.TimestampType()),
     T.StructField("signed_by", T.StringType())]
    + list(PARSED_BODY.fields)
)

OUTCOMES = T.StructType(
    [T.StructField("seq", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ("request_token", "outcome", "publication_id", "status", "descriptor")]
)


class AdmissionPaths:
    """Folders of one admission stream: per-batch inputs and outcomes, stream checkpoint."""

    def __init__(self, root: str):
        root = root.rstrip("/")
        self.inputs = f"{root}/inputs"
        self.outcomes = f"{root}/outcomes"
        self.commits = f"{root}/commits"
        self.tokens = f"{root}/tokens"
        self.checkpoint = f"{root}/checkpoint"


def raw_request_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Raw requests landing as Parquet files, parsed on arrival."""
    raw = _limit(spark.readStream.schema(GATEWAY_REQUESTS), max_files).parquet(source)
    return parse_requests(raw)


def parsed_request_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Requests already parsed (columns of :data:`PARSED_REQUESTS`) landing as Parquet files."""
    return _limit(spark.readStream.schema(PARSED_REQUESTS), max_files).parquet(source)


def admit_batch(
    batch: DataFrame, batch_id: int, ledger_path: str, paths: AdmissionPaths, certificate: str, tokens: TokenStream | None = None
) -> None:
    """Admit one micro-batch against the ledger, store its outcomes, then commit.

    What the ledger holds of the batch's tokens is taken from ``tokens``, or else from the whole table.
    """
    spark = batch.sparkSession
    inputs = batch_path(paths.inputs, batch_id)
    outcomes_path = batch_path(paths.outcomes, batch_id)
    if not batch_complete(spark, inputs):
        if tokens is not None:
            tokens.expect(batch_id)
        batch.select(*PARSED_COLUMNS).write.mode("overwrite").parquet(inputs)
    parsed = spark.read.schema(PARSED_REQUESTS).parquet(inputs)
    if not batch_complete(spark, outcomes_path):
        ledger = read_ledger(spark, ledger_path) if tokens is None else tokens.published(batch_id)
        decided = admit(parsed, ledger, certificate)
        decided.write.mode("overwrite").parquet(outcomes_path)
    publications = admitted_publications(spark.read.schema(OUTCOMES).parquet(outcomes_path))
    begun = batch_path(paths.commits, batch_id)
    if path_exists(spark, begun):  # an earlier attempt may have appended them, in part or all
        append_publications(spark, ledger_path, publications)
    else:
        make_folder(spark, begun)
        publications.write.mode("append").parquet(ledger_path)


def run_admission_stream(stream: DataFrame, ledger_path: str, paths: AdmissionPaths, certificate: str) -> None:
    """Admit everything available now, batch by batch, then stop; rerun to continue."""
    tokens = TokenStream(stream.sparkSession, ledger_path, paths.inputs, paths.tokens)

    def handle(batch: DataFrame, batch_id: int) -> None:
        admit_batch(batch, batch_id, ledger_path, paths, certificate, tokens)

    try:
        run_available(stream, handle, paths.checkpoint)
    finally:
        tokens.query.stop()


def read_outcomes(spark: SparkSession, paths: AdmissionPaths) -> DataFrame:
    """Every stored outcome so far, one row per request."""
    if not path_exists(spark, paths.outcomes):
        return spark.createDataFrame([], OUTCOMES).select(*OUTCOME_COLUMNS)
    return spark.read.schema(OUTCOMES).parquet(paths.outcomes).select(*OUTCOME_COLUMNS)
