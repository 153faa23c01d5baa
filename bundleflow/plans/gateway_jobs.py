"""Jobs over the gateway's raw requests and its ledger, each a function of ``(spark, tables_dir)``.

Jobs that decide trust take the current certificate as a path readable on the executors;
the signatures in ``gateway_requests`` must be real CMS signatures for any request to be
trusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundleflow.functions.descriptors import fingerprint
from bundleflow.operators import admission as adm
from bundleflow.operators import ledger as lg
from bundleflow.operators.reconcile import publishable
from bundleflow.session import materialize, work_dir
from bundleflow.sources import manifest as mf
from bundleflow.sources.tables import read_table

PARSED_OUTPUT = [
    "seq", "parse_error", "token_type", "request_token", "signature_type", "signature",
    "descriptor_type", "descriptor_text",
]


def parsed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The requests table parsed once and stored, so later steps scan Parquet, not Python."""
    return materialize(adm.parse_requests(read_table(spark, tables_dir, "gateway_requests")), "parsed-requests")


def quarantine_bad_bodies(raw: DataFrame, parsed: DataFrame, path: str) -> None:
    """Write oversized and malformed requests, with their seq, error and raw body, to ``path``."""
    bad = materialize(parsed.where(F.col("parse_error").isNotNull()).select("seq", "parse_error"), "malformed")
    raw.select("seq", "received_at", "signed_by", "body").join(bad, "seq", "inner").write.mode(
        "append"
    ).parquet(path)


def parse_request_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed admission fields of every request; failing bodies also go to a quarantine table."""
    raw = read_table(spark, tables_dir, "gateway_requests")
    parsed = parsed_requests(spark, tables_dir)
    quarantine_bad_bodies(raw, parsed, f"{work_dir(spark, 'request-quarantine')}/rejected")
    return parsed.select(*PARSED_OUTPUT)


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first validation error the gateway returns for each request, NULL when it passes."""
    parsed = adm.parse_requests(read_table(spark, tables_dir, "gateway_requests"))
    return adm.with_error(parsed).select("seq", "error")


def lookup_request_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests whose token the ledger already holds, with that publication's receipt."""
    parsed = adm.parse_requests(read_table(spark, tables_dir, "gateway_requests"))
    ledger = read_table(spark, tables_dir, "gateway_ledger")
    return adm.lookup_tokens(adm.valid_requests(parsed), ledger)


def canonical_descriptors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact bytes each request's signature must cover: strings verbatim, other values canonical."""
    parsed = adm.parse_requests(read_table(spark, tables_dir, "gateway_requests"))
    return adm.signed_descriptors(parsed)


def descriptor_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SHA-256 of each request's signed descriptor bytes, for deduplication and audit."""
    parsed = adm.parse_requests(read_table(spark, tables_dir, "gateway_requests"))
    return adm.signed_descriptors(parsed).select("seq", fingerprint("signed_text").alias("fingerprint"))


def token_payload_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens reused with different descriptors; later ones silently get the first receipt."""
    parsed = adm.parse_requests(read_table(spark, tables_dir, "gateway_requests"))
    return adm.token_payload_conflicts(adm.valid_requests(parsed))


def ledger_files_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger files, one parsed document per file."""
    return lg.parsed_files(read_table(spark, tables_dir, "ledger_files"))


def import_ledger_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication records of the ledger files, flagged when the file's token index resolves them."""
    return lg.imported_publications(ledger_files_parsed(spark, tables_dir)).select(
        "file_id", "map_key", "publication_id", "request_token", "status", "descriptor", "indexed"
    )


def ledger_index_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inconsistencies between the publication map and the token index inside ledger files."""
    return lg.index_audit(ledger_files_parsed(spark, tables_dir))


def ledger_file_token_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The receipts each ledger file would replay, resolved through its token index."""
    return lg.token_receipts(ledger_files_parsed(spark, tables_dir))


def migrate_ledger_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat ledger after merging in the ledger files: a new ledger table, returned read back.

    The table is seeded with ``gateway_ledger`` and the files' publications for tokens new to
    it are appended; existing rows are never rewritten.
    """
    ledger = read_table(spark, tables_dir, "gateway_ledger")
    path = f"{work_dir(spark, 'migrated-ledger')}/ledger"
    ledger.write.parquet(path)
    current = spark.read.schema(ledger.schema).parquet(path)
    migrated = materialize(lg.migrated_publications(ledger_files_parsed(spark, tables_dir), current), "migration")
    migrated.select(*lg.LEDGER_COLUMNS).write.mode("append").parquet(path)
    return spark.read.schema(ledger.schema).parquet(path)


def tokens_published_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens that several gateway instances published separately, to settle before their ledgers are merged."""
    return lg.tokens_published_twice(
        ledger_files_parsed(spark, tables_dir), read_table(spark, tables_dir, "gateway_ledger")
    )


def export_ledger_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the flat ledger as the gateway's JSON document; returns the document's rows."""
    lines = materialize(lg.ledger_document_lines(read_table(spark, tables_dir, "gateway_ledger")), "ledger-lines")
    lg.write_ledger_document(lines, f"{work_dir(spark, 'ledger-document')}/gateway.json")
    return lines


def ledger_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publications and distinct tokens in the ledger; equal in a sound ledger."""
    return lg.ledger_size(read_table(spark, tables_dir, "gateway_ledger"))


def ledger_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gateway's receipts, without descriptors, for the publication ids the release job holds."""
    return lg.receipts_of(
        read_table(spark, tables_dir, "gateway_ledger"),
        read_table(spark, tables_dir, "publication_receipts"),
    )


def receipts_ledger_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts the ledger lacks, token disagreements, and publications whose receipt was lost."""
    return lg.receipts_ledger_mismatch(
        read_table(spark, tables_dir, "publication_receipts"),
        read_table(spark, tables_dir, "gateway_ledger"),
    )


def noncanonical_ledger_descriptors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored descriptors that are not JSON or not in their own canonical form."""
    return lg.noncanonical_descriptors(read_table(spark, tables_dir, "gateway_ledger"))


def published_bundle_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published bundles whose current totals differ from the descriptor the gateway stored."""
    bundles = publishable(mf.clean_rows(read_table(spark, tables_dir, "build_manifest")))
    return lg.bundle_drift(
        bundles,
        read_table(spark, tables_dir, "publication_receipts"),
        read_table(spark, tables_dir, "gateway_ledger"),
    )
