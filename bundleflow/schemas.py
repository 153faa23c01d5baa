"""Explicit schemas of every table the jobs read or write."""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
TS = T.TimestampType()

# The eight columns of a manifest line, in file order.
MANIFEST_COLUMNS = [
    "entry_id",
    "bundle_id",
    "component_id",
    "version",
    "size_bytes",
    "record_type",
    "supersedes_id",
    "recorded_at",
]

# A load is one manifest file as ingested at one time.
LOAD_KEY = ["source_file", "loaded_at"]

# One CSV line of a manifest file, all text, as written.
MANIFEST_CSV = T.StructType([T.StructField(c, S) for c in MANIFEST_COLUMNS])

# Raw loaded manifest rows: provenance plus the file's text.
RAW_MANIFEST = T.StructType(
    [T.StructField("source_file", S), T.StructField("loaded_at", TS)]
    + [T.StructField(c, S) for c in MANIFEST_COLUMNS]
)

# Manifest rows after validation: size_bytes typed.
MANIFEST = T.StructType(
    [T.StructField("source_file", S), T.StructField("loaded_at", TS)]
    + [T.StructField(c, L if c == "size_bytes" else S) for c in MANIFEST_COLUMNS]
)

BUNDLES = T.StructType(
    [
        T.StructField("bundle_id", S),
        T.StructField("artifact_count", L),
        T.StructField("total_bytes", L),
    ]
)

SIGNING_KEYS = T.StructType(
    [
        T.StructField("key_id", S),
        T.StructField("algorithm", S),
        T.StructField("certificate_ref", S),
        T.StructField("status", S),
    ]
)

# The release job's receipt store, unique on bundle_id.
RECEIPTS = T.StructType(
    [
        T.StructField("bundle_id", S),
        T.StructField("request_token", S),
        T.StructField("publication_id", S),
        T.StructField("status", S),
        T.StructField("key_id", S),
    ]
)

# The gateway's publication ledger, unique on request_token and publication_id.
LEDGER = T.StructType(
    [
        T.StructField("publication_id", S),
        T.StructField("request_token", S),
        T.StructField("status", S),
        T.StructField("descriptor", S),
        T.StructField("committed_at", TS),
    ]
)

GATEWAY_REQUESTS = T.StructType(
    [
        T.StructField("seq", L),
        T.StructField("received_at", TS),
        T.StructField("signed_by", S),
        T.StructField("body", S),
    ]
)

LEDGER_FILES = T.StructType(
    [
        T.StructField("file_id", L),
        T.StructField("file_name", S),
        T.StructField("written_at", TS),
        T.StructField("content", S),
    ]
)

# Manifest files as they arrived, the whole CSV text of each in one row.
MANIFEST_FILES = T.StructType(
    [
        T.StructField("file_id", L),
        T.StructField("file_name", S),
        T.StructField("received_at", TS),
        T.StructField("content", S),
    ]
)

TABLES = {
    "build_manifest": RAW_MANIFEST,
    "signing_keys": SIGNING_KEYS,
    "publication_receipts": RECEIPTS,
    "gateway_ledger": LEDGER,
    "gateway_requests": GATEWAY_REQUESTS,
    "ledger_files": LEDGER_FILES,
    "manifest_files": MANIFEST_FILES,
}
