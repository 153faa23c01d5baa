"""Ledger files, the flat ledger and its JSON document, on made-up ledger contents."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from bundleflow.operators import ledger as lg
from bundleflow.schemas import BUNDLES, LEDGER, LEDGER_FILES, RECEIPTS

T = dt.datetime(2026, 6, 1)

# A made-up gateway ledger file: duplicate index keys (the later wins), an index entry naming
# no record, a record missing from the index and a record whose id differs from its key.
FILE_1 = """{
  "publications": {
    "pub_a": {"publication_id": "pub_a", "request_token": "tok-a", "status": "PUBLISHED", "descriptor": "{\\"x\\":1}"},
    "pub_b": {"publication_id": "pub_B", "request_token": "tok-b", "status": "PUBLISHED", "descriptor": "d"},
    "pub_c": {"publication_id": "pub_c", "request_token": "tok-c", "status": "PUBLISHED"}
  },
  "tokenIndex": {"tok-a": "pub_x", "tok-b": "pub_b", "tok-z": "pub_zz", "tok-a": "pub_a"}
}"""


def files(spark, extra=()):
    rows = [(1, "ledger/gw-1.json", T, FILE_1), (2, "ledger/gw-2.json", T, "{}")] + list(extra)
    return lg.parsed_files(spark.createDataFrame(rows, LEDGER_FILES))


def test_import_flags_indexed_records(spark):
    got = {r["map_key"]: (r["publication_id"], r["request_token"], r["descriptor"], r["indexed"])
           for r in lg.imported_publications(files(spark)).collect()}
    assert got == {
        "pub_a": ("pub_a", "tok-a", '{"x":1}', True),
        "pub_b": ("pub_B", "tok-b", "d", True),
        "pub_c": ("pub_c", "tok-c", None, False),
    }


def test_index_audit_and_token_receipts(spark):
    findings = sorted(tuple(r) for r in lg.index_audit(files(spark)).collect())
    assert findings == [
        (1, "DANGLING_INDEX", "tok-z", "pub_zz"),
        (1, "ID_MISMATCH", "tok-b", "pub_b"),
        (1, "UNINDEXED", "tok-c", "pub_c"),
    ]
    receipts = sorted(tuple(r) for r in lg.token_receipts(files(spark)).collect())
    assert receipts == [(1, "tok-a", "pub_a", "PUBLISHED"), (1, "tok-b", "pub_B", "PUBLISHED")]


def test_content_that_is_not_an_object_fails(spark):
    with pytest.raises(Exception):
        lg.imported_publications(files(spark, [(3, "bad.json", T, "[1]")])).collect()


def test_migration_keeps_one_publication_per_token(spark):
    ledger = spark.createDataFrame([("pub_a", "tok-a", "PUBLISHED", "old", T)], LEDGER)
    later = '{"publications": {"pub_c2": {"publication_id": "pub_c2", "request_token": "tok-c", "status": "PUBLISHED"}}, "tokenIndex": {"tok-c": "pub_c2"}}'
    parsed = files(spark, [(3, "ledger/gw-3.json", T + dt.timedelta(days=1), later)])
    got = {r["request_token"]: r["publication_id"] for r in lg.migrated_publications(parsed, ledger).collect()}
    assert got == {"tok-b": "pub_B", "tok-c": "pub_c2"}
    clash = '{"publications": {"pub_B": {"publication_id": "pub_B", "request_token": "tok-q", "status": "PUBLISHED"}}, "tokenIndex": {}}'
    parsed = files(spark, [(4, "ledger/gw-4.json", T, clash)])
    got = sorted(tuple(r)[:2] for r in lg.migrated_publications(parsed, ledger).collect())
    assert got == [("pub_B", "tok-b"), ("pub_c", "tok-c")]


def test_exported_document_reads_back_as_the_ledger(spark, scratch):
    rows = [(f"pub_{i}", f"tok-\"{i}", "PUBLISHED", f"{{\"n\":{i}}}\n", T) for i in range(5)]
    ledger = spark.createDataFrame(rows, LEDGER)
    lines = lg.ledger_document_lines(ledger)
    text = "\n".join(r["text"] for r in lines.orderBy("section", "key").collect())
    doc = json.loads(text)
    assert doc["tokenIndex"] == {r[1]: r[0] for r in rows}
    assert doc["publications"] == {
        r[0]: {"publication_id": r[0], "request_token": r[1], "status": r[2], "descriptor": r[3]} for r in rows
    }
    empty = lg.ledger_document_lines(spark.createDataFrame([], LEDGER))
    assert json.loads("\n".join(r["text"] for r in empty.orderBy("section", "key").collect())) == {
        "publications": {}, "tokenIndex": {}
    }


def test_noncanonical_descriptors_and_drift(spark):
    ledger = spark.createDataFrame(
        [
            ("p1", "token-BND-1", "PUBLISHED", '{"artifact_count":2,"bundle_id":"BND-1","total_bytes":10}', T),
            ("p2", "token-BND-2", "PUBLISHED", '{"total_bytes": 5, "artifact_count": 1e0}', T),
            ("p3", "token-BND-3", "PUBLISHED", "not json", T),
            ("p4", "token-BND-4", "PUBLISHED", '{"artifact_count":1.5,"total_bytes":"7"}', T),
        ],
        LEDGER,
    )
    got = {r["publication_id"]: (r["reason"], r["canonical"]) for r in lg.noncanonical_descriptors(ledger).collect()}
    assert got == {
        "p2": ("NOT_CANONICAL", '{"artifact_count":1,"total_bytes":5}'),
        "p3": ("NOT_JSON", None),
    }
    bundles = spark.createDataFrame([("BND-1", 2, 10), ("BND-2", 1, 6), ("BND-3", 1, 1), ("BND-4", 1, None)], BUNDLES)
    receipts = spark.createDataFrame(
        [(f"BND-{i}", f"token-BND-{i}", f"p{i}", "PUBLISHED", "k") for i in range(1, 5)], RECEIPTS
    )
    drift = sorted(tuple(r) for r in lg.bundle_drift(bundles, receipts, ledger).collect())
    assert drift == [("BND-2", 1, 5, 1, 6), ("BND-4", None, None, 1, None)]


def test_migration_of_the_shared_tables_keeps_the_ledger_and_every_replayable_token(spark):
    from bundleflow.plans import gateway_jobs

    from tests.conftest import tables_dir

    folder = tables_dir("sf0.01")
    out = gateway_jobs.migrate_ledger_files(spark, folder).collect()
    key = lambda r: (r["publication_id"], r["request_token"], r["status"], r["descriptor"])
    ledger = {key(r) for r in spark.read.parquet(f"{folder}/gateway_ledger.parquet").collect()}
    assert ledger <= {key(r) for r in out}
    tokens = {r["request_token"] for r in out}
    assert {r["request_token"] for r in gateway_jobs.ledger_file_token_receipts(spark, folder).collect()} <= tokens
    assert len(out) == len(tokens) == len({r["publication_id"] for r in out})


def test_exported_shared_ledger_reads_back_exactly(spark):
    from bundleflow.plans import gateway_jobs

    from tests.conftest import tables_dir

    folder = tables_dir("sf0.01")
    lines = gateway_jobs.export_ledger_document(spark, folder).orderBy("section", "key").collect()
    doc = json.loads("\n".join(r["text"] for r in lines))
    ledger = spark.read.parquet(f"{folder}/gateway_ledger.parquet").collect()
    assert doc["tokenIndex"] == {r["request_token"]: r["publication_id"] for r in ledger}
    assert doc["publications"] == {
        r["publication_id"]: {k: r[k] for k in ("publication_id", "request_token", "status", "descriptor")}
        for r in ledger
    }
