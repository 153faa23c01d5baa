"""Readers and sinks: manifest CSV, key metadata files, the ledger document and delivery."""

from __future__ import annotations

import datetime as dt
import json
import os

from bundleflow.operators import ledger as lg
from bundleflow.schemas import LEDGER
from bundleflow.sources import delivery
from bundleflow.sources import manifest as mf
from bundleflow.sources.keys import current_key, read_key_files

# Made-up manifest text: a quoted empty field, a bad size and a withdrawal.
CSV = """entry_id,bundle_id,component_id,version,size_bytes,record_type,supersedes_id,recorded_at
MFR-0001,BND-101,CMP-201,1.0.0,84250,BUILD,,2026-06-01T10:00:00Z
MFR-0002,BND-101,CMP-202,1.0.1-rc.1,"",BUILD,"",2026-06-01T10:05:00Z
MFR-0003,BND-101,CMP-202,1.0.1,"12,500",BUILD,,2026-06-01T10:06:00Z
MFR-0004,BND-101,CMP-201,1.0.0,100,WITHDRAWAL,MFR-0001,2026-06-02T10:05:00+00:00
"""


def test_manifest_csv_reads_by_position_and_rejects_bad_loads(spark, scratch):
    path = os.path.join(scratch, "manifest.csv")
    with open(path, "w") as handle:
        handle.write(CSV)
    stamp = dt.datetime(2026, 6, 3)
    raw = mf.read_manifest_csv(spark, path, loaded_at=stamp)
    rows = raw.orderBy("entry_id").collect()
    assert [r["size_bytes"] for r in rows] == ["84250", None, "12,500", "100"]
    assert rows[1]["supersedes_id"] is None and rows[3]["recorded_at"] == "2026-06-02T10:05:00+00:00"
    assert rows[0]["source_file"].endswith("manifest.csv") and rows[0]["loaded_at"] == stamp
    assert [tuple(r)[2:] for r in mf.rejected_loads(raw).collect()] == [(4, 1)]
    assert mf.clean_rows(raw).count() == 0


def test_key_files_and_the_current_key(spark, scratch):
    # Made-up key metadata.
    for name, status in [("a", "current"), ("b", "revoked"), ("c", "Current ")]:
        with open(os.path.join(scratch, f"{name}.json"), "w") as handle:
            json.dump({"key_id": name, "algorithm": "sha256WithRSAEncryption",
                       "certificate_ref": f"keys/{name}.cert.pem", "status": status}, handle, indent=2)
    keys = read_key_files(spark, scratch)
    assert keys.count() == 3
    assert [r["key_id"] for r in current_key(keys).collect()] == ["a"]


def test_ledger_document_is_written_in_order(spark, scratch):
    rows = [(f"pub_{i:02d}", f"token-BND-{i}", "PUBLISHED", "{}", dt.datetime(2026, 1, 1)) for i in range(30)]
    ledger = spark.createDataFrame(rows, LEDGER).repartition(5)
    out = os.path.join(scratch, "doc")
    lg.write_ledger_document(lg.ledger_document_lines(ledger), out)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    text = "".join(open(os.path.join(out, p)).read() for p in parts)
    doc = json.loads(text)
    assert list(doc["publications"]) == sorted(r[0] for r in rows)
    assert doc["tokenIndex"]["token-BND-7"] == "pub_07"


def echo_endpoint():
    """A made-up endpoint for the test: a receipt for every body carrying a token."""

    def send(bodies):
        out = []
        for body in bodies:
            doc = json.loads(body)
            if doc.get("request_token"):
                out.append({"publication_id": "pub_" + doc["request_token"], "request_token": doc["request_token"],
                            "status": "PUBLISHED"})
            else:
                out.append({"error": "MISSING_REQUEST_TOKEN", "message": "request_token is required"})
        return out

    return send


def test_delivery_sends_each_submission_once(spark):
    signed = spark.createDataFrame(
        [(f"BND-{i}", '{"a":1}', "sig", f"token-BND-{i}" if i % 10 else None) for i in range(200)],
        "bundle_id string, descriptor string, signature string, request_token string",
    )
    got = delivery.deliver(signed, echo_endpoint).collect()
    assert len(got) == 200
    errors = [r for r in got if r["error"]]
    assert len(errors) == 20 and all(r["publication_id"] is None for r in errors)
    assert {r["publication_id"] for r in got if not r["error"]} == {f"pub_token-BND-{i}" for i in range(200) if i % 10}


def test_csv_loads_keep_one_load_time_across_jobs(spark, scratch):
    # Made-up manifests: one clean file, one with a bad size.
    header = "entry_id,bundle_id,component_id,version,size_bytes,record_type,supersedes_id,recorded_at\n"
    for name, size in [("good", "7"), ("bad", "7 MB")]:
        with open(os.path.join(scratch, f"{name}.csv"), "w") as handle:
            handle.write(header + f"E-{name}-1,B-1,C-1,1.0,{size},BUILD,,2026-01-01\nE-{name}-2,B-1,C-2,1.0,8,BUILD,,2026-01-01\n")
    raw = mf.read_manifest_csv(spark, os.path.join(scratch, "*.csv"))
    assert mf.clean_rows(raw).count() == 2
    added = mf.append_loads(raw, os.path.join(scratch, "table"), os.path.join(scratch, "quarantine"))
    assert sorted(r["entry_id"] for r in added.collect()) == ["E-good-1", "E-good-2"]
    assert spark.read.parquet(os.path.join(scratch, "quarantine")).count() == 2


def test_a_short_answer_of_the_endpoint_fails_the_delivery(spark):
    import pytest

    def forgetful_endpoint():
        """A made-up endpoint that leaves out one response."""
        return lambda bodies: [{"publication_id": "p", "status": "PUBLISHED"}] * (len(bodies) - 1)

    signed = spark.createDataFrame([("B-1", "{}", "s", "t")], "bundle_id string, descriptor string, signature string, request_token string")
    with pytest.raises(Exception, match="0 responses to 1 submissions"):
        delivery.deliver(signed, forgetful_endpoint)
