"""Validation and token lookup over small made-up requests, run through Spark."""

from __future__ import annotations

import datetime as dt

from bundleflow.functions.requests import BODY_LIMIT_BYTES
from bundleflow.operators import ledger as lg
from bundleflow.schemas import GATEWAY_REQUESTS, LEDGER

T0 = dt.datetime(2026, 5, 1)

# Made-up request bodies covering each validation branch.
BODIES = {
    1: ("k", '{"request_token":"tok-1","signature":"sig","descriptor":"d"}', None),
    2: ("k", "x" * (BODY_LIMIT_BYTES + 1), "BODY_TOO_LARGE"),
    3: ("k", "{not json", "MALFORMED_BODY"),
    4: ("k", "", "MISSING_REQUEST_TOKEN"),
    5: ("k", '{"request_token":"","signature":"s","descriptor":1}', "MISSING_REQUEST_TOKEN"),
    6: ("k", '{"request_token":"t","signature":5,"descriptor":1}', "MISSING_SIGNATURE"),
    7: ("k", '{"request_token":"t","signature":"s","descriptor":null}', "MISSING_DESCRIPTOR"),
    8: ("k", '{"request_token":"   ","signature":"s","descriptor":""}', None),
    9: (None, '{"request_token":"tok-1","signature":"other","descriptor":{"z":1}}', None),
    10: ("k", '{"request_token":"t","request_token":null,"signature":"s","descriptor":1}', "MISSING_REQUEST_TOKEN"),
}


def requests(spark):
    rows = [(seq, T0, key, body) for seq, (key, body, _) in BODIES.items()]
    return spark.createDataFrame(rows, GATEWAY_REQUESTS)


def test_ledger_size_counts_rows_and_tokens(spark):
    ledger = spark.createDataFrame([("p1", "a", "PUBLISHED", "d", T0), ("p2", "b", "PUBLISHED", "d", T0)], LEDGER)
    assert tuple(lg.ledger_size(ledger).first()) == (2, 2)


def test_payload_conflicts_on_the_shared_tables_match_a_python_count(spark):
    from collections import defaultdict

    import pyarrow.parquet as pq

    from bundleflow.functions.requests import parse_body
    from bundleflow.plans import gateway_jobs
    from tests.conftest import tables_dir

    folder = tables_dir("sf0.01")
    texts = defaultdict(list)
    for r in pq.read_table(f"{folder}/gateway_requests.parquet").to_pylist():
        if len(r["body"].encode()) > BODY_LIMIT_BYTES:
            continue
        err, ttype, token, stype, sig, dtype, text = parse_body(r["body"])
        if err or ttype != "string" or token == "" or stype != "string" or sig == "" or dtype in (None, "null"):
            continue
        texts[token].append(text)
    want = {t: (len(v), len(set(v))) for t, v in texts.items() if len(set(v)) > 1}
    got = {r[0]: (r[1], r[2]) for r in gateway_jobs.token_payload_conflicts(spark, folder).collect()}
    assert got == want


def test_token_lookup_and_validation_on_the_shared_tables(spark):
    import pyarrow.parquet as pq

    from bundleflow.functions.requests import parse_body
    from bundleflow.plans import gateway_jobs
    from tests.conftest import tables_dir

    folder = tables_dir("odd")
    ledger = {r["request_token"]: (r["publication_id"], r["status"])
              for r in pq.read_table(f"{folder}/gateway_ledger.parquet").to_pylist()}
    errors, hits = {}, {}
    for r in pq.read_table(f"{folder}/gateway_requests.parquet").to_pylist():
        if len(r["body"].encode()) > BODY_LIMIT_BYTES:
            errors[r["seq"]] = "BODY_TOO_LARGE"
            continue
        err, ttype, token, stype, sig, dtype, _ = parse_body(r["body"])
        errors[r["seq"]] = err or (
            "MISSING_REQUEST_TOKEN" if ttype != "string" or token == ""
            else "MISSING_SIGNATURE" if stype != "string" or sig == ""
            else "MISSING_DESCRIPTOR" if dtype in (None, "null") else None
        )
        if errors[r["seq"]] is None and token in ledger:
            hits[r["seq"]] = (token, *ledger[token])
    assert {r[0]: r[1] for r in gateway_jobs.validate_requests(spark, folder).collect()} == errors
    assert {r[0]: tuple(r)[1:] for r in gateway_jobs.lookup_request_tokens(spark, folder).collect()} == hits
