"""First publications, key rotation and double publications on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest

from bundleflow.operators import  ledger, publishing
from bundleflow.operators import reconcile as rc
from bundleflow.schemas import LEDGER, LEDGER_FILES, MANIFEST, RECEIPTS, SIGNING_KEYS
from bundleflow.sources import manifest as mf

from tests.conftest import spark_rows

DAY = [dt.datetime(2026, 1, day) for day in range(1, 9)]


@pytest.mark.parametrize("null_target", [False, True])
def test_first_publications_equal_a_run_after_every_load(spark, null_target):
    pick = random.Random(3)
    rows = []
    for i in range(60):
        kind = "WITHDRAWAL" if pick.random() < 0.25 and i > 10 else "BUILD"
        target = f"E-{pick.randrange(30)}" if kind == "WITHDRAWAL" else None
        entry = None if i % 20 == 3 else f"E-{i % 30}"
        rows.append(("f", DAY[pick.randrange(6)], entry, pick.choice(["A", "B", "C", "D", None]), "C", "1", pick.choice([None, 5, 7]), kind, target, "t"))
    rows.append(("f", DAY[0], None, "only-without-id", "C", "1", 3, "BUILD", None, "t"))
    if null_target:
        rows.append(("f", DAY[3], "E-99", "A", "C", "1", 5, "WITHDRAWAL", None, "t"))
    manifest = spark.createDataFrame(rows, MANIFEST)
    first = {}
    for day in DAY:
        now = {r[0]: (r[1], r[2]) for r in rc.publishable(manifest.where(manifest.loaded_at <= day)).collect()}
        for bundle, totals in now.items():
            first.setdefault(bundle, (day, *totals))
    wanted = {(b, *f, *now.get(b, (None, None))) for b, f in first.items()}
    assert first and set(spark_rows(rc.first_publication_totals(manifest))) == wanted


def test_key_rotation_impact(spark):
    keys = spark.createDataFrame([("k1", "a", None, "current"), ("k2", "a", None, None)], SIGNING_KEYS)
    receipts = [("A", "t", "p1", "s", "k1"), ("B", "t", "p1", "s", "k1"), ("C", "t", "p2", "s", None), ("gone", "t", "p3", "s", "lost"), ("D", "t", None, "s", None)]
    stored = spark.createDataFrame([(p, p, "s", "{}", DAY[0]) for p in ("p1", "p2", "p3", "p4")], LEDGER)
    bundles = spark.createDataFrame([("A", 2, 10), ("B", 3, None), ("C", 1, None), ("new", 9, 9)], "bundle_id string, artifact_count long, total_bytes long")
    got = publishing.key_rotation_impact(bundles, spark.createDataFrame(receipts, RECEIPTS), stored, keys)
    assert set(spark_rows(got)) == {
        ("k1", "current", 2, 5, 10, 1), ("k2", None, 0, 0, None, 0), (None, None, 1, 1, None, 1), ("lost", None, 0, 0, None, 1),
    }


def test_tokens_published_twice(spark):
    def file(number, *records):
        publications = {f"m{i}": {"publication_id": p, "request_token": t, "status": "s", "descriptor": d} for i, (p, t, d) in enumerate(records)}
        return number, f"{number}.json", DAY[0], json.dumps({"publications": publications, "tokenIndex": {}})

    first = file(1, ("p2", "t1", "x"), ("p1", "t1", "y"), ("p3", "t2", "x"), ("p5", "T2", "x"), (None, "t2", "x"))
    files = spark.createDataFrame([first, (2, *first[1:]), file(3, ("p4", "t3", "x"))], LEDGER_FILES)
    flat = spark.createDataFrame([("p3", "t2", "s", "x", DAY[0]), ("p9", "t3", "s", "x", DAY[0])], LEDGER)
    got = {(r[0], tuple(r[1]), r[2]) for r in ledger.tokens_published_twice(ledger.parsed_files(files), flat).collect()}
    assert got == {("t1", ("p1", "p2"), 2), ("t3", ("p4", "p9"), 1)}


def test_csv_quoting_and_malformed_lines(spark, scratch):
    files = {
        "good": '﻿"h","h","h","h","h","h","h","h"\r\n"E1","B ""1"", x","c\nd","1\\","5","BUILD","",""\r\n',
        "cut": "h,h,h,h,h,h,h,h\nE2,B,c,1,5,BUILD,,t\nE3,B",
        "empty": "h,h,h,h,h,h,h,h\n",
        "wide": "h,h,h,h,h,h,h,h\nE4,B,c,1,5,BUILD,,t,9\n",
    }
    for name, text in files.items():
        with open(os.path.join(scratch, f"{name}.csv"), "w", encoding="utf-8", newline="") as handle:
            handle.write(text)
    raw = mf.read_manifest_csv(spark, os.path.join(scratch, "*.csv"))
    assert [tuple(r)[2:] for r in mf.clean_rows(raw).collect()] == [("E1", 'B "1", x', "c\nd", "1\\", 5, "BUILD", None, None)]
    held = {(r.entry_id, r.size_ok) for r in mf.quarantined_rows(raw).collect()}
    assert held == {("E2", True), ("E3", False), ("E4", False)}
