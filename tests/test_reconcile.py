"""Reconciliation: edge cases on made-up manifest rows, and reference SQL on the shared tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from bundleflow.operators import reconcile as rc
from bundleflow.plans import manifest_jobs
from bundleflow.schemas import RAW_MANIFEST
from bundleflow.sources import manifest as mf

from tests.conftest import spark_rows, tables_dir

T1 = dt.datetime(2026, 3, 1)
T2 = dt.datetime(2026, 9, 1)


def load(spark, rows):
    """Made-up manifest rows: (file, loaded_at, entry, bundle, size, type, target)."""
    full = [
        (f, t, e, b, "CMP-1", "1.0.0", s, r, w, "2026-01-01T00:00:00Z") for f, t, e, b, s, r, w in rows
    ]
    return spark.createDataFrame(full, RAW_MANIFEST)


BASE = [
    ("a.csv", T1, "MFR-1", "BND-9", "100", "BUILD", None),
    ("a.csv", T1, "MFR-1", "BND-9", "100", "BUILD", None),  # exact copy counts once
    ("a.csv", T1, "MFR-2", "BND-10", "7", "BUILD", None),
    ("a.csv", T1, "MFR-3", "BND-10", None, "BUILD", None),  # NULL size counts, adds nothing
    ("a.csv", T2, "MFR-1", "BND-9", "100", "BUILD", None),  # the file loaded again adds nothing
    ("b.csv", T2, "MFR-2", "BND-10", "8", "BUILD", None),  # a corrected size counts too
    ("b.csv", T2, "MFR-9", "BND-9", "1", "build", None),  # other case: ignored
    ("b.csv", T2, "MFR-4", "BND-11", "5", "BUILD", None),
    ("b.csv", T2, "MFR-5", "BND-11", "5", "WITHDRAWAL", "MFR-4"),  # removes BND-11 entirely
    ("b.csv", T2, "MFR-6", "BND-9", "5", "WITHDRAWAL", "MFR-5"),  # withdrawing a withdrawal restores nothing
    ("c.csv", T2, "MFR-7", "BND-12", "4.2MB", "BUILD", None),  # bad size: the whole load is rejected
]


def totals(df):
    return {r["bundle_id"]: (r["artifact_count"], r["total_bytes"]) for r in df.collect()}


def test_duplicates_withdrawals_and_rejected_loads(spark):
    got = totals(rc.reconcile(mf.clean_rows(load(spark, BASE))))
    assert got == {"BND-10": (3, 15), "BND-9": (1, 100)}


def test_bundle_order_is_code_point_order_with_null_last(spark):
    rows = BASE + [("d.csv", T2, "MFR-8", None, "3", "BUILD", None)]
    order = [r["bundle_id"] for r in rc.reconcile(mf.clean_rows(load(spark, rows))).collect()]
    assert order == ["BND-10", "BND-9", None]


def test_null_withdrawal_target_blocks_everything_unless_ignored(spark):
    rows = BASE + [("d.csv", T2, "MFR-8", "BND-9", "3", "WITHDRAWAL", None)]
    clean = mf.clean_rows(load(spark, rows))
    assert rc.reconcile(clean).count() == 0
    assert totals(rc.reconcile(clean, null_targets="ignore")) == {"BND-10": (3, 15), "BND-9": (1, 100)}


def test_null_entry_id_build_survives_only_without_withdrawals(spark):
    with_null = [("a.csv", T1, None, "BND-1", "2", "BUILD", None)]
    assert totals(rc.reconcile(mf.clean_rows(load(spark, with_null)))) == {"BND-1": (1, 2)}
    plus_withdrawal = with_null + [("a.csv", T1, "MFR-5", "BND-2", "1", "WITHDRAWAL", "MFR-404")]
    assert rc.reconcile(mf.clean_rows(load(spark, plus_withdrawal))).count() == 0
    assert totals(rc.reconcile(mf.clean_rows(load(spark, plus_withdrawal)), null_targets="ignore")) == {
        "BND-1": (1, 2)
    }


def test_size_validation_is_exact(spark):
    sizes = ["12", "-0012", "2147483647", "-2147483648", None, " 12", "2147483648", "+1", "1.5e5", "12,500", ""]
    rows = [(f"f{i}.csv", T1, f"MFR-{i}", "BND-1", s, "BUILD", None) for i, s in enumerate(sizes)]
    rejected = {r["source_file"] for r in mf.rejected_loads(load(spark, rows)).collect()}
    assert rejected == {f"f{i}.csv" for i in range(5, len(sizes))}


def test_reloading_every_file_changes_no_total(spark):
    reloaded = BASE + [(f, t + dt.timedelta(days=30), e, b, s, r, w) for f, t, e, b, s, r, w in BASE]
    assert totals(rc.reconcile(mf.clean_rows(load(spark, reloaded)))) == totals(
        rc.reconcile(mf.clean_rows(load(spark, BASE)))
    )


def test_load_manifest_files_appends_each_load_once(spark, scratch):
    raw = load(spark, BASE)
    table = os.path.join(scratch, "manifest")
    first = mf.append_loads(raw, table, os.path.join(scratch, "quarantine"))
    again = mf.append_loads(raw, table, os.path.join(scratch, "quarantine"))
    assert again.count() == 0
    assert spark_rows(mf.read_loaded_manifest(spark, table)) == spark_rows(first)
    quarantined = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert {r["source_file"] for r in quarantined.collect()} == {"c.csv"}


def test_rejected_loads_are_set_apart_whole(spark):
    raw = load(spark, BASE)
    assert {r[0] for r in spark_rows(mf.clean_rows(raw))} == {r[0] for r in BASE} - {"c.csv"}
    assert {r["source_file"] for r in mf.quarantined_rows(raw).collect()} == {"c.csv"}


def test_bundle_descriptors_are_compact_sorted_json_of_the_totals(spark):
    import json

    folder = tables_dir("sf0.01")
    totals = {r["bundle_id"]: r for r in manifest_jobs.reconcile_bundles(spark, folder).collect()}
    rows = manifest_jobs.bundle_descriptors(spark, folder).collect()
    assert {r["bundle_id"] for r in rows} == {b for b in totals if b is not None}
    for r in rows:
        t = totals[r["bundle_id"]]
        want = {"artifact_count": t["artifact_count"], "bundle_id": t["bundle_id"], "total_bytes": t["total_bytes"]}
        assert r["descriptor"] == json.dumps(want, separators=(",", ":"), ensure_ascii=False)


def test_descriptor_escapes_quotes_and_controls(spark):
    from bundleflow.functions.descriptors import descriptor

    # Made-up bundle ids with characters that need escaping.
    ids = ['BND-"1"', "BND-\\2", "BND-\n3", "BND-é\u0001"]
    df = spark.createDataFrame([(i, 1, None) for i in ids], "bundle_id string, artifact_count long, total_bytes long")
    got = [r[0] for r in df.select(descriptor()).collect()]
    import json

    assert got == [
        json.dumps({"artifact_count": 1, "bundle_id": i, "total_bytes": None}, separators=(",", ":"), ensure_ascii=False)
        for i in ids
    ]
