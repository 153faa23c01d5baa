"""Reconciliation against a brute-force Python model on random made-up manifests."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bundleflow.operators import reconcile as rc
from bundleflow.schemas import RAW_MANIFEST
from bundleflow.sources import manifest as mf

ENTRIES = st.sampled_from(["MFR-1", "MFR-2", "MFR-3", "MFR-4", None])
BUNDLES = st.sampled_from(["BND-1", "BND-10", "BND-9", None])
SIZES = st.sampled_from(["1", "20", "-5", None, "2147483647", "x"])
TYPES = st.sampled_from(["BUILD", "BUILD", "WITHDRAWAL", "build", None])
ROW = st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 1), ENTRIES, BUNDLES, SIZES, TYPES, ENTRIES)


def model(rows, null_targets):
    """The rules, one set operation at a time."""
    loads = defaultdict(list)
    for r in rows:
        loads[(r[0], r[1])].append(r)
    valid = lambda s: s is None or (s.lstrip("-").isdigit() and -(2**31) <= int(s) < 2**31)
    clean = [r for load in loads.values() if all(valid(r[4]) for r in load) for r in load]
    distinct = {(r[2], r[3], r[4], r[5], r[6]) for r in clean}
    targets = {d[4] for d in distinct if d[3] == "WITHDRAWAL"}
    builds = [d for d in distinct if d[3] == "BUILD"]
    if null_targets == "block" and None in targets:
        return {}
    if null_targets == "block" and targets:
        live = [b for b in builds if b[0] is not None and b[0] not in targets]
    else:
        live = [b for b in builds if b[0] is None or b[0] not in targets]
    out = {}
    for b in live:
        count, total = out.get(b[1], (0, None))
        size = int(b[2]) if b[2] is not None else None
        out[b[1]] = (count + 1, total if size is None else (total or 0) + size)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, max_size=14), st.sampled_from(["block", "ignore"]))
def test_reconcile_matches_the_model(spark, rows, null_targets):
    base = dt.datetime(2026, 1, 1)
    full = [
        (f"{f}.csv", base + dt.timedelta(days=t), e, b, "CMP-1", "1.0", s, r, w, "2026-01-01T00:00:00Z")
        for f, t, e, b, s, r, w in rows
    ]
    raw = spark.createDataFrame(full, RAW_MANIFEST)
    got = {
        r["bundle_id"]: (r["artifact_count"], r["total_bytes"])
        for r in rc.reconcile(mf.clean_rows(raw), null_targets=null_targets).collect()
    }
    assert got == model(rows, null_targets)
