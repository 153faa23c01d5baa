"""Plan shape: filters reach the scans, columns are pruned, and no job pairs rows blindly."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from bundleflow.plans import gateway_jobs, manifest_jobs

from tests.conftest import tables_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        manifest_jobs.reconcile_bundles, manifest_jobs.withdrawal_audit, manifest_jobs.conflicting_entries,
        manifest_jobs.bundle_release_status, manifest_jobs.pending_bundles, gateway_jobs.lookup_request_tokens,
        gateway_jobs.receipts_ledger_mismatch, gateway_jobs.ledger_index_audit, gateway_jobs.published_bundle_drift,
    ],
)
def test_no_cartesian_products(spark, job):
    text = plan_text(job(spark, tables_dir("sf0.001")))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_reconcile_pushes_record_type_filters_into_the_scans(spark):
    text = plan_text(manifest_jobs.reconcile_bundles(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(record_type), EqualTo(record_type,BUILD)" in text
    assert "EqualTo(record_type,WITHDRAWAL)" in text
    # The withdrawal side reads only the load key, the record type and the target.
    assert "ReadSchema: struct<source_file:string,loaded_at:timestamp,record_type:string,supersedes_id:string>" in text


def test_request_validation_reads_two_columns(spark):
    text = plan_text(gateway_jobs.validate_requests(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<seq:bigint,body:string>" in text
    # One Python evaluation per row: a single ArrowEvalPython node in the plan.
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", text, flags=re.M)) == 1
