"""Jobs over the loaded manifest: loading, reconciliation, audits and dry runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundleflow.operators import audits, publishing
from bundleflow.operators import reconcile as rc
from bundleflow.session import work_dir
from bundleflow.sources import manifest as mf
from bundleflow.sources.keys import current_key, current_key_row
from bundleflow.sources.stores import ReceiptStore
from bundleflow.sources.tables import read_table

# Default cutoff of reconcile_as_of: the totals as they stood at mid-year.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def raw_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest table as loaded: one row per CSV line of each load, all text."""
    return read_table(spark, tables_dir, "build_manifest")


def clean_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of clean loads of the manifest table, sizes typed."""
    return mf.clean_rows(raw_manifest(spark, tables_dir))


def reconcile_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bundle totals of the loaded manifest, in bundle order (the flagship job)."""
    return rc.reconcile(clean_manifest(spark, tables_dir))


def reconcile_bundles_ignore_null_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bundle totals where a withdrawal with a NULL target matches nothing."""
    return rc.reconcile(clean_manifest(spark, tables_dir), null_targets="ignore")


def reconcile_as_of(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Bundle totals as a run at ``cutoff`` saw them: only loads that had arrived by then."""
    raw = raw_manifest(spark, tables_dir).where(F.col("loaded_at") <= F.lit(cutoff))
    return rc.reconcile(mf.clean_rows(raw))


def dedupe_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct manifest rows of clean loads; rows sharing an entry_id but differing elsewhere all stay."""
    return rc.dedupe_manifest(clean_manifest(spark, tables_dir))


def withdrawn_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry ids retracted by withdrawals of clean loads (a NULL target is one row)."""
    return rc.withdrawn_ids(rc.withdrawals_of(clean_manifest(spark, tables_dir)))


def live_builds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct build rows of clean loads that survive withdrawal, before totalling."""
    return rc.live_builds(clean_manifest(spark, tables_dir))


def rejected_manifest_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads with at least one failing size, with their row and failure counts."""
    return mf.rejected_loads(raw_manifest(spark, tables_dir))


def load_manifest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the clean loads of the raw manifest to a new persistent manifest table.

    Rejected loads go whole to a quarantine table beside it. Returns the appended rows.
    """
    out = work_dir(spark, "manifest")
    return mf.append_loads(
        raw_manifest(spark, tables_dir), f"{out}/manifest", f"{out}/quarantine"
    )


def manifest_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest rows that occur more than once across clean loads, with their copies."""
    return audits.manifest_duplicates(clean_manifest(spark, tables_dir))


def conflicting_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry ids that appear with differing content, such as corrected sizes, which all count."""
    return audits.conflicting_entries(clean_manifest(spark, tables_dir))


def withdrawal_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each distinct withdrawal does: removes a build, targets something else, or nothing."""
    return audits.withdrawal_audit(clean_manifest(spark, tables_dir))


def unrecognized_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows reconciliation ignores because their record type is not exactly BUILD or WITHDRAWAL."""
    return audits.unrecognized_records(clean_manifest(spark, tables_dir))


def publishable_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciled bundle totals with a non-NULL bundle id, the bundles a run may publish."""
    return rc.publishable(clean_manifest(spark, tables_dir))


def bundle_descriptors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical JSON descriptor of each publishable bundle, the exact bytes that get signed."""
    return publishing.with_descriptor(publishable_bundles(spark, tables_dir)).select(
        "bundle_id", "descriptor"
    )


def pending_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run: publishable bundles without a stored receipt, with the descriptor and token to send."""
    receipts = read_table(spark, tables_dir, "publication_receipts")
    return publishing.pending_bundles(publishable_bundles(spark, tables_dir), receipts).select(
        "bundle_id", "artifact_count", "total_bytes", "descriptor", "request_token"
    )


def replay_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored receipts a run replays unchanged instead of signing again."""
    receipts = read_table(spark, tables_dir, "publication_receipts")
    return publishing.replay_receipts(publishable_bundles(spark, tables_dir), receipts)


def current_signing_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one signing key whose status is exactly 'current'; fails otherwise."""
    return current_key(read_table(spark, tables_dir, "signing_keys"))


def receipts_signed_by_inactive_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishable bundles whose stored receipt names a key other than the current one."""
    keys = read_table(spark, tables_dir, "signing_keys")
    key = current_key_row(keys)
    receipts = read_table(spark, tables_dir, "publication_receipts")
    return publishing.receipts_with_inactive_keys(
        publishable_bundles(spark, tables_dir), receipts, keys, key["key_id"]
    )


def bundle_release_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One release state per bundle: published, pending, withdrawn after publication or never publishable."""
    clean = clean_manifest(spark, tables_dir)
    receipts = read_table(spark, tables_dir, "publication_receipts")
    return publishing.release_status(clean, rc.publishable(clean), receipts)


def recover_lost_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The receipt store after adding receipts the gateway holds but the store lost.

    Existing receipts stay unchanged; the merged table is written once as a new store version.
    """
    receipts = read_table(spark, tables_dir, "publication_receipts")
    key = current_key_row(read_table(spark, tables_dir, "signing_keys"))
    recovered = publishing.recovered_receipts(
        publishable_bundles(spark, tables_dir), receipts,
        read_table(spark, tables_dir, "gateway_ledger"), key["key_id"],
    )
    store = ReceiptStore(spark, f"{work_dir(spark, 'receipts')}/receipts")
    return store.replace(publishing.upsert_receipts(receipts, recovered))


def load_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures of every manifest load, to spot bad producers before loads are rejected."""
    return audits.load_quality(raw_manifest(spark, tables_dir))


def key_receipt_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored receipts per signing key, with the key's status, to plan a key rotation."""
    return publishing.key_receipt_counts(
        read_table(spark, tables_dir, "publication_receipts"), read_table(spark, tables_dir, "signing_keys")
    )


def key_rotation_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What of the release depends on each signing key, to judge a rotation before it is made."""
    return publishing.key_rotation_impact(
        publishable_bundles(spark, tables_dir),
        read_table(spark, tables_dir, "publication_receipts"),
        read_table(spark, tables_dir, "gateway_ledger"),
        read_table(spark, tables_dir, "signing_keys"),
    )


def first_publication_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bundle totals at first publication and now, to find bundles frozen before they were complete."""
    return rc.first_publication_totals(clean_manifest(spark, tables_dir))
