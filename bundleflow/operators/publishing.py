"""Publication-run steps over the receipt store: pending, replayed and combined receipts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundleflow.functions.descriptors import descriptor, publication_id, report_lines, request_token
from bundleflow.operators.signing import sign_column, verify_column
from bundleflow.schemas import RECEIPTS
from bundleflow.session import materialize
from bundleflow.sources.delivery import deliver
from bundleflow.sources.stores import ReceiptStore, append_publications, publications_of, read_ledger

RECEIPT_COLUMNS = [f.name for f in RECEIPTS.fields]
PUBLISHED = "PUBLISHED"


def with_descriptor(bundles: DataFrame) -> DataFrame:
    return bundles.withColumn("descriptor", descriptor())


def pending_bundles(bundles: DataFrame, receipts: DataFrame) -> DataFrame:
    """Publishable bundles without a stored receipt, with the descriptor and token to send."""
    return (
        bundles.join(receipts.select("bundle_id"), "bundle_id", "left_anti")
        .withColumn("descriptor", descriptor())
        .withColumn("request_token", request_token())
    )


def replay_receipts(bundles: DataFrame, receipts: DataFrame) -> DataFrame:
    """Stored receipts of bundles still publishable, unchanged (stored key, token, status)."""
    return receipts.join(bundles.select("bundle_id"), "bundle_id", "left_semi").select(
        *RECEIPT_COLUMNS
    )


def upsert_receipts(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert-or-replace by ``bundle_id``: an update row replaces the stored row whole."""
    return existing.join(updates.select("bundle_id"), "bundle_id", "left_anti").select(
        *RECEIPT_COLUMNS
    ).unionByName(updates.select(*RECEIPT_COLUMNS))


def combine_receipts(replayed: DataFrame, fresh: DataFrame) -> DataFrame:
    """The replayed and newly published receipts of one run (disjoint by construction)."""
    return replayed.select(*RECEIPT_COLUMNS).unionByName(fresh.select(*RECEIPT_COLUMNS))


def report(bundles: DataFrame, receipts: DataFrame) -> DataFrame:
    """Two report lines per publishable bundle from its receipt: (bundle_id, stage, line)."""
    with_receipt = receipts.join(bundles.select("bundle_id"), "bundle_id", "left_semi")
    return with_receipt.select(
        "bundle_id", F.posexplode(report_lines()).alias("stage", "line")
    ).select("bundle_id", (F.col("stage") + 1).cast("int").alias("stage"), "line")


def write_report(report_rows: DataFrame, path: str) -> None:
    """Write the report as text, one line per row, in bundle then stage order.

    The global sort range-partitions the lines, so the part files, read in name order, are
    the report; no task holds the whole report.
    """
    (
        report_rows.orderBy(F.col("bundle_id").asc_nulls_last(), "stage")
        .select("line")
        .write.mode("overwrite")
        .text(path)
    )


def receipts_with_inactive_keys(
    bundles: DataFrame, receipts: DataFrame, keys: DataFrame, current_key_id: str
) -> DataFrame:
    """Receipts of publishable bundles signed by a key other than the current one."""
    key_status = keys.select("key_id", F.col("status").alias("key_status"))
    stale = receipts.join(bundles.select("bundle_id"), "bundle_id", "left_semi").where(
        F.col("key_id").isNull() | (F.col("key_id") != F.lit(current_key_id))
    )
    return stale.join(key_status, "key_id", "left").select("bundle_id", "key_id", "key_status")


def release_status(manifest_bundle_ids: DataFrame, bundles: DataFrame, receipts: DataFrame) -> DataFrame:
    """One state per known bundle: PUBLISHED, PENDING, WITHDRAWN_AFTER_PUBLICATION, UNPUBLISHABLE."""
    known = (
        manifest_bundle_ids.select("bundle_id")
        .unionByName(receipts.select("bundle_id"))
        .where(F.col("bundle_id").isNotNull())
        .distinct()
    )
    flagged = known.join(
        bundles.select("bundle_id", F.lit(True).alias("_publishable")), "bundle_id", "left"
    ).join(receipts.select("bundle_id", "publication_id", F.lit(True).alias("_stored")), "bundle_id", "left")
    pub = F.coalesce(F.col("_publishable"), F.lit(False))
    stored = F.coalesce(F.col("_stored"), F.lit(False))
    state = (
        F.when(pub & stored, F.lit("PUBLISHED"))
        .when(pub, F.lit("PENDING"))
        .when(stored, F.lit("WITHDRAWN_AFTER_PUBLICATION"))
        .otherwise(F.lit("UNPUBLISHABLE"))
    )
    return flagged.select("bundle_id", state.alias("state"), "publication_id")


class PublishError(RuntimeError):
    """Some bundles could not be published; every success was stored before this was raised.

    ``rejected`` counts the bundles that the target refused, ``unnamed`` those without an id;
    ``receipts`` and ``report`` hold the stored receipt table and the report of the run.
    """

    def __init__(self, rejected: int, unnamed: int, receipts: DataFrame, report_rows: DataFrame):
        super().__init__(
            f"{rejected} bundle(s) rejected by the gateway, {unnamed} bundle(s) without an id; "
            f"all other receipts are stored"
        )
        self.rejected = rejected
        self.unnamed = unnamed
        self.receipts = receipts
        self.report = report_rows


def signed_pending(pending: DataFrame, key_id: str, key) -> DataFrame:
    """Pending bundles with ``key_id`` and the signature of their descriptor by the current key."""
    with_key = pending.withColumn("key_id", F.lit(key_id))
    return sign_column(with_key, "descriptor", "key_id", {key_id: key})


def submit_to_ledger(
    signed: DataFrame, ledger: DataFrame, certificate: str, new_id: Callable[[Column], Column] = publication_id
) -> DataFrame:
    """The gateway's decision for each signed submission (one per token).

    A token the ledger holds replays its publication; otherwise a signature that verifies
    against ``certificate`` publishes under ``new_id`` of its token, and one that does
    not is ``UNTRUSTED_SIGNATURE``. Returns the submissions with ``outcome`` and
    ``publication_id``.
    """
    prior = publications_of(ledger, signed).select("request_token", F.col("publication_id").alias("_prior_id"))
    known = signed.join(prior, "request_token", "inner").select(
        *signed.columns, F.lit("REPLAYED").alias("outcome"), F.col("_prior_id").alias("publication_id")
    )
    unseen = verify_column(
        signed.join(prior, "request_token", "left_anti"),
        "descriptor", "signature", certificate,
    )
    fresh = unseen.select(
        *signed.columns,
        F.when(F.col("trusted"), F.lit(PUBLISHED)).otherwise(F.lit("UNTRUSTED_SIGNATURE")).alias("outcome"),
        F.when(F.col("trusted"), new_id(F.col("request_token"))).alias("publication_id"),
    )
    return known.unionByName(fresh)


def new_receipts(outcomes: DataFrame) -> DataFrame:
    """Receipt rows for the submissions that the target published or replayed."""
    return outcomes.where(F.col("publication_id").isNotNull()).select(*RECEIPT_COLUMNS)


def ledger_rows(outcomes: DataFrame) -> DataFrame:
    """Ledger rows for the submissions that created a publication."""
    return outcomes.where(F.col("outcome") == F.lit(PUBLISHED)).select(
        "publication_id", "request_token", F.lit(PUBLISHED).alias("status"), "descriptor",
        F.current_timestamp().alias("committed_at"),
    )


#: Takes signed submissions; returns, stored, the ``bundle_id``, ``request_token``,
#: ``publication_id`` (NULL if refused) and ``status`` of each.
Target = Callable[[DataFrame], DataFrame]


def ledger_target(path: str, certificate: str, new_id: Callable[[Column], Column] = publication_id) -> Target:
    """Publish into the ledger table at ``path``; ``new_id`` makes a publication id from a request token.

    The id must depend on the token alone and differ between tokens, so that retries repeat it.
    """

    def submit(signed: DataFrame) -> DataFrame:
        spark = signed.sparkSession
        outcomes = materialize(submit_to_ledger(signed, read_ledger(spark, path), certificate, new_id), "submissions")
        append_publications(spark, path, ledger_rows(outcomes))
        return outcomes.withColumn("status", F.when(F.col("publication_id").isNotNull(), F.lit(PUBLISHED)))

    return submit


def endpoint_target(make_sender: Callable[[], Callable[[list[str]], list[dict]]], store: ReceiptStore | None = None) -> Target:
    """Publish through an external endpoint; see :func:`bundleflow.sources.delivery.deliver`.

    With the ``store`` of the run, each task's receipts are safe in its journal as soon as the task ends.
    """
    return lambda signed: deliver(signed, make_sender, folder=store and store.new_delivery())


def publish(bundles: DataFrame, store, target: str | Target, key_id: str, key, report_path: str | None = None):
    """One publication run: sign and submit new bundles, replay stored receipts, report.

    ``bundles`` are the reconciled totals (a NULL ``bundle_id`` is never published);
    ``store`` is a :class:`bundleflow.sources.stores.ReceiptStore`; ``target`` is the path of a
    ledger table, or what :func:`ledger_target` or :func:`endpoint_target` returns; ``key`` the
    current key's :class:`bundleflow.operators.signing.KeyPair`. Bundles with a stored receipt are
    neither signed nor sent. Side effects happen in a safe order: submissions are fixed first,
    then the target gains the new publications, then the receipts are merged once. A stop
    between the last two is repaired by the next run, since targets replay tokens they know, and
    since it first takes over the receipts that a stopped delivery left in the store's journal.

    Returns ``(receipts, report)``, both read back from storage; raises :class:`PublishError`
    after storing every success when a bundle was not published or has a NULL id.
    """
    submit = ledger_target(target, key.certificate) if isinstance(target, str) else target
    bundles = materialize(bundles, "bundles")  # every step below sees the same totals
    named = bundles.where(F.col("bundle_id").isNotNull())
    receipts = store.recover()
    pending = pending_bundles(named, receipts)
    signed = materialize(signed_pending(pending, key_id, key), "signed")
    outcomes = submit(signed).withColumn("key_id", F.lit(key_id))
    fresh = new_receipts(outcomes)
    stored = store.merge(fresh)
    store.close_deliveries()
    report_rows = report(named, combine_receipts(replay_receipts(named, receipts), fresh))
    if report_path is not None:
        write_report(report_rows, report_path)
    rejected = outcomes.where(F.col("publication_id").isNull()).count()
    unnamed = bundles.where(F.col("bundle_id").isNull()).count()
    if rejected or unnamed:
        raise PublishError(rejected, unnamed, stored, report_rows)
    return stored, report_rows


def recovered_receipts(bundles: DataFrame, receipts: DataFrame, ledger: DataFrame, key_id: str) -> DataFrame:
    """Receipts for publishable bundles without one whose token the ledger already holds."""
    missing = bundles.where(F.col("bundle_id").isNotNull()).select("bundle_id").join(
        receipts.select("bundle_id"), "bundle_id", "left_anti"
    )
    return missing.withColumn("request_token", request_token()).join(
        ledger.select("request_token", "publication_id", "status"), "request_token", "inner"
    ).select("bundle_id", "request_token", "publication_id", "status", F.lit(key_id).alias("key_id"))


def key_receipt_counts(receipts: DataFrame, keys: DataFrame) -> DataFrame:
    """Per key id named by a key row or a stored receipt: its status and stored receipts.

    A NULL key id in the receipts is one group.
    """
    counts = receipts.groupBy(F.col("key_id").alias("_count_key")).agg(F.count(F.lit(1)).alias("receipts"))
    statuses = keys.select(F.col("key_id").alias("_status_key"), F.col("status").alias("key_status"))
    ids = keys.select("key_id").unionByName(receipts.select("key_id")).distinct()
    return (
        ids.join(statuses, F.col("key_id").eqNullSafe(F.col("_status_key")), "left")
        .join(counts, F.col("key_id").eqNullSafe(F.col("_count_key")), "left")
        .select("key_id", "key_status", F.coalesce(F.col("receipts"), F.lit(0)).alias("receipts"))
    )


def key_rotation_impact(bundles: DataFrame, receipts: DataFrame, ledger: DataFrame, keys: DataFrame) -> DataFrame:
    """Per key id named by a key row or a stored receipt: what of the release still depends on it.

    ``bundles`` are the publishable totals. Returns ``key_id`` (NULL is one group), ``key_status``,
    ``publishable_bundles`` with their ``artifact_count`` and ``total_bytes``, and ``ledger_publications``,
    the ledger rows that receipts of the key name. Keys meet in one partially aggregated group by, never
    in a join, so a key that signed most of the release is no special case.
    """
    replayed = receipts.select("bundle_id", "key_id").join(bundles.withColumn("_bundle", F.lit(1)), "bundle_id", "left")
    named = receipts.select("key_id", "publication_id").distinct().join(ledger.select("publication_id"), "publication_id")
    facts = (
        keys.select("key_id", F.col("status").alias("key_status"))
        .unionByName(replayed.select("key_id", "_bundle", "artifact_count", "total_bytes"), allowMissingColumns=True)
        .unionByName(named.select("key_id", F.lit(1).alias("_publication")), allowMissingColumns=True)
    )
    return facts.groupBy("key_id").agg(
        F.max("key_status").alias("key_status"),
        F.count("_bundle").alias("publishable_bundles"),
        F.coalesce(F.sum("artifact_count"), F.lit(0)).alias("artifact_count"),
        F.sum("total_bytes").alias("total_bytes"),
        F.count("_publication").alias("ledger_publications"),
    )


def released(bundles: DataFrame, receipts: DataFrame) -> DataFrame:
    """The totals of publishable bundles beside their stored receipts."""
    return bundles.join(receipts.select(*RECEIPT_COLUMNS), "bundle_id")


def run_summary(
    bundles: DataFrame, receipts_before: DataFrame, ledger_before: DataFrame, receipts_after: DataFrame
) -> DataFrame:
    """One row of figures for a publication run, from the states before and after it.

    replayed: publishable bundles that already had a receipt; recovered: new receipts whose
    token the ledger already held (a run stopped before storing them); published: new receipts
    that created a publication; failed: publishable bundles still without a receipt;
    unnamed: publishable rows with a NULL bundle id, which are never published. Each figure is
    a scalar subquery over partially aggregated counts.
    """
    named = bundles.where(F.col("bundle_id").isNotNull()).select("bundle_id")
    before = receipts_before.select("bundle_id")
    fresh = receipts_after.join(before, "bundle_id", "left_anti").join(named, "bundle_id", "left_semi")
    known = fresh.join(ledger_before.select("request_token"), "request_token", "left_semi")
    unknown = fresh.join(ledger_before.select("request_token"), "request_token", "left_anti")

    def count(df: DataFrame):
        return df.agg(F.count(F.lit(1))).scalar()

    spark = bundles.sparkSession
    return spark.range(1).select(
        count(named.join(before, "bundle_id", "left_semi")).alias("replayed"),
        count(known).alias("recovered"),
        count(unknown).alias("published"),
        count(named.join(receipts_after.select("bundle_id"), "bundle_id", "left_anti")).alias("failed"),
        count(bundles.where(F.col("bundle_id").isNull())).alias("unnamed"),
    )
