"""Receipt-store operators on small made-up stores: replay, recovery, key audit, release state."""

from __future__ import annotations

import datetime as dt
import os

from bundleflow.operators import publishing as pb
from bundleflow.schemas import BUNDLES, LEDGER, RECEIPTS, SIGNING_KEYS

T = dt.datetime(2026, 2, 1)


def inputs(spark):
    bundles = spark.createDataFrame(
        [("BND-1", 1, 10), ("BND-2", 2, None), ("BND-3", 3, 30), ("BND-4", 1, 1), (None, 5, 5)], BUNDLES
    )
    receipts = spark.createDataFrame(
        [
            ("BND-1", "token-BND-1", "pub_1", "PUBLISHED", "key-current"),
            ("BND-2", "token-bnd-2", "pub_2", "PUBLISHED", "key-old"),
            ("BND-9", "token-BND-9", "pub_9", "PUBLISHED", None),
        ],
        RECEIPTS,
    )
    ledger = spark.createDataFrame(
        [("pub_3", "token-BND-3", "PUBLISHED", "{}", T), ("pub_x", "token-BND-4 ", "PUBLISHED", "{}", T)], LEDGER
    )
    keys = spark.createDataFrame(
        [("key-current", "rsa", "c.pem", "current"), ("key-old", "rsa", "o.pem", "revoked")], SIGNING_KEYS
    )
    return bundles, receipts, ledger, keys


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_pending_and_replayed_bundles(spark):
    bundles, receipts, _, _ = inputs(spark)
    named = bundles.where("bundle_id is not null")
    assert [r[0] for r in rows(pb.pending_bundles(named, receipts).select("bundle_id"))] == ["BND-3", "BND-4"]
    assert rows(pb.replay_receipts(named, receipts)) == [
        ("BND-1", "token-BND-1", "pub_1", "PUBLISHED", "key-current"),
        ("BND-2", "token-bnd-2", "pub_2", "PUBLISHED", "key-old"),
    ]


def test_lost_receipts_are_recovered_by_exact_token(spark):
    bundles, receipts, ledger, _ = inputs(spark)
    recovered = pb.recovered_receipts(bundles, receipts, ledger, "key-current")
    assert rows(recovered) == [("BND-3", "token-BND-3", "pub_3", "PUBLISHED", "key-current")]
    merged = pb.upsert_receipts(receipts, recovered)
    assert merged.count() == 4


def test_receipts_of_other_keys(spark):
    bundles, receipts, _, keys = inputs(spark)
    got = rows(pb.receipts_with_inactive_keys(bundles, receipts, keys, "key-current"))
    assert got == [("BND-2", "key-old", "revoked")]


def test_release_states(spark):
    bundles, receipts, _, _ = inputs(spark)
    ids = ["BND-1", "BND-2", "BND-3", "BND-4", "BND-5", None]
    manifest_ids = spark.createDataFrame([(i,) for i in ids], "bundle_id string")
    got = rows(pb.release_status(manifest_ids, bundles, receipts))
    assert got == [
        ("BND-1", "PUBLISHED", "pub_1"),
        ("BND-2", "PUBLISHED", "pub_2"),
        ("BND-3", "PENDING", None),
        ("BND-4", "PENDING", None),
        ("BND-5", "UNPUBLISHABLE", None),
        ("BND-9", "WITHDRAWN_AFTER_PUBLICATION", "pub_9"),
    ]


def test_key_receipt_counts_include_unnamed_keys(spark):
    _, receipts, _, keys = inputs(spark)
    got = {r["key_id"]: (r["key_status"], r["receipts"]) for r in pb.key_receipt_counts(receipts, keys).collect()}
    assert got == {"key-current": ("current", 1), "key-old": ("revoked", 1), None: (None, 1)}
