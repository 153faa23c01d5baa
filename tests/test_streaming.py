"""Streams give the batch result across restarts and replayed landings."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

from bundleflow.operators import reconcile as rc
from bundleflow.sources import manifest as mf
from bundleflow.streaming import manifests as sm
from bundleflow.streaming import totals

from tests.conftest import spark_rows
from tests.test_reconcile import BASE, load


def test_manifest_stream_equals_batch_across_restarts(spark, scratch):
    raw = load(spark, BASE)
    source = os.path.join(scratch, "incoming")
    paths = sm.ManifestPaths(os.path.join(scratch, "state"))
    files = sorted({r[0] for r in BASE})
    for name in files:
        raw.where(raw.source_file == name).write.mode("append").parquet(source)
        sm.load_stream(sm.raw_load_stream(spark, source), paths, with_totals=True)
    # A run with nothing new changes nothing.
    sm.load_stream(sm.raw_load_stream(spark, source), paths, with_totals=True)
    assert spark_rows(mf.read_loaded_manifest(spark, paths.table)) == spark_rows(mf.clean_rows(raw))
    assert spark_rows(sm.current_totals(spark, paths)) == spark_rows(rc.reconcile(mf.clean_rows(raw)))
    quarantined = {r["source_file"] for r in spark.read.parquet(paths.quarantine).collect()}
    assert quarantined == {"c.csv"}


def test_a_late_withdrawal_removes_an_earlier_build(spark, scratch):
    early = [("a.csv", BASE[0][1], "MFR-1", "BND-1", "5", "BUILD", None)]
    late = [("z.csv", BASE[4][1], "MFR-2", "BND-2", "1", "WITHDRAWAL", "MFR-1")]
    source = os.path.join(scratch, "incoming")
    paths = sm.ManifestPaths(os.path.join(scratch, "state"))
    load(spark, early).write.mode("append").parquet(source)
    sm.load_stream(sm.raw_load_stream(spark, source), paths, with_totals=True)
    assert [r["bundle_id"] for r in sm.current_totals(spark, paths).collect()] == ["BND-1"]
    load(spark, late).write.mode("append").parquet(source)
    sm.load_stream(sm.raw_load_stream(spark, source), paths, with_totals=True)
    assert sm.current_totals(spark, paths).count() == 0


def test_first_withdrawal_drops_builds_without_an_entry_id(spark, scratch):
    t = BASE[0][1]
    steps = [
        [("a.csv", t, None, "BND-1", "5", "BUILD", None), ("a.csv", t, "MFR-1", "BND-2", "2", "BUILD", None)],
        [("b.csv", t, "MFR-3", "BND-3", "1", "WITHDRAWAL", "MFR-404")],
        [("c.csv", t, "MFR-4", "BND-2", "3", "BUILD", None)],
        [("d.csv", t, "MFR-5", "BND-3", "1", "WITHDRAWAL", None)],
    ]
    expected = [{"BND-1": (1, 5), "BND-2": (1, 2)}, {"BND-2": (1, 2)}, {"BND-2": (2, 5)}, {}]
    source = os.path.join(scratch, "incoming")
    paths = sm.ManifestPaths(os.path.join(scratch, "state"))
    for rows, want in zip(steps, expected):
        load(spark, rows).write.mode("append").parquet(source)
        sm.load_stream(sm.raw_load_stream(spark, source), paths, with_totals=True)
        got = {r["bundle_id"]: (r["artifact_count"], r["total_bytes"]) for r in sm.current_totals(spark, paths).collect()}
        assert got == want


def test_a_replayed_batch_appends_nothing_twice(spark, scratch):
    raw = load(spark, BASE)
    paths = sm.ManifestPaths(os.path.join(scratch, "state"))
    batch = raw.where(raw.source_file != "b.csv")
    for _ in range(2):
        mf.append_loads(batch, paths.table, paths.quarantine)
    assert spark_rows(mf.read_loaded_manifest(spark, paths.table)) == spark_rows(mf.clean_rows(batch))
    assert spark.read.parquet(paths.quarantine).count() == 1


def test_an_admission_batch_reads_no_ledger_rows_but_those_of_its_tokens(spark, scratch):
    from bundleflow.schemas import LEDGER
    from bundleflow.streaming.tokens import TokenStream

    ledger, requests = os.path.join(scratch, "ledger"), os.path.join(scratch, "requests")
    old = [(f"pub-{i}", f"tok-{i}", "PUBLISHED", "d", BASE[0][1]) for i in range(500)]
    spark.createDataFrame(old, LEDGER).write.parquet(ledger)
    for attempt in range(2):  # the second one starts the stream again and repeats the later batches
        tokens = TokenStream(spark, ledger, requests, os.path.join(scratch, "tokens"))
        try:
            for number, named in [(0, ["tok-3", "tok-3", "new", None]), (1, ["new", "tok-4", "other"]), (2, [None])][attempt:]:
                tokens.expect(number)
                if attempt == 0:
                    asked = spark.createDataFrame([(token,) for token in named], "request_token string")
                    asked.write.parquet(f"{requests}/batch={number:09d}")
                found = {row.request_token: row.publication_id for row in tokens.published(number).collect()}
                if number == 0 and attempt == 0:
                    spark.createDataFrame([("pub-new", "new", "PUBLISHED", "d", BASE[0][1])], LEDGER).write.mode("append").parquet(ledger)
                assert found == [{"tok-3": "pub-3"}, {"new": "pub-new", "tok-4": "pub-4"}, {}][number]
        finally:
            tokens.query.stop()


def test_a_load_in_two_files_is_judged_whole(spark, scratch):
    t = BASE[0][1]
    first = [("a.csv", t, "E-1", "B-1", "5", "BUILD", None), ("a.csv", t, "E-2", "B-1", "6", "BUILD", None)]
    for size, kept, refused, totals in [("7", 4, 0, [("B-1", 4, 19)]), ("n/a", 0, 4, [])]:
        second = [("a.csv", t, "E-3", "B-1", size, "BUILD", None), ("a.csv", t, "E-4", "B-1", "1", "BUILD", None)]
        source, paths = os.path.join(scratch, size[0], "in"), sm.ManifestPaths(os.path.join(scratch, size[0], "state"))
        for rows in (first, second):
            load(spark, rows).coalesce(1).write.mode("append").parquet(source)
        sm.load_stream(sm.raw_load_stream(spark, source, max_files=1), paths, with_totals=True)
        assert mf.read_loaded_manifest(spark, paths.table, paths.quarantine).count() == kept
        assert mf.stored_loads(spark, paths.quarantine, mf.QUARANTINE).count() == refused
        assert [tuple(r) for r in sm.current_totals(spark, paths).collect()] == totals


def test_totals_follow_loads_in_any_order(spark, scratch):
    """Random loads: repeated rows and entry ids, withdrawals before and after their builds, builds without an id."""
    chance, rows = random.Random(5), []
    for name in range(12):
        day = BASE[0][1] + dt.timedelta(days=chance.randint(0, 9))
        for _ in range(chance.randint(1, 12)):
            entry = chance.choice(["E-1", "E-1", "E-2", "E-3", "E-4", "E-5", None if name > 3 else "E-6"])
            kind = chance.choice(["BUILD", "BUILD", "BUILD", "build", "WITHDRAWAL"]) if name > 5 else "BUILD"
            size = "n/a" if chance.random() < 0.02 else chance.choice(["1", "20", None])
            target = chance.choice(["E-1", "E-4", "E-5", "E-9"]) if kind == "WITHDRAWAL" else None
            rows.append((f"{name}.csv", day, entry, f"B-{chance.randint(1, 4)}", size, kind, target))
    source, paths = os.path.join(scratch, "incoming"), sm.ManifestPaths(os.path.join(scratch, "state"))
    names = [f"{name}.csv" for name in range(12)]
    chance.shuffle(names)
    landed = []
    for part in (names[:4], names[4:8], names[8:]):
        landed += [row for row in rows if row[0] in part]
        load(spark, [row for row in rows if row[0] in part]).write.mode("append").parquet(source)
        sm.load_stream(sm.raw_load_stream(spark, source), paths, with_totals=True)
        wanted = spark_rows(rc.reconcile(mf.clean_rows(load(spark, landed))))
        assert wanted and spark_rows(sm.current_totals(spark, paths)) == wanted


def test_changes_are_folded_into_one_table(spark, scratch, monkeypatch):
    monkeypatch.setattr(totals, "FOLD_EVERY", 2)
    source, paths = os.path.join(scratch, "incoming"), sm.ManifestPaths(os.path.join(scratch, "state"))
    for number in range(3):
        load(spark, [(f"{number}.csv", BASE[0][1], f"E-{number}", "B-1", "5", "BUILD", None)]).write.mode("append").parquet(source)
        sm.load_stream(sm.raw_load_stream(spark, source), paths, with_totals=True)
    assert [tuple(r) for r in sm.current_totals(spark, paths).collect()] == [("B-1", 3, 15)]
    assert os.listdir(os.path.join(paths.totals, "batch=000000000", "folded")) == ["batch=000000001"]


def test_totals_look_up_earlier_rows_on_disk_and_not_in_the_memory_of_state_stores(spark, scratch, monkeypatch):
    monkeypatch.setattr(totals, "FOLD_EVERY", 2)
    t = BASE[0][1]
    build = [(None, "B-1", "5", "BUILD", None), ("E-1", "B-1", "6", "BUILD", None), ("E-2", None, None, "BUILD", None)]
    steps = [build, [("E-3", "B-1", "7", "BUILD", None)], build, [("W-1", "B-9", "1", "WITHDRAWAL", "E-1")], build, [("W-2", "B-9", "1", "WITHDRAWAL", "E-1")]]
    expected = [{(None, 1, None), ("B-1", 2, 11)}, *[{(None, 1, None), ("B-1", 3, 18)}] * 2, *[{(None, 1, None), ("B-1", 1, 7)}] * 3]
    source, paths = os.path.join(scratch, "incoming"), sm.ManifestPaths(os.path.join(scratch, "state"))
    for number, (rows, want) in enumerate(zip(steps, expected, strict=True)):
        load(spark, [(f"{number}.csv", t, *row) for row in rows]).coalesce(1).write.mode("append").parquet(source)
        sm.load_stream(sm.raw_load_stream(spark, source), paths, with_totals=True)
        assert {tuple(r) for r in sm.current_totals(spark, paths).collect()} == want
    started = os.path.join(paths.totals, "batch=000000000")
    assert sorted(os.listdir(os.path.join(started, "gathered"))) == [f"batch={i:09d}" for i in (1, 3, 5)]
    assert not os.path.exists(os.path.join(started, "checkpoint", "state"))


def test_an_append_reads_only_the_weeks_that_arrive(spark, scratch):
    table = os.path.join(scratch, "table")
    days = [BASE[0][1] + dt.timedelta(weeks=i) for i in range(5)]
    mf.write_loads(mf.typed(load(spark, [(f"{i}.csv", day, f"E-{i}", "B-1", "5", "BUILD", None) for i, day in enumerate(days)])), table)
    loads = mf.judge_loads(load(spark, [("x.csv", days[3], "E-9", "B-1", "5", "BUILD", None)]), table, os.path.join(scratch, "none"))
    assert [tuple(row)[2:] for row in loads.collect()] == [(False, False)]
    read = mf.stored_loads(spark, table, mf.MANIFEST, mf.weeks_of(loads))
    assert [row.entry_id for row in read.collect()] == ["E-3"]
    assert re.search(r"PartitionFilters: \[[^]]*load_week", read._jdf.queryExecution().toString())


def test_an_append_that_stopped_half_way_is_completed(spark, scratch):
    rows = [("a.csv", BASE[0][1], f"E-{i % 3}", "B-1", "5", "BUILD", None) for i in range(5)]
    table, quarantine = os.path.join(scratch, "table"), os.path.join(scratch, "quarantine")
    mf.write_loads(mf.typed(load(spark, rows[:2])), table)
    assert mf.append_loads(load(spark, rows), table, quarantine).count() == 3
    assert spark_rows(mf.read_loaded_manifest(spark, table, quarantine)) == spark_rows(mf.clean_rows(load(spark, rows)))
