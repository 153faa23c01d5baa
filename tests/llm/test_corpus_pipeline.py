"""All stages on a small made-up corpus with odd rows."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import words


def test_stages_keep_clean_documents_and_drop_the_rest(spark, scratch):
    """Document 1 is clean, 2 copies it, 3 is too short, 4 quotes the benchmark, 5 holds an invented password."""
    item = words(50, 20)
    texts = {1: words(1, 90), 2: words(1, 90), 3: "short", 4: f"{item} {words(4, 60)}", 5: f"{words(5, 60)} pwd: x9!Kp2@LqZ7vTe", 6: None}
    rows = [(i, t, "en", None, None) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[1, 2, 4, 5], [1, 4, 5], [1, 5], [1, 5]]
    assert {r.doc_id: r.text for r in docs.collect()} == {1: texts[1], 5: f"{words(5, 60)} pwd: [secret]"}
    assert {r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, docs, scratch).collect()} == {1, 5}


def test_copies_alike_by_little_more_than_four_fifths_are_dropped(spark, scratch):
    """Two changed words leave 78 of 94 shingles in common, a share of 0.83."""
    text = words(1, 90).split()
    near = [*text[:2], "changed", *text[3:40], "changed", *text[41:]]
    rows = [(1, " ".join(text), "en"), (2, " ".join(near), "en"), (3, words(3, 90), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.deduplicate(spark, docs, scratch).collect()) == [1, 3]


def test_one_row_of_each_group_stays(spark, scratch):
    """Repeated rows, two texts under one id, and groups without ids."""
    a, b, c = words(1, 90), words(2, 90), words(3, 90)
    rows = [(1, a, "en"), (1, a, "en"), (1, a, "de"), (1, f"{a} more", "en"), (None, a, "en"), (None, b, "en"), (None, b, "en"), (None, c, "en"), (4, c, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = corpus_pipeline.deduplicate(spark, docs, scratch).collect()
    assert sorted((r.doc_id or 0, r.text.removesuffix(" more")) for r in got) == [(0, b), (1, a), (4, c)]


def test_odd_tables_pass_all_stages(spark, scratch):
    """A map column, repeated rows, clashing column names, a very long text, and no rows at all."""
    spark.createDataFrame([(1, words(50, 20))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    schema = "doc_id long, text string, lang string, source string, n_chars long, tags map<string,int>, node int, _doc int, kept int"
    long, text = words(8, 60_000), words(1, 90)
    rows = [(1, text, "en", None, 1, {"a": 1}, 1, 1, 0), (1, text, "en", None, 1, {"a": 2}, 1, 1, 0), (2, long, "en", "web", 2, None, 2, 2, 0)]
    for number, table in enumerate((rows, [])):
        docs = spark.createDataFrame(table, schema)
        for name, stage in corpus_pipeline.STAGES:
            stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}/{name}")
            docs = spark.read.parquet(f"{scratch}/{number}/{name}")
            if name != "packing":
                assert sorted(r.doc_id for r in docs.collect()) == sorted({1, 2} if table and name != "quality rules" else [r[0] for r in table])
        assert docs.isEmpty() == (not table)
