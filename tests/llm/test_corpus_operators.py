"""Each operator against a brute-force version on small corpora, and on odd and empty ones."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import time
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from bundleflow.llm import (
    decontamination,
    near_dedup,
    packing,
    passage_dedup,
    quality_model,
    quality_rules,
    secret_scan,
    sharding,
    suffix_dedup,
    tool_calls,
)
from bundleflow.llm.components import connected_components
from bundleflow.llm.frames import checkpointed
from tests.llm.conftest import corpus_texts, words

LABELS = "doc_id long, quality int"
ITEMS = "item_id int, text string"


def _items(spark):
    source = corpus_texts()
    rows = [(1, " ".join(source[2].split()[5:30])), (2, "Two Words"), (2, "two words"), (10, " ".join(source[9].split()[:13])), (3, None), (None, "漢字 🎉"), (4, "!?")]
    return spark.createDataFrame(rows, ITEMS)


OPERATORS = {
    "near": lambda spark, docs: near_dedup.group_documents(docs),
    "suffix": lambda spark, docs: suffix_dedup.remove_repeated_strings(docs),
    "pack": lambda spark, docs: packing.pack_documents(docs),
    "items": lambda spark, docs: decontamination.find_items(docs, _items(spark)),
    "no items": lambda spark, docs: decontamination.find_items(docs, spark.createDataFrame([], ITEMS)),
    "passages": lambda spark, docs: passage_dedup.remove_known_passages(docs),
    "model": lambda spark, docs: quality_model.score_documents(docs, spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None)], LABELS)),
    "rules": lambda spark, docs: quality_rules.judge_documents(docs),
    "secrets": lambda spark, docs: secret_scan.scan_documents(docs),
    "masked": lambda spark, docs: secret_scan.redact_documents(docs),
    "shards": lambda spark, docs: sharding.shard_documents(docs, 4),
}


def test_stored_rows_leave_no_shuffle_files(spark):
    folder = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", tempfile.gettempdir())

    def files():
        return set(Path(folder).glob("blockmgr-*/*/shuffle_*.data"))

    before = files()
    plain = spark.range(1000).repartition(4, "id")
    assert len(plain.collect()) == 1000
    kept = files()
    assert kept - before  # a query that is not stored keeps its files for as long as it is referred to
    assert len(checkpointed(spark.range(1000).repartition(4, "id")).collect()) == 1000
    end = time.monotonic() + 5
    while files() - kept and time.monotonic() < end:  # they are deleted in the background
        time.sleep(0.1)
    assert not files() - kept


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_corpora(spark, odd_corpus, empty_corpus, name):
    """Every row gets a result, rows that repeat get the same ones, and no rows give no rows."""
    rows = OPERATORS[name](spark, odd_corpus).collect()
    wanted = Counter(r.doc_id for r in odd_corpus.collect())
    got = Counter(r.doc_id for r in (rows if name != "pack" else [r for r in rows if r.start == 0]))
    assert got == wanted
    if name not in ("pack", "shards"):
        repeated = defaultdict(set)
        for r in rows:
            if r.doc_id is not None and r.doc_id != 4:
                repeated[r.doc_id].add(str(r))
        assert all(len(v) == 1 for v in repeated.values())
    assert OPERATORS[name](spark, empty_corpus).collect() == []


def _shingles(text: str | None) -> set:
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_are_the_components_of_all_similar_pairs(spark, corpus):
    sets = [_shingles(t) for t in corpus_texts()]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(i for i, h in enumerate(group) if h == g) for g in group}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.group_documents(corpus).collect()}
    assert got == {i: (len(s), least[group[i]], least[group[i]] == i) for i, s in enumerate(sets)}
    assert got[12][1] == got[13][1] == 3 and got[14][1] == 8


def test_a_large_group_of_near_copies_stays_whole(spark):
    """More copies than a node compares at once, each with one word of its own."""
    text = words(7, 300).split()
    rows = [(i, " ".join([*text[: i % 290], f"own{i}", *text[i % 290 + 1 :]])) for i in range(150)]
    rows += [(1000 + i, words(500 + i, 60)) for i in range(20)]
    got = near_dedup.group_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got if r.doc_id < 1000} == {0}
    assert sum(r.kept for r in got) == 21


def test_close_pairs_are_found_in_a_large_family_below_the_threshold(spark):
    """Made-up forms that share most of their text: alike by 0.8, but for twenty pairs alike by 0.87."""
    form, rows = words(7, 400).split(), []
    for i in range(1500):
        own = [f"own{i}x{k}" for k in range(44)]
        if i < 40 and i % 2:
            own[:18] = [f"own{i - 1}x{k}" for k in range(18)]
        rows.append((i, " ".join([*form, *own])))
    sets = [_shingles(t) for _, t in rows[:42]]
    alike = lambda a, b: len(a & b) / len(a | b)
    assert alike(sets[40], sets[41]) < 0.83 and all(alike(sets[i], sets[i + 1]) > 0.85 for i in range(0, 40, 2))
    got = near_dedup.group_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 if i < 40 else i for i in range(1500)}


def test_copies_with_a_single_link_join_their_large_group(spark):
    """Made-up copies of one text: 600 differ from it in one word, and 49 in four, which are alike enough only to the text itself."""
    text = words(7, 300).split()
    changed = [[i % 140 + 4] for i in range(600)]
    changed += [[155 + 35 * k + 5 * ((a + k * b) % 7) for k in range(4)] for a in range(7) for b in range(7)] + [[]]
    rows = [(i, " ".join(f"own{i}x{k}" if k in at else word for k, word in enumerate(text))) for i, at in enumerate(changed)]
    got = near_dedup.group_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 101), (103, 102), (101, 103), (200, 200)] + [(300, 301 + i) for i in range(20)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    wanted = {i: 0 for i in range(1, 31)} | {101: 100, 102: 100, 103: 100} | {301 + i: 300 for i in range(20)}
    assert got == wanted


def _kept(units, covered):
    return [u for u, c in zip(units, covered, strict=True) if not c]


@pytest.mark.parametrize("crowded", [0, 1, 2000])
def test_repeated_strings_are_removed(spark, corpus, monkeypatch, crowded):
    monkeypatch.setattr(suffix_dedup, "PASSAGES_PER_ANCHOR", crowded)
    texts = [(t or "").encode() for t in corpus_texts()]
    uses = Counter(t[i : i + 60] for t in texts for i in range(len(t) - 59))
    for r in suffix_dedup.remove_repeated_strings(corpus, 60).collect():
        data = texts[r.doc_id]
        covered = bytearray(len(data))
        for i in range(len(data) - 59):
            if uses[data[i : i + 60]] > 1:
                covered[i : i + 60] = b"\1" * 60
        kept = bytes(_kept(data, covered))
        runs = len([x for x in bytes(covered).split(b"\0") if x])
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(data), sum(covered), runs, hashlib.sha256(kept).hexdigest())


def test_merging_front_coded_runs_sorts_and_measures():
    suffixes = [(bytes(t, "ascii"), b"", i, 0, 0, 0) for i, t in enumerate(["banana", "bandana", "ban", "", "zoo", "bananas", "ban", "b", "apple"])]
    runs = [suffix_dedup.front_code(suffixes[i::4]) for i in range(4)]
    merged = list(suffix_dedup.merge_runs(runs))
    texts = [s[0] for _, s in merged]
    assert texts == sorted(s[0] for s in suffixes)
    assert [same for same, _ in merged][1:] == [len(os.path.commonprefix([a, b])) for a, b in zip(texts, texts[1:], strict=False)]


@pytest.mark.parametrize("crowded", [1, 2000])
def test_passages_of_earlier_documents_are_removed(spark, corpus, monkeypatch, crowded):
    monkeypatch.setattr(passage_dedup, "PASSAGES_PER_AUTOMATON", crowded)
    texts = [(t or "").encode().split() for t in corpus_texts()]
    first = {}
    for d, w in enumerate(texts):
        for i in range(len(w) - 19):
            first.setdefault(tuple(w[i : i + 20]), d)
    for r in passage_dedup.remove_known_passages(corpus, 20).collect():
        w = texts[r.doc_id]
        covered = bytearray(len(w))
        for i in range(len(w) - 19):
            if first[tuple(w[i : i + 20])] < r.doc_id:
                covered[i : i + 20] = b"\1" * 20
        kept = b" ".join(_kept(w, covered))
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(w), sum(covered), hashlib.sha256(kept).hexdigest())


def test_packing_holds_every_token_once_without_padding(spark, corpus):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in corpus_texts()]
    pieces = packing.pack_documents(corpus, capacity=128, group_size=10).collect()
    ends, filled = defaultdict(int), defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == ends[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())
        ends[p.doc_id] += p.length
    assert ends == {i: len(x) for i, x in enumerate(ids)}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert all(n <= 128 and n & (n - 1) == 0 for n in filled.values())


def test_tokenizer_keeps_ids_across_its_cuts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, cut = Tokenizer.from_file(path), packing.Tokenizer(path)
    for text in ("a  b   c", " lead\n\n two \t x ", "it's 12 o'clock,\xa0 né ö", "\x1c a\x85 b", "  ", "x\n y\r\n  z", "<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|>  c <|endoftext"):
        assert cut.encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_benchmark_items_are_found(spark, corpus):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item in _items(spark).collect():
        w = split(item.text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i : i + 13])] |= {str(item.item_id)} if item.item_id is not None else set()
    texts = corpus_texts()
    for r in decontamination.find_items(corpus, _items(spark)).collect():
        w, hit, ids = split(texts[r.doc_id]), set(), set()
        for window, found in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    ids |= found
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (len(w), len(hit), len(ids), digest)
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))


def test_quality_rules_reject_outliers_and_keep_the_rest(spark):
    """One source in thirty with symbol noise; statistics are counted by hand for one text."""
    rows = [(i, words(i, 60) + "." , "en", "web") for i in range(300)]
    rows += [(1000 + i, words(i, 60).replace(" ", "### "), "en", "web") for i in range(10)]
    rows += [(2000, "a b c d e a b c d e x #\n #\n#\n y z", "en", "web")]
    got = {r.doc_id: r for r in quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(got[i].kept for i in range(300))
    assert not any(got[1000 + i].kept or got[1000 + i].base_failed for i in range(10))
    odd = got[2000]
    assert (odd.n_words, odd.word_chars, odd.n_symbols, odd.n_dup_lines, odd.n_repeat_words) == (16, 16, 3, 0, 10)
    assert odd.base_failed


def test_outliers_are_found_in_small_sources_and_by_one_feature(spark):
    """Made-up junk: a shouted text in a source of three rows, and noisy ones in a source of its own."""
    rows = [(i, words(i, 60).capitalize(), "en", "web") for i in range(300)]
    rows += [(1000, words(1, 60).upper(), "en", "small"), (1001, words(2, 60).capitalize(), "en", "small"), (1002, words(3, 60).replace(" ", "# "), "fr", "new")]
    got = {r.doc_id: r for r in quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert len(got) == 303 and [got[i].kept for i in (1000, 1001, 1002)] == [False, True, False]


def test_quality_model_learns_from_labels(spark):
    """Shouted texts are labelled bad; held-out documents are judged."""
    rows = [(i, words(i, 80).upper() if i % 4 == 0 else words(i, 80)) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(500)], LABELS)
    got = quality_model.score_documents(docs, labels).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    held = [r for r in got if r.held_out]
    assert len(held) > 50 and sum(r.predicted == (r.doc_id % 4 != 0) for r in held) / len(held) > 0.95


def test_secrets():
    """The credentials here are invented."""
    spell = lambda text: [(secret_scan.KINDS[k], text[s:e]) for s, k, e, _ in secret_scan.find_secrets(text)]
    key = "0123456789abcdef" * 2
    assert spell(f'é API_KEY: "{key}"') == [("assign", f'API_KEY: "{key}'), ("hex", key)]
    assert spell("token=short AKIA12345678901 AKIA123456789012") == [("access", "AKIA123456789012")]
    assert spell("pwd: 12345678, passphrase = welcome2020") == []
    assert spell("pwd: x9!Kp2@LqZ7vTe") == [("guess", "pwd: x9!Kp2@LqZ7vTe")]
    assert secret_scan.redact("a pwd: x9!Kp2@LqZ7vTe b") == "a pwd: [secret] b"
    assert secret_scan.redact("Authorization: Bearer x9Kp2LqZ7vTe4 b") == "Authorization: Bearer [secret] b"
    assert secret_scan.redact('-H "Bearer x9Kp2LqZ7vTe4", Basic eDlLcDJMcVo3dg==') == '-H "Bearer [secret]", Basic [secret]'
    assert spell("Basic internationalization-frameworks, a token representation.") == []
    assert secret_scan.guess_cost("qwertyuiop") < 4 < 12 < secret_scan.guess_cost("x9Kp2LqZ7vTe")
    assert secret_scan.guess_cost("") == 0 and secret_scan.guess_cost("İ1a" * 5000) > 100


def test_shards_hold_the_mixture(spark):
    rows = [(i, "é" * (i % 50), ("big", "big", "mid", None)[i % 4]) for i in range(1003)]
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), 7).collect()
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
        text = rows[r.doc_id][1].encode()
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text))
    assert {len(s) for s in shards.values()} == {143, 144}
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    for source in ("big", "mid", None):
        counts = [sum(r.source == source for r in s) for s in shards.values()]
        assert max(counts) - min(counts) <= 2


def test_tool_calls_are_linked_ordered_and_checked(spark):
    """An invented log: a needs nothing, b needs a, c and d need each other, e is malformed."""
    calls = [
        (1, 5, "b", "find", '{"q": "x", "n": 2}', ["a", "gone"]), (1, 7, "a", "find", '{"n": 1.0, "q": {"z": 1, "a": [2]}}', None),
        (1, 8, "c", "find", '{"q": "x"}', ["d"]), (1, 9, "d", "none", "{}", ["c"]), (2, 1, "a", "find", "[1]", []), (None, 1, "a", "find", "{}", []),
    ]
    results = [(1, 6, "b", 'two "quoted"'), (1, 8, "a", None), (1, 9, "a", "late"), (1, 9, "c", ""), (3, 1, "x", "orphan")]
    tools = [("find", "q", "STRING", True), ("find", "n", "BIGINT", False)]
    got = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        spark.createDataFrame(tools, "name string, parameter string, type string, required boolean"),
    ).collect()
    by = {(r.conv_id, r.call_id): r for r in got}
    assert {k: (r.depth, r.problems) for k, r in by.items()} == {
        (1, "a"): (0, ["type q"]), (1, "b"): (1, []), (1, "c"): (None, ["cycle"]),
        (1, "d"): (None, ["cycle", "no result", "unknown tool"]), (2, "a"): (0, ["arguments", "no result"]),
    }
    assert by[1, "b"].message == '{"arguments":{"n":2,"q":"x"},"id":"b","name":"find","result":"two \\"quoted\\""}'
    assert by[1, "a"].message.startswith('{"arguments":{"n":1,"q":{"a":[2],"z":1}}')


def test_hyphenated_words_after_a_credential_name_are_read_in_linear_time():
    """Made-up prose: each part of the long word could once be matched in two ways."""
    start = time.perf_counter()
    assert secret_scan.find_secrets("the token " + "-".join(["abc"] * 5000) + " 7") is not None
    assert time.perf_counter() - start < 1
