"""Text statistics and fixed credential patterns against plain counting; texts and credentials are made up."""

from __future__ import annotations

import hashlib
import random
import re

from bundleflow.llm import quality_rules, secret_scan

ASCII_WORD = r"[^\x20\x09-\x0D]+"


def _statistics(text: str | None) -> tuple[int, ...]:
    """Words, their characters, symbols, repeated lines, and words in five-word windows found twice or more."""
    words = re.findall(ASCII_WORD, text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    lines = (text or "").split("\n")
    again = sum(bool(re.search(ASCII_WORD, line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), again, len(repeated)


def test_text_statistics_equal_plain_counts(spark):
    chosen = random.Random(5)
    pieces = ["a", "b", "c#", "é", "🎉", "|<x>|", " ", " ", "\n", "\n", "\t", "\x0b", "\xa0", "\r\n", "same line\n", "one two three four five "]
    texts = ["".join(chosen.choice(pieces) for _ in range(chosen.randint(0, 90))) for _ in range(150)] + [None, "", "\n\n"]
    rows = [(i, text, "en", "web") for i, text in enumerate(texts)]
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(judged) == len(texts)
    for r in judged:
        wanted = _statistics(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == wanted, texts[r.doc_id]
        assert r.base_failed == (wanted[0] < 10 or 100 * wanted[4] > 20 * wanted[0])
        assert not (r.base_failed and r.kept)


def _fixed_patterns(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of assigned values of 8 or more characters, access ids of 16 and hexadecimal runs of 32."""
    name = "|".join("".join(f"[{c}{c.upper()}]" for c in word) for word in ("password", "passwd", "secret", "token"))
    assign = rf"""(?:{name}|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text or "") if len(m[1]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
    return sorted(found)


def test_fixed_credential_patterns_equal_plain_search(spark):
    chosen = random.Random(6)
    pieces = ["password", "Passwd", "toKen", "\u017fecret", "to\u212aen", "API_KEY", "apikey", "secret", "=", ":", " ", '"', "'", "\n", "é", "🎉",
              "short", "longer-value", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "0123456789abcdef", "ff", "Bearer "]
    texts = ["".join(chosen.choice(pieces) for _ in range(chosen.randint(0, 40))) for _ in range(1500)] + [None, ""]
    scanned = secret_scan.scan_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(scanned) == len(texts)
    for r in scanned:
        wanted = _fixed_patterns(texts[r.doc_id])
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(kind == k for _, kind, _ in wanted) for k in range(3)), texts[r.doc_id]
        spelled = [f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in wanted]
        assert r.base_sha256 == hashlib.sha256(",".join(spelled).encode()).hexdigest(), texts[r.doc_id]
        assert set(spelled) <= set(r.spans.split(",")) or not spelled
    assert sum(r.n_assign > 0 for r in scanned) > 50 and any(r.n_access for r in scanned) and any(r.n_hex for r in scanned)
