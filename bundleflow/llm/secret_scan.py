"""Find credentials in text: fixed token shapes, and values too hard to guess in credential contexts.

Fixed patterns find assignments to well-known names, access key ids and long hexadecimal strings.
Beyond them, the value next to any credential-like name is judged by how many guesses an attacker
would need: dynamic programming finds the cheapest way to cut the value into common words, dates,
repeats, keyboard or alphabet walks and brute-force characters. Costly values are secrets, whatever
their shape; a placeholder such as "password" or "12345678" is not.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundleflow.session import ship_package

KINDS = ("assign", "access", "hex", "guess")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "key", "credential", "auth", "bearer", "basic")
#: A credential-like name and ``:`` or ``=``, or an authentication scheme and a space, or both, before a value.
#: A scheme alone also starts prose ("basic understanding"), so what follows it must be no plain word and no name.
CONTEXT = re.compile(
    r"""(?<![A-Za-z])(?:(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|bearer|auth(?:orization)?"""
    r"""|(?:api|access|private|secret|signing|client)[_-]?(?:key|secret|token))["']?\x20*[:=]\x20*["']?(?:(?:bearer|basic|token)\x20+)?"""
    r"""|(?:bearer|basic|token)\x20+["']?(?!(?-i:[A-Z]?[a-z]+(?:[-'/][A-Z]?[a-z]+)*)[^\w\s]*(?:\s|\Z))(?![\w-]+["']?(?::|=[^=\s"'<>,;])))"""
    r"""([^\s"'<>,;]{8,})""",
    re.I | re.A,
)

#: Frequent words of chosen passwords and placeholders, most frequent first.
COMMON = (
    "password pass admin root user test example secret token changeme default dragon monkey love welcome master "
    "login hello letmein princess sunshine shadow football baseball superman batman summer winter spring autumn "
    "server client public private access key api my your the and for none null true false xxx redacted placeholder"
).split()
RANK = {word: math.log10(i + 2) for i, word in enumerate(COMMON)}
LONGEST = max(map(len, COMMON))
WALKS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz", "01234567890")
NEXT = {pair for row in WALKS for r in (row, row[::-1]) for pair in zip(r, r[1:], strict=False)}
DATE = re.compile(r"(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")
WORDLIKE = re.compile(r"[A-Z]?[a-z]{3,}")


def _character_cost(c: str) -> float:
    return math.log10(10 if c.isdigit() else 26 if c.isalpha() else 33)


def guess_cost(value: str) -> float:
    """Decimal logarithm of the guesses needed for ``value``, over its cheapest segmentation.

    Spans and their guesses: a common word by its rank, doubled when capitals vary; a date among a
    century's days; a character repeated n times, n times the character; a keyboard or alphabet walk
    by start and length; letters that read like a word, at the information rate of prose; any single
    character by the size of its class. Time is linear in the length of the value.
    """
    n, low = len(value), value.lower()
    if len(low) != n:  # a few characters change length in lower case
        low = value
    best = [0.0] + [math.inf] * n
    dates = {m.start(): m.end() for m in DATE.finditer(value)}
    wordlike = {i for m in WORDLIKE.finditer(value) for i in range(m.start(), m.end())}
    run = walk = 0  # ends of the repeat and the walk that hold position i
    for i in range(n):
        here = best[i]

        def offer(end: int, cost: float, here: float = here) -> None:
            if here + cost < best[end]:
                best[end] = here + cost

        offer(i + 1, 0.6 if i in wordlike else _character_cost(value[i]))
        for end in range(i + 3, min(i + LONGEST, n) + 1):
            if (word := low[i:end]) in RANK:
                offer(end, RANK[word] + (0 if value[i:end] == word else 0.3))
        if i in dates:
            offer(dates[i], math.log10(36500))
        if i >= run:
            run = i + 1
            while run < n and value[run] == value[i]:
                run += 1
            if run - i >= 3:
                offer(run, _character_cost(value[i]) + math.log10(run - i))
        if i >= walk - 1:
            walk = i + 1
            while walk < n and (low[walk - 1], low[walk]) in NEXT:
                walk += 1
            if walk - i >= 3:
                offer(walk, math.log10(47 * 2 * (walk - i)))
    return best[n]


def find_secrets(text: str | None, guesses: float = 10.0) -> list[tuple[int, int, int, int]]:
    """Secrets of ``text`` as (start, kind, end, value start), in order; kinds index KINDS.

    Offsets count code points, ends are exclusive. Matches of one kind never overlap. ``guesses`` is the
    decimal logarithm from which a value in a credential context is a secret.
    """
    if not text:
        return []
    found = []
    low = text.lower()
    if any(name in low for name in NAMES):
        found += [(m.start(), 0, m.end(), m.start(1)) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    if any(word in low for word in CONTEXT_WORDS):
        known = {(f[3], f[2]) for f in found}
        found += [
            (m.start(), 3, m.end(), m.start(1))
            for m in CONTEXT.finditer(text)
            if (m.start(1), m.end()) not in known and guess_cost(m[1]) >= guesses
        ]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(found)


def _spell(spans: list[tuple[int, int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{start}:{end}" for start, k, end, _ in spans)


def redact(text: str | None, mask: str = "[secret]") -> str | None:
    """``text`` with the value of every secret replaced by ``mask``; overlapping values become one."""
    out, at = [], 0
    for start, end in sorted((value, end) for _, _, end, value in find_secrets(text)):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def scan_documents(documents: DataFrame) -> DataFrame:
    """Secrets of every row of ``documents`` (doc_id, text).

    Returns ``doc_id``, counts ``n_assign``, ``n_access``, ``n_hex`` and ``n_guess``, ``base_sha256`` (of the
    fixed-pattern spans as ``kind:start:end``, comma-joined) and ``spans`` (all spans, spelled likewise). NULL
    and empty texts have none; repeated rows are scanned alike; other columns are ignored.
    """
    ship_package(documents.sparkSession)
    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(t) for t in batch.column(1).to_pylist()]
            counts = [[sum(s[1] == k for s in spans) for spans in found] for k in range(4)]
            base = [_spell([s for s in spans if s[1] < 3]) for spans in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    *[pa.array(c, pa.int64()) for c in counts],
                    pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base], pa.string()),
                    pa.array([_spell(spans) for spans in found], pa.string()),
                ],
                ["doc_id", "n_assign", "n_access", "n_hex", "n_guess", "base_sha256", "spans"],
            )

    return rows.mapInArrow(
        scan,
        f"doc_id {kind}, n_assign long, n_access long, n_hex long, n_guess long, base_sha256 string, spans string",
    )


def redact_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with the secrets in ``text`` masked; all columns and rows stay, NULL texts too."""
    ship_package(documents.sparkSession)
    masked = F.pandas_udf(lambda texts: texts.map(redact), "string")
    return documents.withColumn("text", masked("text"))
