"""Repair damaged conversations with the cheapest edits that make their roles alternate again.

A sound conversation may open with a system turn, then user and assistant take turns, and the assistant has the last
word. Turns without text and repeated turns must go; turns that break off may stay at a price. Among the cheapest
repairs the one whose edits read first in ASCII order is taken, so the result is always the same.

The edits of a conversation are found by dynamic programming over its turns, from the last to the first. The costs of
each state are stored only at every so many turns, about the square root of their number, and recomputed block by block
while the edits are written from the first turn on. Two passes stream each conversation in order: the first over one
small code per turn, the second over the texts, so that memory never holds the texts of a conversation.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bundleflow.session import ship_package

WHITE = "\x20\x09\x0a\x0b\x0c\x0d"

#: The last role so far: none, system, user or assistant. A conversation may end after none or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that a new or renamed turn must have after each state.
WANTED = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

DELETE, INSERT, KEEP, RENAME = "DIKR"
DELETE_COST, INSERT_COST, RENAME_COST, BROKEN_COST = 2, 5, 1, 5

#: Flags in the code of a turn, beside the state that its role leads to (0 for other roles).
MUST_GO, BROKEN = 4, 8

Costs = tuple[int, int, int, int]


def _with_inserts(costs: list[int]) -> Costs:
    """The costs of each state when turns may also be inserted before going on."""
    user = min(costs[USER], INSERT_COST + costs[ASSISTANT])
    assistant = min(costs[ASSISTANT], INSERT_COST + costs[USER])
    return min(costs[START], INSERT_COST + user), min(costs[SYSTEM], INSERT_COST + user), user, assistant


#: Costs after the last turn: only inserts can complete what may not end there.
END = _with_inserts([0, 10**9, 10**9, 0])


def edits_of(code: int, state: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a turn in a state: edit, cost and next state, in ASCII order of the edits."""
    yield DELETE, DELETE_COST, state
    if not code & MUST_GO:
        price, role = BROKEN_COST if code & BROKEN else 0, code & 3
        if role == WANTED[state] or (role, state) == (SYSTEM, START):
            yield KEEP, price, role
        yield RENAME, price + RENAME_COST, WANTED[state]


@lru_cache(maxsize=None)
def _relative_costs(code: int, ahead: Costs) -> Costs:
    return _with_inserts([min(cost + ahead[after] for _, cost, after in edits_of(code, state)) for state in range(4)])


def costs_before(code: int, ahead: Costs) -> Costs:
    """The least cost from each state on, before a turn, given that after it.

    Costs of different states never differ by much, so their differences recur and are looked up.
    """
    least = min(ahead)
    return tuple(cost + least for cost in _relative_costs(code, tuple(cost - least for cost in ahead)))


def cheapest_edits(codes: bytes | bytearray) -> tuple[int, str]:
    """The cost of the cheapest repair of the turns with these codes, and its edits, the first in ASCII order."""
    block = math.isqrt(len(codes)) + 1
    costs, stored = END, {}
    for at in range(len(codes), 0, -1):
        if at % block == 0 or at == len(codes):
            stored[at] = costs
        costs = costs_before(codes[at - 1], costs)
    total, state, out = costs[START], START, []
    for first in range(0, len(codes), block):
        last = min(first + block, len(codes))
        inner = [stored[last]]
        for at in range(last - 1, first - 1, -1):
            inner.append(costs_before(codes[at], inner[-1]))
        for at in range(first, last):
            after, before = inner[last - at - 1], inner[last - at]
            while True:
                options = {edit: to for edit, cost, to in edits_of(codes[at], state) if cost + after[to] == before[state]}
                if INSERT_COST + before[WANTED[state]] == before[state]:
                    options[INSERT] = WANTED[state]
                edit = min(options)
                out.append(edit)
                state = options[edit]
                if edit != INSERT:
                    break
    while END[state]:
        out.append(INSERT)
        state = WANTED[state]
    return total, "".join(out)


def repaired_turns(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The role and text of every turn after the edits."""
    state = START
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        state = INITIALS[role[0]] if edit == KEEP else WANTED[state]
        yield role if edit == KEEP else NAMES[state], text


FINDINGS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """The rows of each conversation, whose id comes first, from batches sorted by it."""
    rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns), strict=True) for batch in batches)
    return groupby(rows, key=lambda row: row[0])


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema, strict=True)], schema=schema)


def _examined(turns: Iterator[tuple]) -> tuple:
    """Findings and edits of one conversation from its rows id, turn, role initial, blank, repeated, broken, in order."""
    codes, counts, illegal, before = bytearray(), [0, 0, 0], 0, None
    lowest = highest = None
    distinct = 0
    for _, turn, initial, *faults in turns:
        if turn is not None and turn != highest:
            lowest, highest, distinct = turn if lowest is None else lowest, turn, distinct + 1
        fault = next((i for i, found in enumerate(faults) if found), None)
        if fault is not None:
            counts[fault] += 1
        codes.append(INITIALS.get(initial, 0) | (0 if fault is None else BROKEN if fault == 2 else MUST_GO))
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
    gaps = highest - lowest + 1 - distinct if distinct else 0
    cost, edits = cheapest_edits(codes)
    return gaps, *counts, illegal, cost, edits


def _order(*more: str) -> list[Column]:
    return [F.col("conv_id"), *map(F.col, more), F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def repair_conversations(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Examine and repair every conversation of ``turns`` (``conv_id``, a whole number ``turn``, ``role``, ``text``).

    Returns per conversation: gaps, the turn numbers missing between the lowest and the highest; blank, duplicate and
    truncated, the turns whose first fault is to have no text, to repeat an earlier one, or not to end with ``.``,
    ``!`` or ``?``; illegal, the neighbours whose roles may not follow each other; cost and ``audit``, the cheapest
    edits, one letter each (Delete, Insert, Keep, Rename the role); and ``repaired_sha256``, a hash of the repaired
    turns as ``role:text``, joined by line feeds.

    Turns are taken by number, those without one first; turns that share a number by role and a hash of their text.
    A NULL role or text is empty, and NULL ids are one conversation. Conversations named by ``expected`` (``conv_id``)
    that have no turns get a row with zeros and no edits. Other columns are ignored. Each conversation is one task's
    work, since its hash runs through it in order, but a third of all turns in one conversation need no more memory
    than a byte or two a turn.
    """
    ship_package(turns.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
        F.unhex(F.sha2(F.encode(text, "UTF-8"), 256)).alias("digest"),
    )
    visible = F.rtrim(F.col("text"), F.lit(WHITE))
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    faults = rows.select(
        "conv_id", "turn", "role", "digest", (visible == "").alias("blank"),
        (~F.substring(visible, -1, 1).isin(".", "!", "?")).alias("broken"),
    ).withColumn("repeated", F.row_number().over(copies) > 1)
    kind = rows.schema["conv_id"].dataType.simpleString()
    fields = f"conv_id {kind}, {', '.join(f'{name} long' for name in FINDINGS)}, audit string"

    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            schema = pa.schema([first.schema.field(0), *[(name, pa.int64()) for name in FINDINGS], ("audit", pa.string())])
            found = ((conv_id, *_examined(turns)) for conv_id, turns in _conversations(chain([first], batches)))
            yield from _batches(found, schema)

    ordered = faults.repartition("conv_id").sortWithinPartitions(*_order(), "repeated")
    examined = ordered.select("conv_id", "turn", F.substring("role", 1, 1), "blank", "repeated", "broken").mapInArrow(examine, fields)
    if expected is not None:
        silent = expected.select("conv_id").distinct().join(
            rows.select(F.col("conv_id").alias("_known")).distinct(), F.col("conv_id").eqNullSafe(F.col("_known")), "left_anti"
        )
        examined = examined.unionByName(silent.select("conv_id", *[F.lit(0).cast("long").alias(f) for f in FINDINGS], F.lit("").alias("audit")))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            names = [*FINDINGS, "audit", "repaired_sha256"]
            schema = pa.schema([first.schema.field(0), *[(n, pa.int64() if n in FINDINGS else pa.string()) for n in names]])
            yield from _batches(map(_spelled, _conversations(chain([first], batches))), schema)

    # The findings of a conversation come before its turns, so that edits are applied as the texts pass by.
    findings = examined.select("conv_id", F.struct(*FINDINGS, "audit").alias("findings"))
    both = findings.unionByName(rows, allowMissingColumns=True).withColumn("later", F.col("findings").isNull())
    both = both.repartition("conv_id").sortWithinPartitions(*_order("later")).select("conv_id", "findings", "role", "text")
    return both.mapInArrow(spell, f"{fields}, repaired_sha256 string")


def _spelled(conversation: tuple[object, Iterator[tuple]]) -> tuple:
    """The findings of a conversation with the hash of its repaired turns."""
    conv_id, rows = conversation
    findings = next(rows)[1]
    digest, between = hashlib.sha256(), ""
    for role, text in repaired_turns(findings["audit"], ((role, text) for _, _, role, text in rows)):
        digest.update(f"{between}{role}:{text}".encode())
        between = "\n"
    return conv_id, *findings.values(), digest.hexdigest()
