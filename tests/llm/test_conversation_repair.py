"""Conversation repair against a search through all edits; the conversations are made up."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

import pytest

from bundleflow.llm import conversation_repair as cr

SCHEMA = "conv_id int, turn long, role string, text string, digest int, findings string, later string"


def searched_repair(turns: list[tuple[str, str, str | None]]) -> tuple[int, str, str]:
    """Cost, edits and repaired turns of the cheapest repair, by uniform-cost search over whole edit sequences."""
    queue, seen = [(0, "", 0, ())], set()
    while queue:
        cost, edits, at, made = heapq.heappop(queue)
        roles = "".join(role[:1] or "?" for role, _ in made)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, "\n".join(f"{role}:{text}" for role, text in made)
        if (at, roles[-1:]) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((at, roles[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, edits + "I", at, (*made, (role, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, made))
            if fault not in ("blank", "duplicate"):
                late = 5 * (fault == "truncated")
                heapq.heappush(queue, (cost + late, edits + "K", at + 1, (*made, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + late + 1, edits + "R", at + 1, (*made, (new, text))))
    raise AssertionError


def plain_row(conv_id, rows: list[tuple]) -> tuple:
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).digest()))
    judged, seen = [], set()
    for _, role, text in rows:
        shown = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else None if shown[-1] in ".!?" else "truncated"
        seen.add((role, text))
        judged.append((role, text, fault))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [sum(f == kind for _, _, f in judged) for kind in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(judged))
    cost, edits, repaired = searched_repair(judged)
    return conv_id, gaps, *faults, illegal, cost, edits, hashlib.sha256(repaired.encode()).hexdigest()


def made_up(seed: int, most: int) -> list[tuple]:
    chance = random.Random(seed)
    rows = []
    for turn in range(chance.randint(1, most)):
        role = chance.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
        text = chance.choice(["Yes.", "No!\n", "Why?", "It breaks", f"Made up {turn}.", f"Cut {turn}", " \t", "", None, "漢字。", "É."])
        rows.append((chance.choice([turn, turn, turn, turn + 3, None]), role, text))
    return rows


def test_repairs_equal_those_of_an_exhaustive_search(spark):
    conversations = {i if i else None: made_up(i, 9) for i in range(300)}
    conversations[7] = conversations[7] * 2
    rows = [(conv_id, *row, 1, "x", None) for conv_id, turns in conversations.items() for row in turns]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    expected = spark.createDataFrame([(5,), (1000,), (1000,), (None,)], "conv_id int")
    got = {row.conv_id: tuple(row) for row in cr.repair_conversations(turns, expected).collect()}
    want = {conv_id: plain_row(conv_id, turns) for conv_id, turns in conversations.items()}
    want[1000] = (1000, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert {k: (got[k], want[k]) for k in want if got.get(k) != want[k]} == {}


@pytest.mark.parametrize("length", [0, 1, 2, 3, 10, 63, 64, 65])
def test_blocks_do_not_change_the_edits(length, monkeypatch):
    codes = bytes(random.Random(length).choice([1, 2, 3, 0, 2 | cr.BROKEN, 3 | cr.MUST_GO, 3 | cr.BROKEN]) for _ in range(length))
    by_blocks = cr.cheapest_edits(codes)
    monkeypatch.setattr(cr.math, "isqrt", lambda n: n)
    assert cr.cheapest_edits(codes) == by_blocks


def test_one_very_long_conversation_and_none(spark):
    turns = spark.range(60_000).selectExpr("1 conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
    row = cr.repair_conversations(turns).first()
    assert (row.cost, row.gaps, row.audit) == (0, 0, "K" * 60_000)
    assert cr.repair_conversations(turns.limit(0)).collect() == []
