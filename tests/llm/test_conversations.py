"""Conversation repair against a search through all edits."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from airpair.llm.conversations import repair_edits, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, conv string, edit string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def by_hand(turns):
    """(blank, duplicate, truncated, illegal, cost, audit, repaired lines) of one conversation, in order."""
    faults, seen = [], set()
    for role, text in turns:
        end = (text or "").rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("b" if not end else "d" if (role, text) in seen else "" if end in ".!?" else "t")
        seen.add((role, text))

    @lru_cache(maxsize=None)
    def best(i, state, inserts=0):
        """(cost, edits, repaired) from turn i on."""
        ways = []
        if i == len(turns) and state in ("", "a"):
            ways.append((0, "", ()))
        if inserts < 3:
            c, e, r = best(i, NEXT[state], inserts + 1)
            ways.append((c + 3, "I" + e, (("user:" if NEXT[state] == "u" else "assistant:"), *r)))
        if i < len(turns):
            (role, text), fault = turns[i], faults[i]
            c, e, r = best(i + 1, state)
            ways.append((c + 4, "D" + e, r))
            if fault not in ("b", "d"):
                more, initial = 3 * (fault == "t"), (role or "")[:1]
                if initial == NEXT[state] or (initial == "s" and state == ""):
                    c, e, r = best(i + 1, initial)
                    ways.append((c + more, "K" + e, (f"{role}:{text}", *r)))
                c, e, r = best(i + 1, NEXT[state])
                ways.append((c + 3 + more, "R" + e, (f"{'user' if NEXT[state] == 'u' else 'assistant'}:{text}", *r)))
        return min(ways) if ways else (10 ** 9, "", ())

    cost, audit, lines = best(0, "")
    initials = [(r or "")[:1] for r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, "\n".join(lines)


@pytest.fixture(scope="module")
def made():
    """Made-up chat turns with odd roles, gaps and faults, one turn per number."""
    pick, rows = random.Random(3), []
    for conv in range(150):
        turn = None if conv % 5 == 0 else conv % 3
        for _ in range(pick.randrange(1, 400 if conv == 149 else 9)):
            role = pick.choice(("user", "assistant", "user", "assistant", "system", "tool", "", None))
            text = pick.choice((f"Line {pick.randrange(10 ** 6)}.", f"Why {pick.randrange(10 ** 6)}? \n", "Same.", "", " \t", None, f"Cut {pick.randrange(99)}"))
            rows.append((conv, turn, role, text, "x", "y"))
            turn = (turn or 0) + pick.choice((1, 1, 1, 3))
    return rows


@pytest.mark.parametrize("chunk_turns", [1, 7, 50_000])
def test_repairs_are_the_cheapest_and_first(spark, made, chunk_turns):
    edits = repair_edits(spark.createDataFrame(made, SCHEMA).repartition(5), chunk_turns=chunk_turns)
    got = {r.conv_id: r for r in repair_report(edits).collect()}
    assert len(got) == 150
    for conv, r in got.items():
        own = [m for m in made if m[0] == conv]
        *expected, lines = by_hand([(m[2], m[3]) for m in own])
        numbers = {m[1] for m in own} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        assert tuple(r)[1:] == (gaps, *expected, hashlib.sha256(lines.encode()).hexdigest()), conv


def test_edits_hold_the_repaired_turns(spark):
    made = [(1, 1, "assistant", "Hello.", "", ""), (1, 2, "user", "And", "", ""), (1, 2, "user", "And", "", ""), (1, 4, "assistant", "", "", "")]
    got = repair_edits(spark.createDataFrame(made, SCHEMA)).collect()
    assert [(r.turn, r.edit, r.role, r.text, r.fault) for r in got] == [
        (None, "I", "user", "", None), (1, "K", "assistant", "Hello.", "none"), (2, "D", None, None, "truncated"),
        (2, "D", None, None, "duplicate"), (4, "D", None, None, "blank")]


def test_no_turns_and_text_keys(spark):
    assert repair_report(repair_edits(spark.createDataFrame([], SCHEMA))).count() == 0
    named = spark.createDataFrame([(1, 0, "user", "Hi.", None, ""), (1, 0, "user", "Hi.", None, ""), (2, 0, "user", "Hi.", "a", "")], SCHEMA)
    got = repair_report(repair_edits(named, conversation="conv")).orderBy(F.col("conv").asc_nulls_first()).collect()
    assert [(r.conv, r.duplicate, r.audit) for r in got] == [(None, 1, "KDI"), ("a", 0, "KI")]
