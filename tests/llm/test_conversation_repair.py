"""Conversation repair against a search over all audits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from marketlens.llm import conversation_repair as repair

TURNS = "conv_id long, turn long, role string, text string, audit string"
ASKED = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(turns: list[tuple[int, str]]) -> tuple[int, str]:
    """The least (cost, audit) for turns given as fault and initial, kept for each last role."""

    def insert(best: dict) -> dict:
        for _ in range(3):
            for last, (cost, audit) in list(best.items()):
                new = (cost + 5, audit + "I")
                best[ASKED[last]] = min(best.get(ASKED[last], new), new)
        return best

    best = insert({"": (0, "")})
    for fault, initial in turns:
        after: dict = {}
        for last, (cost, audit) in best.items():
            ways = [(last, cost + 2, "D")]
            if fault < 2:
                ways.append((ASKED[last], cost + 1 + 5 * fault, "R"))
                if initial == ASKED[last] or (initial == "s" and last == ""):
                    ways.append((initial, cost + 5 * fault, "K"))
            for role, total, edit in ways:
                new = (total, audit + edit)
                after[role] = min(after.get(role, new), new)
        best = insert(after)
    return min(found for last, found in best.items() if last in ("", "a"))


@pytest.mark.parametrize("piece", [3, 7, 1 << 16])
def test_cheapest_edits_match_the_search(piece, monkeypatch):
    monkeypatch.setattr(repair, "PIECE", piece)
    rng = random.Random(piece)
    made = [[(rng.choice([0, 0, 0, 1, 2, 3]), rng.choice("suuaaa?")) for _ in range(rng.randint(1, 40))] for _ in range(300)]
    arrays = [(np.array([f for f, _ in turns]), np.array(["sua?".index(i) for _, i in turns])) for turns in made]
    assert list(zip(*repair.cheapest_edits(arrays))) == [cheapest(turns) for turns in made]


def repaired(spark, rows):
    ordered = repair.order_turns(spark.createDataFrame(rows, TURNS).repartition(3))
    plans = repair.plan_repairs(ordered).checkpoint()
    turns = defaultdict(list)
    for r in repair.repaired_turns(ordered, plans).orderBy("conv_id", "position").collect():
        turns[r.conv_id].append((r.role, r.text))
    digests = {r.conv_id: r.sha256 for r in repair.repaired_digests(ordered, plans).collect()}
    for key, found in turns.items():
        assert digests[key] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in found).encode()).hexdigest()
    assert set(digests) == set(turns)
    return {r.conv_id: r for r in plans.collect()}, turns


def test_each_fault_and_its_repair(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "assistant", "Two."),
        (3, 1, "user", "Hi."), (3, 2, "user", "Fine."),
        (4, 1, "user", " \t\n"), (4, 2, None, None),
        (5, None, "user", "First."), (5, 7, "assistant", "no end"),
        (None, 1, "tool", "Data."), (None, 2, "assistant", "So."),
    ]
    plans, turns = repaired(spark, [(*r, "clash") for r in rows])
    assert tuple(plans[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK")
    assert tuple(plans[2])[1:] == (2, 0, 1, 0, 1, 2, "DKK") or tuple(plans[2])[1:] == (2, 0, 1, 0, 1, 2, "KDK")
    assert turns[2] == [("user", "One?"), ("assistant", "Two.")]
    assert (plans[3].cost, plans[3].audit, turns[3]) == (1, "KR", [("user", "Hi."), ("assistant", "Fine.")])
    assert (plans[4].blank, plans[4].cost, plans[4].audit) == (2, 4, "DD") and 4 not in turns
    assert (plans[5].gaps, plans[5].truncated, plans[5].cost, plans[5].audit) == (0, 1, 4, "DD")
    assert turns[None] == [("user", "Data."), ("assistant", "So.")]


def test_long_conversation_and_no_turns(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.", None) for i in range(5000)]
    plans, turns = repaired(spark, rows)
    assert plans[1].audit == "K" * 5000 and len(turns[1]) == 5000
    assert repaired(spark, []) == ({}, {})
