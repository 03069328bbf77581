"""Conversation repair against an exhaustive search.  All chat turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from repolake.llm.conversations import INITIALS, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def brute(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Least (cost, edits) over all edits, by relaxing whole strings; turns are (initial, fault)."""
    best = {(0, ""): (0, "")}
    goals = []
    frontier = dict(best)
    while frontier:
        grown = {}
        for (read, roles), (cost, edits) in frontier.items():
            steps = [(read, roles + r, 3, "I") for r in "ua"]
            if read < len(turns):
                initial, fault = turns[read]
                steps.append((read + 1, roles, 4, "D"))
                if fault not in ("blank", "duplicate"):
                    extra = 3 * (fault == "truncated")
                    steps += [(read + 1, roles + initial, extra, "K"), *((read + 1, roles + r, 3 + extra, "R") for r in "ua")]
            for at, made, more, letter in steps:
                found = (cost + more, edits + letter)
                if found[0] <= 4 * len(turns) and re.fullmatch("s?(ua)*u?", made) and found < best.get((at, made), (99, "")):
                    best[at, made] = grown[at, made] = found
        frontier = grown
    goals = [found for (read, roles), found in best.items() if read == len(turns) and re.fullmatch("(s?(ua)+)?", roles)]
    return min(goals)


def coded(turns: list[tuple[str, str]]) -> bytes:
    faults = ["", "truncated", "duplicate", "blank"]
    return bytes(INITIALS.index(initial) + 4 * faults.index(fault) for initial, fault in turns)


def test_cheapest_edits_match_exhaustive_search():
    kinds = list(itertools.product("sua?", ["", "truncated", "duplicate", "blank"]))
    draw = random.Random(1)
    cases = [list(case) for n in range(3) for case in itertools.product(kinds, repeat=n)]
    cases += [[draw.choice(kinds[:12] if draw.random() < .3 else kinds[::4]) for _ in range(draw.randint(3, 6))] for _ in range(250)]
    for case in cases:
        assert cheapest_edits(coded(case)) == brute(case), case


def test_long_conversation():
    cost, edits = cheapest_edits(coded([("u", ""), ("a", "")] * 5000 + [("u", "truncated")]))
    assert (cost, edits) == (4, "K" * 10000 + "D")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def repaired(spark):
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "assistant", "Yes!\n"), (1, 4, "user", " \t"),
            (2, None, "assistant", "Late?"), (2, 5, None, None),
            (3, 1, "system", "Be kind."), (3, 2, "user", "Why"), (3, 3, "assistant", "So."),
            (None, 1, "user", "Alone."), (4, 7, "", ""), (4, None, "user", "é" * 200_000 + ".")]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS found", "1 AS code", "2 AS digest")
    return {row[0]: row[1:] for row in repair_conversations(frame).collect()}


def test_faults_and_repairs(repaired):
    assert repaired[1] == (2, 1, 1, 0, 1, 8, "KDKD", sha("user:Hi.\nassistant:Yes!\n"))
    assert repaired[3] == (0, 0, 0, 1, 0, 3, "KKK", sha("system:Be kind.\nuser:Why\nassistant:So."))


def test_nulls_and_long_texts(repaired):
    assert repaired[2] == (0, 1, 0, 0, 1, 7, "IKD", sha("user:\nassistant:Late?"))
    assert repaired[None] == (0, 0, 0, 0, 0, 3, "KI", sha("user:Alone.\nassistant:"))
    assert repaired[4] == (0, 1, 0, 0, 1, 7, "KDI", sha("user:" + "é" * 200_000 + ".\nassistant:"))


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
