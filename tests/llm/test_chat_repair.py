"""Conversation repair against all possible edits.  All turns are made up for the tests."""

import itertools
import random
import re

import pytest

from tradeflow.llm.chat_repair import CUT, GONE, WHOLE, cheapest_edits, repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost long, audit string"


def all_repairs(turns):
    """Every (cost, edits) that leaves roles in order, with up to three insertions in a row."""
    insertions = [("I" * n, 3 * n, roles) for n in range(4) for roles in map("".join, itertools.product("ua", repeat=n))]

    def edits(initial, state):
        yield "D", 4, ""
        if state != GONE:
            extra = 3 if state == CUT else 0
            yield "K", extra, initial
            yield from (("R", 3 + extra, role) for role in "ua")

    steps = [insertions]
    for initial, state in zip(turns[::2], turns[1::2]):
        steps += [list(edits(initial, state)), insertions]
    for path in itertools.product(*steps):
        if re.fullmatch("(s?(ua)+)?", "".join(roles for _, _, roles in path)):
            yield sum(cost for _, cost, _ in path), "".join(letters for letters, _, _ in path)


@pytest.mark.parametrize("size", [0, 1, 2])
def test_edits_are_the_first_of_the_cheapest(size):
    kinds = ["".join(kind) for kind in itertools.product("sua-", (WHOLE, CUT, GONE))]
    for turns in map("".join, itertools.product(kinds, repeat=size)):
        assert cheapest_edits(turns)[:2] == min(all_repairs(turns)), turns


def shortest(turns):
    """The same by going through the turns backwards with every remaining (cost, edits)."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, ""), "a": (0, "")}
    for step in range(len(turns) // 2, -1, -1):
        if step < len(turns) // 2:
            initial, state = turns[2 * step : 2 * step + 2]
            extra, after, best = 3 * (state == CUT), best, {}
            for last, new in follow.items():
                ways = [(after[last][0] + 4, "D" + after[last][1])]
                if state != GONE:
                    ways += [(after[r][0] + extra, "K" + after[r][1]) for r in new if r == initial]
                    ways += [(after[r][0] + extra + 3, "R" + after[r][1]) for r in new if r != "s"]
                best[last] = min(ways)
        for _ in range(3):
            for last, new in follow.items():
                if new[-1] in best:
                    cost, edits = best[new[-1]]
                    best[last] = min(best.get(last, (10**9, "")), (cost + 3, "I" + edits))
    return best[""]


def test_long_conversations():
    chance = random.Random(3)
    for size in (3, 10, 60, 2000):
        for _ in range(5):
            turns = "".join(chance.choice("suuaa-") + chance.choice(WHOLE * 5 + CUT + GONE) for _ in range(size))
            assert cheapest_edits(turns)[:2] == shortest(turns)


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 1, "user", "Hello."), (1, 4, "assistant", "Hello! "),
        (2, 3, "assistant", "No end"), (2, None, "user", "A question?"),
        (3, 0, None, "Who?"), (3, 1, "assistant", None), (3, 2, "assistant", " \t\n"), (3, 3, "assistant", "Me."),
        (4, None, "user", ""), (None, 5, "assistant", "Lost."),
    ]
    frame = spark.createDataFrame([(*row, 0, "x") for row in rows], SCHEMA)
    found = {row["conv_id"]: row for row in repaired_conversations(frame).collect()}
    columns = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert {conv_id: tuple(row[c] for c in columns) for conv_id, row in found.items()} == {
        1: (2, 0, 1, 0, 1, 4, "KKDK"),
        2: (0, 0, 0, 1, 0, 3, "KK"),
        3: (0, 2, 0, 0, 3, 11, "RDDK"),
        4: (0, 1, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 0, 0, 3, "IK"),
    }
    assert [tuple(turn) for turn in found[3]["turns"]] == [("user", "Who?"), ("assistant", "Me.")]
    assert [tuple(turn) for turn in found[None]["turns"]] == [("user", ""), ("assistant", "Lost.")]
    assert found[4]["turns"] == [] and found[1]["turns"][2]["text"] == "Hello! "
    assert repaired_conversations(frame.limit(0)).count() == 0
