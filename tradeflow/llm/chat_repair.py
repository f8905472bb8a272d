"""The cheapest repair that makes a conversation's turns alternate.

A repaired conversation has an optional system turn, then pairs of a user and an
assistant turn, or no turns at all.  Turns can be kept, given another role, deleted
and inserted, each at a whole-number cost.  Repairs are paths through a lattice: a
node says how many turns have been dealt with and which role came last.

The cheapest path is found by an auction.  Every node has a price, which never
exceeds what the rest of the way costs.  A path extends along an arc whose cost is
just the difference of two prices; where there is none, the price of its end rises
to the cheapest way on, and the path contracts by one node.  Once all prices have
settled they are the exact costs, so every arc that is tight lies on a cheapest
path, and the first such arc by letter gives the first of all cheapest repairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
"""What edits cost, and what it costs to leave a truncated text in."""

ROLES = {"s": "system", "u": "user", "a": "assistant"}
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
"""The roles that may come next, by initials; an assistant's turn or nothing comes last."""

WHOLE, CUT, GONE = "wcg"
"""What is known of a turn's text: complete, truncated, or to be deleted."""

SPACE = " \t\n\v\f\r"

OUTPUT_CHARACTERS = 1 << 22

_RESULT = pa.schema(
    [("conv_id", pa.int64())]
    + [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string())]
    + [("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """Find the faults of each conversation and repair it at the least cost.

    ``conversations`` has the columns conv_id, turn, role and text; others are
    ignored.  Turns are taken in order of ``turn``, nulls first, then of role and
    text.  A null role or text counts as empty, and the rows without a ``conv_id``
    as one conversation.

    A turn has at most one of three faults: it is ``blank``, a ``duplicate`` of an
    earlier turn's role and text, or ``truncated``, not ending in one of ``.!?``.
    The first two must be deleted.  ``gaps`` counts the missing turn numbers, and
    ``illegal`` the neighbours whose roles don't alternate.  ``audit`` has a letter
    per edit: D delete, I insert, K keep, R another role.  Of repairs that cost the
    same it is the first in alphabetical order.

    Returns one row per conversation, with the repaired ``turns``.  All turns of one
    conversation are in memory together, and no more than that.
    """
    return (
        conversations.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(
            _repaired,
            "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
            "cost long, audit string, turns array<struct<role: string, text: string>>",
        )
    )


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    done, characters = [], 0
    for conv_id, turns in groupby(rows, key=itemgetter(0)):
        row = _repair([(turn, role or "", text or "") for _, turn, role, text in turns])
        done.append({"conv_id": conv_id} | row)
        characters += 100 + sum(len(turn["text"]) for turn in row["turns"])
        if characters > OUTPUT_CHARACTERS:
            yield pa.RecordBatch.from_pylist(done, _RESULT)
            done, characters = [], 0
    yield pa.RecordBatch.from_pylist(done, _RESULT)


def _repair(turns: list[tuple[int | None, str, str]]) -> dict:
    numbers = {turn for turn, _, _ in turns if turn is not None}
    faults, seen, states = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for _, role, text in turns:
        fault = _fault(role, text, seen)
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        state = WHOLE if not fault else CUT if fault == "truncated" else GONE
        states.append((role[:1] if role[:1] in ROLES else "-") + state)
    initials = [role[:1] for _, role, _ in turns]
    cost, audit, after = cheapest_edits("".join(states))
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **faults,
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "turns": list(_edited(turns, audit, after)),
    }


def _fault(role: str, text: str, seen: set[tuple[str, str]]) -> str | None:
    text_end = text.rstrip(SPACE)[-1:]
    if not text_end:
        return "blank"
    if (role, text) in seen:
        return "duplicate"
    return None if text_end in ".!?" else "truncated"


def _edited(turns: list[tuple[int | None, str, str]], audit: str, after: str) -> Iterator[dict]:
    """Apply the edits; ``after`` has the initial of the last role after each of them."""
    rest = iter(turns)
    for edit, initial in zip(audit, after):
        _, role, text = (None, "", "") if edit == "I" else next(rest)
        if edit != "D":
            yield {"role": role if edit == "K" else ROLES[initial], "text": text}


Node = tuple[int, str]
END: Node = (-1, "")


@lru_cache(maxsize=10_000)
def cheapest_edits(turns: str) -> tuple[int, str, str]:
    """The least cost, its alphabetically first edits, and the last role after each edit.

    ``turns`` has two letters per turn: the role's initial, or ``-`` for a role that
    can't stay, and the state of its text.
    """
    prices: dict[Node, int] = {END: 0}
    settled = {END}
    least = 0
    for column in range(len(turns) // 2, -1, -1):
        # What is left costs at least as much as from the cheapest node behind this column.
        prices |= {(column, last): least for last in FOLLOWERS}
        for last in FOLLOWERS:
            _settle(turns, (column, last), prices, settled)
        least = min(prices[column, last] for last in FOLLOWERS)

    node, audit, after = (0, ""), [], []
    while node != END:
        edit, _, node = next(arc for arc in _arcs(turns, node) if arc[1] + prices[arc[2]] == prices[node])
        audit.append(edit)
        after.append(node[1])
    return prices[0, ""], "".join(audit[:-1]), "".join(last or "-" for last in after[:-1])


def _settle(turns: str, start: Node, prices: dict[Node, int], settled: set[Node]) -> None:
    """Auction from ``start`` until its path meets a node whose price is final."""
    path = [start]
    while path[-1] not in settled:
        node = path[-1]
        price, onward = min((cost + prices[to], to) for _, cost, to in _arcs(turns, node))
        if price == prices[node]:
            path.append(onward)
        else:
            prices[node] = price
            if len(path) > 1:
                path.pop()
    settled.update(path)


def _arcs(turns: str, node: Node) -> Iterator[tuple[str, int, Node]]:
    """The edits possible at a node, by letter, with their cost and where they lead."""
    column, last = node
    initial, state = turns[2 * column : 2 * column + 2] or ("", "")
    new = FOLLOWERS[last][-1]
    extra = TRUNCATED if state == CUT else 0
    if not state and last in ("", "a"):
        yield "", 0, END
    if state:
        yield "D", DELETE, (column + 1, last)
    yield "I", INSERT, (column, new)
    if state and state != GONE:
        if initial in FOLLOWERS[last]:
            yield "K", extra, (column + 1, initial)
        yield "R", REROLE + extra, (column + 1, new)
