"""Probabilistic automata learned from examples by merging states (ALERGIA)."""

from __future__ import annotations

import math
from collections.abc import Iterable

END = ""
ALPHA = 0.05
"""Two states are taken for different if their counts would differ so much by chance this rarely."""


class Automaton:
    """States with counts of how examples go on from them."""

    def __init__(self) -> None:
        self.counts: list[dict[str, int]] = [{}]
        self.next: list[dict[str, int]] = [{}]

    def log_likelihood(self, symbols: str, alphabet: int, ends: bool = True) -> float:
        """The natural logarithm of the probability of ``symbols``; what was never seen gets a small share.

        With ``ends`` it counts how likely strings end there, so that the length matters.
        """
        state: int | None = 0
        total = 0.0
        for symbol in [*symbols, END] if ends else symbols:
            counts = self.counts[state] if state is not None else {}
            seen = sum(counts.values())
            total += math.log((counts.get(symbol, 0) + 0.1) / (seen + 0.1 * (alphabet + 1)))
            state = self.next[state].get(symbol) if state is not None else None
        return total


def learned(examples: Iterable[str]) -> Automaton:
    """Build the prefix tree of ``examples`` and merge states whose futures are alike."""
    machine = Automaton()
    for example in examples:
        state = 0
        for symbol in example:
            _count(machine, state, symbol, 1)
            if symbol not in machine.next[state]:
                machine.next[state][symbol] = len(machine.next)
                machine.next.append({})
                machine.counts.append({})
            state = machine.next[state][symbol]
        _count(machine, state, END, 1)
    settled = [0]
    while True:
        fringe = {
            target: (state, symbol)
            for state in settled
            for symbol, target in machine.next[state].items()
            if target not in settled
        }
        if not fringe:
            return machine
        state = max(fringe, key=lambda target: (sum(machine.counts[target].values()), -target))
        same = next((other for other in settled if _alike(machine, other, state)), None)
        if same is None:
            settled.append(state)
        else:
            parent, symbol = fringe[state]
            machine.next[parent][symbol] = same
            _fold(machine, same, state)


def _count(machine: Automaton, state: int, symbol: str, number: int) -> None:
    machine.counts[state][symbol] = machine.counts[state].get(symbol, 0) + number


def _alike(machine: Automaton, a: int, b: int) -> bool:
    """Whether two states, and those that follow both, go on with similar frequencies."""
    pending = [(a, b)]
    while pending:
        a, b = pending.pop()
        seen_a, seen_b = sum(machine.counts[a].values()), sum(machine.counts[b].values())
        bound = math.sqrt(0.5 * math.log(2 / ALPHA)) * (seen_a**-0.5 + seen_b**-0.5)
        if bound >= 1:
            continue
        for symbol in machine.counts[a].keys() | machine.counts[b].keys():
            if abs(machine.counts[a].get(symbol, 0) / seen_a - machine.counts[b].get(symbol, 0) / seen_b) > bound:
                return False
            if symbol in machine.next[a] and symbol in machine.next[b]:
                pending.append((machine.next[a][symbol], machine.next[b][symbol]))
    return True


def _fold(machine: Automaton, into: int, tree: int) -> None:
    """Add the counts of a subtree of the prefix tree to another state and its followers."""
    pending = [(into, tree)]
    while pending:
        into, tree = pending.pop()
        for symbol, number in machine.counts[tree].items():
            _count(machine, into, symbol, number)
        for symbol, target in machine.next[tree].items():
            if symbol in machine.next[into]:
                pending.append((machine.next[into][symbol], target))
            else:
                machine.next[into][symbol] = target
