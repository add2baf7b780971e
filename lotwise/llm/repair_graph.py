"""Minimum-cost repair of conversations in bulk, using dynamic programming over shared suffixes.

A *signature* has one symbol per turn: the role's initial (``o`` for any other role), uppercased if
the turn is truncated, or ``x`` if it must be deleted. The optimal remaining edits depend only on the
remaining symbols and the grammar state. Signatures are therefore merged from the end into a
directed acyclic word graph (DAWG) with one node per distinct suffix, and each node is solved once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import takewhile
from math import inf
from operator import eq
from typing import NamedTuple

# Signature terminators: the conversation either ends here or continues in another part.
CLOSED, OPEN = "$", "+"
MUST_DELETE = "x"

# A valid conversation is empty, or has an optional system turn followed by user/assistant pairs.
STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# Indexed by state: the expected role, the next state, and the turns needed for a valid ending.
_EXPECTED_ROLE = "uuau"
_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
_MISSING_TURNS = (0, 2, 1, 0)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation, and the penalty for retaining a truncated turn."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Edits must cost something, and nothing may cost less than nothing"
            )


class EditPlan(NamedTuple):
    """The minimum-cost edits for a signature, given its entry and exit grammar states."""

    entry: int
    audit: str
    exit: int
    cost: int


class _EditPath(NamedTuple):
    """A cost-to-go and its audit suffix, stored as a linked list of edits with a shared tail."""

    cost: float
    edits: str
    rest: _EditPath | None


def solve_signatures(
    backwards: Iterable[str], costs: EditCosts
) -> Iterator[list[EditPlan]]:
    """Yield the sorted edit plans for each reversed signature in ``backwards``.

    If the input is sorted, signatures that share a node are adjacent. Only the current signature's
    nodes then need to be cached, and no node is solved twice.
    """
    nodes, previous = [], ""
    for symbols in backwards:
        common_prefix_len = sum(takewhile(bool, map(eq, symbols, previous)))
        del nodes[common_prefix_len:]
        for symbol in symbols[common_prefix_len:]:
            nodes.append(
                _node(symbol, nodes[-1], costs) if nodes else _sink(symbol, costs)
            )
        previous = symbols
        yield sorted(
            EditPlan(entry_state, "".join(_iter_edits(path)), exit_state, path.cost)
            for exit_state, paths in enumerate(nodes[-1])
            for entry_state, path in enumerate(paths)
            if path.cost < inf
        )


def choose_part_plans(parts: Iterable[Sequence[dict]]) -> Iterator[int]:
    """Yield the best plan index for each part of a conversation, given the parts in reverse order.

    No audit string of a part is a prefix of another, so choosing its first minimum-cost plan also
    gives the lexicographically smallest audit for the whole conversation.
    """
    cost_to_go, choices = [0] * len(STATES), []
    for plans in parts:
        options = [[] for _ in STATES]
        for i, plan in enumerate(plans):
            options[plan["entry"]].append(
                (plan["cost"] + cost_to_go[plan["exit"]], i, plan["exit"])
            )
        cost_to_go, plan_indices, exit_states = zip(*map(min, options))
        choices.append(bytes(plan_indices + exit_states))
    state = START
    for choice in reversed(choices):
        yield choice[state]
        state = choice[len(STATES) + state]


def _sink(symbol: str, costs: EditCosts) -> list[list[_EditPath]]:
    """Build the terminal node (no turns left). Every node has a path per exit and entry state."""
    if symbol == CLOSED:
        return [
            [
                _EditPath(n_turns * costs.insert, "I" * n_turns, None)
                for n_turns in _MISSING_TURNS
            ]
        ]
    return [
        [_EditPath(0 if state == end else inf, "", None) for state in STATES]
        for end in STATES
    ]


def _node(
    symbol: str, following: list[list[_EditPath]], costs: EditCosts
) -> list[list[_EditPath]]:
    return [_best_edit_paths(symbol, next_paths, costs) for next_paths in following]


def _best_edit_paths(
    symbol: str, next_paths: list[_EditPath], costs: EditCosts
) -> list[_EditPath]:
    """Return the best path from each state. Candidates differ in their first edit, breaking ties."""
    role = symbol.lower()
    truncation_penalty = costs.truncated * symbol.isupper()

    def prepend(op: str, cost: int, tail: _EditPath) -> _EditPath:
        return _EditPath(cost + tail.cost, op, tail)

    def iter_candidates(state: int) -> Iterator[_EditPath]:
        yield prepend("D", costs.delete, next_paths[state])
        if role == _EXPECTED_ROLE[state]:
            yield prepend("K", truncation_penalty, next_paths[_NEXT_STATE[state]])
        elif role != MUST_DELETE:
            yield prepend(
                "R", costs.rerole + truncation_penalty, next_paths[_NEXT_STATE[state]]
            )
        if role == "s" and state == START:
            yield prepend("K", truncation_penalty, next_paths[AFTER_SYSTEM])

    paths = [min(iter_candidates(state)) for state in STATES]
    # A third consecutive insertion would only return to the state reached by the first.
    for _ in range(2):
        paths = [
            min(paths[state], prepend("I", costs.insert, paths[_NEXT_STATE[state]]))
            for state in STATES
        ]
    return paths


def _iter_edits(path: _EditPath | None) -> Iterator[str]:
    while path:
        yield path.edits
        path = path.rest
