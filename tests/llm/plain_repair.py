"""Reference conversation repair that searches full edit scripts, one conversation at a time."""

import heapq
import re
from itertools import pairwise

from lotwise.llm.conversations import FAULTS
from lotwise.llm.repair_graph import EditCosts


def find_violations(turns: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in turns:
        stripped = text.strip(" \t\n\x0b\x0c\r")
        fault_flags = (
            not stripped,
            (role, text) in seen,
            not stripped.endswith((".", "!", "?")),
        )
        faults.append(
            next((fault for fault, flag in zip(FAULTS, fault_flags) if flag), None)
        )
        seen.add((role, text))
    return faults


def find_min_cost_repair(
    turns: list[tuple], costs: EditCosts
) -> tuple[int, str, tuple]:
    """Return the cost, audit string and (role, text) pairs of the minimum-cost repair.

    Edit scripts are explored in order of cost, with ties broken by audit string.
    """
    faults = find_violations(turns)
    heap = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, position, repaired = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (position, initials) in visited or not re.fullmatch("s?(ua)*u?", initials):
            continue
        visited.add((position, initials))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        edits = [(costs.insert, "I", [(role, "")]) for role in ("user", "assistant")]
        if position < len(turns):
            edits.append((costs.delete, "D", []))
        if position < len(turns) and faults[position] in (None, "truncated"):
            (_, original_role, text), penalty = turns[position], costs.truncated * bool(
                faults[position]
            )
            edits.append((penalty, "K", [(original_role, text)]))
            edits += [
                (costs.rerole + penalty, "R", [(role, text)])
                for role in ("user", "assistant")
            ]
        for edit_cost, op, new_turns in edits:
            state = (
                cost + edit_cost,
                audit + op,
                position + (op != "I"),
                (*repaired, *new_turns),
            )
            heapq.heappush(heap, state)


def repair_conversation(
    turns: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[tuple, tuple]:
    """Return the report and repaired turns for one conversation's (turn, role, text) rows."""
    turns = [(turn, role or "", text or "") for turn, role, text in turns]
    turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    n_missing = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    transitions = pairwise(role[:1] for _, role, _ in turns)
    n_invalid = sum(a + b not in ("su", "ua", "au") for a, b in transitions)
    cost, audit, repaired = find_min_cost_repair(turns, costs)
    return (
        n_missing,
        *map(find_violations(turns).count, FAULTS),
        n_invalid,
        cost,
        audit,
    ), repaired
