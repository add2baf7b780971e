"""Find all runs (maximal repetitions) in a sequence using a suffix automaton and a link-cut tree.

The suffixes of the input so far are the states on one suffix-link path. Label each state with the
end position of its most recent occurrence: appending a symbol then relabels only that path. The
path consists of a few segments with one label each, which are the preferred paths of a link-cut
tree, so relabelling is that tree's access operation and takes amortised logarithmic time.

If a segment's longest string is at least as long as the distance to its previous end position, the
two occurrences are adjacent or overlap and form a square (tandem repeat). That distance is the
square's smallest period; otherwise another occurrence would have ended in between. Every primitive
square is detected this way at its end position.
"""

from __future__ import annotations

from array import array
from collections.abc import Hashable, Iterable

# The state for the empty string. It never forms a square, and doubles as the tree's null node.
_ROOT = 0


def maximal_runs(symbols: Iterable[Hashable]) -> list[tuple[int, int, int]]:
    """Return the start, length and smallest period of every run of at least two periods.

    Runs are sorted by start, then by period.
    """
    automaton, run_lengths = SuffixAutomaton(), {}
    for end, symbol in enumerate(symbols, 1):
        for previous_end, match_length in automaton.append(symbol):
            period = end - previous_end
            if period <= match_length:
                # All squares in a run give the same run start, and each extends it by one symbol.
                run_lengths[previous_end - match_length, period] = match_length + period
    return [
        (start, run_lengths[start, period], period)
        for start, period in sorted(run_lengths)
    ]


class SuffixAutomaton:
    """A suffix automaton that tracks the most recent occurrence of each suffix of its input.

    States are stored in parallel 32-bit arrays, along with their first transition. Most states have
    no other transition, so only branching states need a dictionary.
    """

    def __init__(self):
        self._last = _ROOT
        self._codes: dict[Hashable, int] = {}
        self._forks: dict[int, dict[int, int]] = {}
        self._columns = [array("i", [_ROOT]) for _ in range(8)]
        self._code, self._target, self._longest, self._link = self._columns[:4]
        # Each segment is a splay tree, with shorter strings to the left. Its root stores the
        # segment's end position in ``_end`` and its path-parent pointer in ``_up``.
        self._left, self._right, self._up, self._end = self._columns[4:]
        self._link[_ROOT] = -1

    def append(self, symbol: Hashable) -> list[tuple[int, int]]:
        """Append a symbol and return each relabelled segment's previous end and maximum length."""
        max_lengths = self._longest
        suffix_links = self._link
        code = self._codes.setdefault(symbol, len(self._codes) + 1)
        state = self._last
        new_state = self._add_state(max_lengths[self._last] + 1)
        while state >= 0 and not (target := self._move(state, code)):
            self._set_move(state, code, new_state)
            state = suffix_links[state]
        if state >= 0:
            parent = target
            if max_lengths[target] > max_lengths[state] + 1:
                parent = self._split(target, max_lengths[state] + 1)
                while state >= 0 and self._move(state, code) == target:
                    self._set_move(state, code, parent)
                    state = suffix_links[state]
            suffix_links[new_state] = self._up[new_state] = parent
        self._last = new_state
        return self._access(new_state)

    def _move(self, state: int, code: int) -> int:
        """Return the target of the transition on ``code``, or the root if there is none."""
        if self._code[state] == code:
            return self._target[state]
        return self._forks[state].get(code, _ROOT) if state in self._forks else _ROOT

    def _set_move(self, state: int, code: int, target: int) -> None:
        if self._code[state] in (0, code):
            self._code[state], self._target[state] = code, target
        else:
            self._forks.setdefault(state, {})[code] = target

    def _add_state(self, max_length: int) -> int:
        for column in self._columns:
            column.append(_ROOT)
        self._longest[-1] = max_length
        return len(self._longest) - 1

    def _split(self, state: int, max_length: int) -> int:
        """Move a state's strings up to ``max_length`` to a clone just before it in its segment."""
        clone = self._add_state(max_length)
        left_child = self._left[state]
        self._code[clone], self._target[clone] = self._code[state], self._target[state]
        if state in self._forks:
            self._forks[clone] = self._forks[state].copy()
        self._link[clone], self._link[state] = self._link[state], clone
        self._left[clone], self._left[state] = left_child, clone
        self._up[clone] = state
        if left_child:
            self._up[left_child] = clone
        return clone

    def _access(self, new_state: int) -> list[tuple[int, int]]:
        """Merge a new state's path to the root into one segment ending at the current position."""
        right = self._right
        parents = self._up
        end_positions = self._end
        segments, merged_root = [], new_state
        while state := parents[merged_root]:
            self._splay(state)
            segments.append((end_positions[state], self._longest[state]))
            # The segment's longer strings are not suffixes, so split them off with the old label.
            end_positions[right[state]] = end_positions[state]
            right[state], merged_root = merged_root, state
        end_positions[merged_root] = self._longest[new_state]
        self._splay(new_state)
        return segments

    def _splay(self, state: int) -> None:
        left = self._left
        right = self._right
        parents = self._up
        while (is_left := left[parent := parents[state]] == state) or right[
            parent
        ] == state:
            grandparent = parents[parent]
            if (parent_is_left := left[grandparent] == parent) or right[
                grandparent
            ] == parent:
                self._rotate(parent if is_left == parent_is_left else state)
            self._rotate(state)

    def _rotate(self, state: int) -> None:
        left = self._left
        right = self._right
        parents = self._up
        parent = parents[state]
        grandparent = parents[parent]
        if left[grandparent] == parent:
            left[grandparent] = state
        elif right[grandparent] == parent:
            right[grandparent] = state
        same_side, opposite_side = (
            (left, right) if left[parent] == state else (right, left)
        )
        inner_child = same_side[parent] = opposite_side[state]
        if inner_child:
            parents[inner_child] = parent
        opposite_side[state], parents[parent], parents[state] = (
            parent,
            state,
            grandparent,
        )
        self._end[state] = self._end[parent]
