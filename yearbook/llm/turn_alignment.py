"""Minimum-cost edits that make a sequence of turns match the grammar `(s?(ua)+)?`, using Wagner-Fischer alignment.

The input is a `shape` string with one character per turn: `s`, `u`, `a` or `x` (any other) for the role, uppercase if
the turn is truncated, or `-` if it must be deleted. The output is an edit script with one letter per operation: Keep,
Rerole (substitute the role), Delete or Insert.

Every feasible target is a suffix of one long alternating string, so a single table of suffix distances aligns the
input to all target lengths. Each step off the diagonal costs at least 2, so the cost of a greedy repair is an upper
bound that limits the search to a band (Ukkonen 1985). The optimal lengths are backtraced and their scripts compared.

A long conversation is aligned in chunks, each from an entry state of the grammar to an exit state. Inserts belong to
the following turn, so no script for a chunk is a prefix of another, and the lexicographically smallest overall script
can be chosen chunk by chunk.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# Grammar states. Only the last chunk of a conversation transitions to END, and it may end with an insert.
STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)

_INFINITE_COST = 1 << 60
_DELETED = "-"

# Maps each feasible (entry, exit) state pair of a chunk to its cost and a sort key for scripts with the same entry.
Transitions = dict[tuple[int, int], tuple[int, int]]


class _EditDistanceTable:
    """Dynamic programming table for one chunk and one goal state.

    `cells[i, r]` is the minimum cost of transforming the turns from `i` onward into the last `r` letters of the target.
    Fixed costs are excluded: forced deletions, and 1 for each truncated turn.
    """

    def __init__(self, shape: str, entry_states: Sequence[int], goal: int):
        self.roles, self.goal = shape.lower(), goal
        self.unavoidable = DELETE * shape.count(_DELETED) + TRUNCATED * sum(
            map(str.isupper, shape)
        )
        self.deletions = [
            0 if turn == _DELETED else DELETE - TRUNCATED * turn.isupper()
            for turn in shape
        ]
        band_radius = max(map(self._incumbent, entry_states)) // min(
            INSERT, DELETE - TRUNCATED
        )
        max_length = (
            0
            if goal in (START, AFTER_SYSTEM)
            else len(shape) - shape.count(_DELETED) + band_radius
        )
        lengths = np.arange(max_length + 1)
        starts_with_user = lengths % 2 == (goal == AFTER_USER)
        self.substitutions = {
            "u": np.where(starts_with_user, 0, REROLE),
            "a": np.where(starts_with_user, REROLE, 0),
            **dict.fromkeys("sx", np.full(max_length + 1, REROLE)),
            _DELETED: np.full(max_length + 1, _INFINITE_COST),
        }
        self.cells = self._fill(INSERT * lengths, band_radius)

    def best(self, entry_state: int) -> tuple[int, str] | None:
        """Return the minimum cost and its edit script from `entry_state`, or None if the goal is unreachable."""
        targets = [
            (prefix_cost + self.cells.item(len(prefix), length), prefix, length)
            for prefix, prefix_cost, state in self._openings(entry_state)
            for length in self._feasible_lengths(state)
        ]
        if not targets:
            return None
        min_cost = min(targets)[0]
        scripts = (
            prefix + self._trace(len(prefix), length)
            for cost, prefix, length in targets
            if cost == min_cost
        )
        return self.unavoidable + min_cost, min(scripts)

    def _incumbent(self, entry_state: int) -> int:
        """Return a greedy upper bound on the cost: insert wherever a role repeats, and twice more to reach any goal."""
        cost = 2 * INSERT
        expects_user = entry_state != AFTER_USER
        for role in self.roles.replace(_DELETED, ""):
            if role in "ua":
                cost += INSERT * (expects_user != (role == "u"))
                expects_user = role == "a"
            else:
                cost = cost + REROLE
                expects_user = not expects_user
        # A chunk can only end before the first user turn if all of it, except at most one system turn, is deleted.
        return sum(self.deletions) if self.goal in (START, AFTER_SYSTEM) else cost

    def _fill(self, insert_costs: np.ndarray, band_radius: int) -> np.ndarray:
        cells = np.full((len(self.roles) + 1, len(insert_costs)), _INFINITE_COST)
        trailing_inserts = slice(None if self.goal == END else 1)
        cells[-1, trailing_inserts] = insert_costs[trailing_inserts]
        diagonal = 0
        for i in reversed(range(len(self.roles))):
            diagonal += self.roles[i] != _DELETED
            low = max(diagonal - band_radius, 0)
            high = min(diagonal + band_radius + 1, len(insert_costs))
            costs = cells[i + 1, low:high] + self.deletions[i]
            sub_low = max(low, 1)
            sub_costs = (
                cells[i + 1, sub_low - 1 : high - 1]
                + self.substitutions[self.roles[i]][sub_low:high]
            )
            costs[sub_low - low :] = np.minimum(costs[sub_low - low :], sub_costs)
            cells[i, low:high] = (
                np.minimum.accumulate(costs - insert_costs[low:high])
                + insert_costs[low:high]
            )
        return cells

    def _openings(self, entry_state: int) -> Iterator[tuple[str, int, int]]:
        """Yield the script, cost and resulting state of each possible prefix: empty, or keeping one system turn."""
        yield "", 0, entry_state
        if entry_state == START:
            for i, prefix_cost in enumerate(accumulate(self.deletions, initial=0)):
                if self.roles[i : i + 1] == "s":
                    yield "D" * i + "K", prefix_cost, AFTER_SYSTEM

    def _feasible_lengths(self, state: int) -> range:
        may_be_empty = state == self.goal or (
            self.goal == END and state in (START, AFTER_ASSISTANT)
        )
        is_odd = (state == AFTER_USER) != (self.goal == AFTER_USER)
        return range(1 if is_odd else 0 if may_be_empty else 2, self.cells.shape[1], 2)

    def _trace(self, i: int, length: int) -> str:
        """Backtrace a minimum-cost path, breaking ties between operations alphabetically."""
        script, cost_at = [], self.cells.item
        while i < len(self.roles):
            if cost_at(i, length) == self.deletions[i] + cost_at(i + 1, length):
                script.append("D")
                i += 1
            elif cost_at(i, length) == INSERT + cost_at(i, length - 1):
                script.append("I")
                length -= 1
            else:
                script.append("R" if self.substitutions[self.roles[i]][length] else "K")
                i, length = i + 1, length - 1
        return "".join(script) + "I" * length


def align(shape: str, entry_state: int = START, goal: int = END) -> tuple[int, str]:
    """Return the minimum cost of aligning a chunk between two states, and the alphabetically first optimal script."""
    return _EditDistanceTable(shape, [entry_state], goal).best(entry_state)


def edited_turns(
    shape: str, entry_state: int, script: str
) -> Iterator[tuple[int | None, str | None]]:
    """Apply an edit script, yielding each output turn's source index (None if inserted) and new role (None if kept)."""
    index, after_user = 0, entry_state == AFTER_USER
    for edit in script:
        if edit == "K":
            yield index, None
            after_user = shape[index] in "uU"
        elif edit != "D":
            yield index if edit == "R" else None, "assistant" if after_user else "user"
            after_user = not after_user
        index += edit != "I"


def passages_of(shape: str) -> Transitions:
    """Compute a chunk's state transitions, which are all that is needed to combine it with other chunks."""
    entry_states = STATES[:END]
    tables = {goal: _EditDistanceTable(shape, entry_states, goal) for goal in STATES}
    alignments = {
        (state, goal): table.best(state)
        for goal, table in tables.items()
        for state in entry_states
    }
    return _with_ranks(
        {states: alignment for states, alignment in alignments.items() if alignment}
    )


def compose_transitions(chunks: Sequence[Transitions]) -> Transitions:
    """Compose the transitions of consecutive chunks."""
    return reduce(_compose_pair, chunks)


def find_best_path(
    chunks: Sequence[Transitions], entry_state: int, goal: int
) -> list[tuple[int, int]]:
    """Return each chunk's entry and exit states on the optimal path from `entry_state` to `goal`."""
    suffixes = accumulate(
        reversed(chunks[1:]),
        lambda acc, x: _compose_pair(x, acc),
        initial={(goal, goal): (0, 0)},
    )
    states = [entry_state]
    for chunk, suffix in zip(chunks, reversed(list(suffixes))):
        candidates = (
            (chunk.get((states[-1], end)), suffix.get((end, goal)), end)
            for end in STATES
        )
        states.append(
            min(
                (head[0] + tail[0], head[1], end)
                for head, tail, end in candidates
                if head and tail
            )[-1]
        )
    return list(pairwise(states))


def _compose_pair(first: Transitions, second: Transitions) -> Transitions:
    best = {}
    for (start, middle), (first_cost, first_rank) in first.items():
        for end in STATES:
            if (middle, end) in second:
                second_cost, second_rank = second[middle, end]
                candidate = (first_cost + second_cost, (first_rank, second_rank))
                best[start, end] = min(candidate, best.get((start, end), candidate))
    return _with_ranks(best)


def _with_ranks(transitions: dict[tuple[int, int], tuple]) -> Transitions:
    keys = sorted({key for _, key in transitions.values()})
    return {
        states: (cost, keys.index(key)) for states, (cost, key) in transitions.items()
    }
