"""Branch-and-bound search for the minimum-cost edits that make a conversation's role order valid.

A conversation is valid if it is empty, or has an optional system turn followed by one or more
user/assistant pairs. Each row is encoded as one letter, its *mark*: ``s``, ``u``, ``a`` or ``o``
for system, user, assistant or other, uppercase if its text is truncated, or ``x`` if the row must
be deleted. An *audit* is an edit script with one letter per operation: Delete, Insert, Keep or
Rerole. Only one new role is valid at any position, so the edit script fully determines a repair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import lru_cache, partial
from math import inf
from typing import NamedTuple

# The state is the last turn emitted: none, system, user or assistant.
START, PRIMED, ASKED, ANSWERED = STATES = range(4)
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

# Long conversations are searched from the end, in windows of this many rows.
WINDOW_ROWS = 8


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit except Keep, plus the penalty for retaining a truncated row."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                f"No cost may be negative, and inserting may not be free: {self}"
            )


class Repair(NamedTuple):
    """A candidate repair, ordered by cost and then edit script. ``state`` is its final state."""

    cost: float
    audit: str
    state: int


class RepairSearch:
    """Finds optimal repairs, caching the solution for each window."""

    def __init__(self, costs: EditCosts, window_rows: int = WINDOW_ROWS):
        self._solve = lru_cache(1 << 16)(partial(branch_and_bound, costs))
        self._window_rows = window_rows

    def repair(self, marks: str) -> tuple[int, str]:
        """Return the minimum cost and its edit script, breaking ties lexicographically.

        The optimal cost of each suffix bounds the remaining cost for the preceding window, as in
        Russian doll search (Verfaillie et al., 1996), so runtime is linear in the number of rows.
        """
        starts = range(0, max(len(marks), 1), self._window_rows)
        solved, beyond, total = [], None, 0
        for start in reversed(starts):
            window = marks[start : start + self._window_rows]
            solved.append(
                [self._solve(window, s, beyond) for s in (STATES if start else [START])]
            )
            min_cost = min(repair.cost for repair in solved[-1])
            beyond, total = (
                tuple(repair.cost - min_cost for repair in solved[-1]),
                total + min_cost,
            )
        scripts, state = [], START
        for repairs in reversed(solved):
            _, script, state = repairs[state]
            scripts.append(script)
        return total, "".join(scripts)


def branch_and_bound(
    costs: EditCosts, marks: str, state: int, beyond: Sequence[int] | None
) -> Repair:
    """Return the optimal repair for a window of rows, starting from ``state``.

    ``beyond`` holds the cost of the remaining rows from each state, normalized to a minimum of
    zero, or is None at the end of a conversation. A search node is a (rows consumed, state) pair.
    A prefix is pruned if a better one has reached the same node, or if its lower bound cannot beat
    the incumbent. Once the stack is empty, the incumbent is optimal.
    """
    bounds = _suffix_lower_bounds(costs, marks)
    incumbent = Repair(inf, "", state)
    best_prefixes: dict[tuple[int, int], tuple[float, str]] = {}
    stack = [(0, state, 0, "")]
    while stack:
        pos, state, cost, script = stack.pop()
        is_dominated = (cost, script) >= best_prefixes.get((pos, state), (inf, ""))
        if is_dominated or (cost + bounds[pos], script) >= incumbent[:2]:
            continue
        best_prefixes[pos, state] = cost, script
        if pos == len(marks) and (beyond or state in (START, ANSWERED)):
            remaining_cost = beyond[state] if beyond else 0
            incumbent = min(incumbent, Repair(cost + remaining_cost, script, state))
            continue
        # Push the cheapest edit last so that it is explored first, giving a good incumbent early.
        for op_cost, op, next_state in sorted(
            _candidate_edits(costs, marks[pos : pos + 1], state)
        )[::-1]:
            stack.append((pos + (op != "I"), next_state, cost + op_cost, script + op))
    return incumbent


def output_roles(marks: str, script: str) -> str:
    """Return the initial of the role emitted by each edit in ``script``, or ``-`` for deletions."""
    rows = iter(marks.lower())
    last_role = ""
    roles = []
    for op in script:
        mark = None if op == "I" else next(rows)
        if op != "D":
            last_role = mark if op == "K" else "a" if last_role == "u" else "u"
        roles.append("-" if op == "D" else last_role)
    return "".join(roles)


def _candidate_edits(
    costs: EditCosts, mark: str, state: int
) -> Iterator[tuple[int, str, int]]:
    """Yield (cost, operation, next state) for each edit at a row. ``mark`` is empty at the end."""
    expected_role, next_state = ("a", ANSWERED) if state == ASKED else ("u", ASKED)
    yield costs.insert, "I", next_state
    if mark:
        yield costs.delete, "D", state
    if mark and mark != "x":
        penalty = costs.truncated * mark.isupper()
        if mark.lower() == expected_role:
            yield penalty, "K", next_state
        else:
            yield penalty + costs.rerole, "R", next_state
        if mark.lower() == "s" and state == START:
            yield penalty, "K", PRIMED


def _suffix_lower_bounds(costs: EditCosts, marks: str) -> list[int]:
    """Return a lower bound on the repair cost of each suffix, valid for any starting state.

    Every row costs at least its cheapest edit. Adjacent rows with an invalid role transition incur
    an extra cost, which can be summed over any set of non-overlapping pairs.
    """

    def keep_cost(mark: str) -> float:
        return inf if mark == "x" else costs.truncated * mark.isupper()

    min_costs = [min(keep_cost(mark), costs.delete) for mark in marks]
    extra_costs = [
        min(keep_cost(m) + costs.rerole, costs.delete) - c
        for m, c in zip(marks, min_costs)
    ]
    bounds = [0] * (len(marks) + 1)
    for row in reversed(range(len(marks))):
        bounds[row] = min_costs[row] + bounds[row + 1]
        pair = slice(row, row + 2)
        if row + 1 < len(marks) and marks[pair].lower() not in VALID_ROLE_TRANSITIONS:
            pair_cost = sum(min_costs[pair]) + min(costs.insert, *extra_costs[pair])
            bounds[row] = max(bounds[row], pair_cost + bounds[row + 2])
    return bounds
