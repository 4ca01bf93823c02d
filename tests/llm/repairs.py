"""Pure Python reference implementation of conversation repair, without bounds, windows or chunking."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import pairwise

from kickcast.llm.repair_search import EditCosts

Turn = tuple[int | None, str | None, str | None]

ROLES = ("user", "assistant")


def find_turn_violations(turns: list[Turn]) -> list[str | None]:
    seen, violations = set(), []
    for _, role, text in turns:
        last_char = (text or "").rstrip(" \t\n\x0b\x0c\r")[-1:]
        truncation_label = "truncated" if last_char not in ".!?" else None
        violations.append(
            "blank"
            if not last_char
            else "duplicate" if (role, text) in seen else truncation_label
        )
        seen.add((role, text))
    return violations


def find_min_cost_repair(
    turns: list[Turn], costs: EditCosts = EditCosts(), merge: bool = True
) -> tuple:
    """Return the cost, audit string and repaired turns of the minimum-cost repair.

    With ``merge=False``, keep every valid prefix instead of only the best one per last role.
    """

    def get_role_codes(repair: tuple) -> str:
        return "".join((role or "?")[0] for role, _ in repair[2])

    def prune(repairs: list[tuple]) -> list[tuple]:
        valid_repairs = sorted(
            r for r in repairs if re.fullmatch("s?(ua)*u?", get_role_codes(r))
        )
        return (
            list({get_role_codes(r)[-1:]: r for r in reversed(valid_repairs)}.values())
            if merge
            else valid_repairs
        )

    def apply_edits(repairs: list[tuple], edits: list[tuple]) -> list[tuple]:
        return prune(
            [tuple(a + b for a, b in zip(r, edit)) for r in repairs for edit in edits]
        )

    def apply_insertions(repairs: list[tuple]) -> list[tuple]:
        edits = [(0, "", []), *[(costs.insert, "I", [(role, "")]) for role in ROLES]]
        return apply_edits(apply_edits(repairs, edits), edits)

    repairs = apply_insertions([(0, "", [])])
    for (_, role, text), violation in zip(turns, find_turn_violations(turns)):
        penalty, edits = costs.truncated * (violation == "truncated"), [
            (costs.delete, "D", [])
        ]
        if violation not in ("blank", "duplicate"):
            edits += [(penalty, "K", [(role, text)])]
            edits += [
                (penalty + costs.rerole, "R", [(new_role, text)]) for new_role in ROLES
            ]
        repairs = apply_insertions(apply_edits(repairs, edits))
    return min(
        repair
        for repair in repairs
        if re.fullmatch("(s?(ua)+)?", get_role_codes(repair))
    )


def sort_turns(turns: list[Turn]) -> list[Turn]:
    return sorted(
        turns, key=lambda turn: [(value is not None, value) for value in turn]
    )


def build_expected_report(turns: list[Turn]) -> tuple:
    """Build the expected repair report for a conversation.

    The report holds the counts of gaps, blank, duplicate and truncated turns and invalid role
    transitions, followed by the repair's cost, audit string and SHA-256 digest.
    """
    turns = sort_turns(turns)
    turn_numbers = {turn[0] for turn in turns} - {None}
    num_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    role_codes = [(role or "?")[0] for _, role, _ in turns]
    num_invalid_transitions = sum(
        a + b not in ("su", "ua", "au") for a, b in pairwise(role_codes)
    )
    cost, audit, repaired_turns = find_min_cost_repair(turns)
    digest = sha256("\n".join(map(":".join, repaired_turns)).encode()).hexdigest()
    violation_counts = map(
        find_turn_violations(turns).count, ("blank", "duplicate", "truncated")
    )
    return num_gaps, *violation_counts, num_invalid_transitions, cost, audit, digest
