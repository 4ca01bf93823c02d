"""Tests for conversation repair. All turns are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import random
import time
from itertools import product

import pyarrow as pa
import pytest

from kickcast.llm.conversation_repair import repair_conversations
from kickcast.llm.queries import repair_reports
from kickcast.llm.repair_search import EditCosts, RepairSearch
from tests.llm.repairs import (
    Turn,
    find_min_cost_repair,
    sort_turns,
    build_expected_report,
)

TURN_CODES = "suaoSUAOx"
SCHEMA = pa.schema(
    {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
)


def make_turns_from_codes(codes: str) -> list[Turn]:
    texts = [
        "" if code == "x" else f"{n}" + "." * code.islower()
        for n, code in enumerate(codes)
    ]
    return list(zip(range(len(codes)), codes.lower(), texts))


def generate_turns(rng: random.Random, num_turns: int) -> list[Turn]:
    roles = ["user", "assistant"] * 4 + ["system", "tool", "admin", "User", "", None]
    endings = ["."] * 6 + ["!", "? \t\n\x0b\x0c\r", "", "。", ".\xa0"]

    def generate_turn() -> Turn:
        body = f"Ä long opening that all these texts share {rng.randrange(num_turns)}"
        text = rng.choice([body + rng.choice(endings)] * 9 + [None, "", " \n"])
        return rng.choice([None, *range(-2, 2 * num_turns)]), rng.choice(roles), text

    return [generate_turn() for _ in range(num_turns)]


def make_conversations_df(spark, conversations: dict):
    rows = [
        dict(zip(SCHEMA.names, (conv_id, *turn)))
        for conv_id, turns in conversations.items()
        for turn in turns
    ]
    random.Random(0).shuffle(rows)
    conflicting_columns = [
        f"'mine' AS {name}" for name in ("place", "position", "audit", "fault", "of")
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).selectExpr(
        "*", *conflicting_columns
    )


@pytest.mark.parametrize(
    "marks, cost, audit",
    [
        ("", 0, ""),
        ("suaua", 0, "KKKKK"),
        ("u", 3, "KI"),
        ("s", 4, "D"),
        ("uu", 3, "KR"),
        ("uaaua", 3, "KKIKKK"),
        ("uAxua", 7, "KKDKK"),
        ("uxua", 7, "KDIKK"),
        ("U", 4, "D"),
    ],
)
def test_search_matches_hand_computed_repairs(marks, cost, audit):
    assert RepairSearch(EditCosts()).repair(marks) == (cost, audit)


def test_search_matches_brute_force():
    searches = [RepairSearch(EditCosts(), window_rows) for window_rows in (1, 2, 16)]
    short_sequences = [
        "".join(sequence)
        for size in range(4)
        for sequence in product(TURN_CODES, repeat=size)
    ]
    for codes in short_sequences[:91] + random.Random(2).sample(
        short_sequences[91:], 40
    ):
        expected = find_min_cost_repair(make_turns_from_codes(codes), merge=False)[:2]
        assert [search.repair(codes) for search in searches] == [expected] * len(
            searches
        )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(5, 0, 2, 7)]
)
def test_search_is_optimal_on_longer_conversations(costs):
    rng = random.Random(3)
    for _ in range(150):
        codes = "".join(rng.choices(TURN_CODES + "uauaua", k=rng.randrange(60)))
        actual = RepairSearch(costs, rng.choice([3, 16, 100])).repair(codes)
        assert actual == find_min_cost_repair(make_turns_from_codes(codes), costs)[:2]


def test_search_runs_in_linear_time_on_long_conversation():
    codes = "".join(random.Random(4).choices(TURN_CODES, k=10_000))
    start_time = time.process_time()
    _, audit = RepairSearch(EditCosts()).repair(codes)
    assert (
        len(audit.replace("I", "")) == len(codes)
        and time.process_time() - start_time < 30
    )


def test_repairs_skewed_and_edge_case_conversations(spark, many_partitions):
    rng = random.Random(5)
    conversations = {
        conv_id: generate_turns(rng, rng.randrange(1, 9))
        for conv_id in [None, *range(80)]
    }
    conversations |= {
        40: generate_turns(rng, 300),
        -1: [(0, "user", "x" * 300_000 + ".")] * 3,
    }
    reports, turns = repair_conversations(
        make_conversations_df(spark, conversations), piece_rows=7
    )
    reports, turns = {row[0]: row[1:] for row in reports.collect()}, turns.collect()
    assert reports == {
        conv_id: build_expected_report(rows)[:-1]
        for conv_id, rows in conversations.items()
    }
    for conv_id, rows in conversations.items():
        _, audit, repaired_turns = find_min_cost_repair(sort_turns(rows))
        actual = sorted(
            (r.position, (r.role, r.text), r.edit)
            for r in turns
            if r.conv_id == conv_id
        )
        assert actual == list(
            zip(range(len(repaired_turns)), repaired_turns, audit.replace("D", ""))
        )


def test_reports_with_digests_match_reference(spark):
    rng = random.Random(6)
    conversations = {
        conv_id: generate_turns(rng, rng.randrange(1, 9))
        for conv_id in [None, *range(60)]
    }
    conversations[-1] = [(None, None, None)]
    actual = {
        row[0]: row[1:]
        for row in repair_reports(make_conversations_df(spark, conversations)).collect()
    }
    assert actual == {
        conv_id: build_expected_report(turns)
        for conv_id, turns in conversations.items()
    }


def test_empty_table(spark):
    assert repair_reports(make_conversations_df(spark, {})).collect() == []
