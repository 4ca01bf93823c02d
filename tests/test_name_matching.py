"""Tests for similarity joins, match assignment and reconciliation against sequential brute force."""

from difflib import SequenceMatcher
from itertools import product
from random import Random

import pytest
from kickcast.parallelism import tiled_join
from kickcast.plans.names import queries
from tests.builders import make_quote, read_rows, write_tables
from tests.comparing import assert_same_rows


def ratio(canonical_name: str, odds_name: str) -> float:
    return SequenceMatcher(
        None, canonical_name.lower(), odds_name.lower(), autojunk=False
    ).ratio()


def bare(name: str | None) -> str:
    return (name or "").strip()


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        offset = rng.randrange(len(text) + 1)
        text = (
            text[:offset]
            + rng.choice(["", *"abAé𝔒 "])
            + text[offset + rng.randrange(2) :]
        )
    return text


def match_sequentially(
    rows: dict[int, list], scoped_names: list[tuple[str, str]], threshold: float
) -> None:
    """Match names in order, mutating ``rows``: ID -> [canonical name, scope, odds name, action]."""
    for scope, name in dict.fromkeys(scoped_names):
        scope_rows = {
            row_id: row for row_id, row in rows.items() if bare(row[1]) == scope
        }
        if name in [bare(row[2]) for row in scope_rows.values()]:
            continue
        unmapped = {
            row_id: bare(row[0])
            for row_id, row in scope_rows.items()
            if not bare(row[2])
        }
        candidates = [
            (ratio(text, name), text.lower(), row_id)
            for row_id, text in unmapped.items()
        ]
        score, _, best_id = max(candidates, default=(0, None, None))
        if score >= threshold:
            lowest_id = min(
                row_id for row_id in unmapped if unmapped[row_id] == unmapped[best_id]
            )
            rows[lowest_id][2:] = name, "matched"
        else:
            rows[max(rows, default=0) + 1] = [None, scope, name, "added"]


def read_odds_teams(data_dir: str) -> list[tuple[str, str]]:
    pairs = {
        (row[0], team)
        for row in read_rows(data_dir, "raw_weekly_odds")
        for team in row[1:3]
    }
    valid_pairs = sorted(pair for pair in pairs if all(map(bare, pair)))
    return [(league.strip(), team.strip()) for league, team in valid_pairs]


def read_teams_in_mapped_leagues(
    data_dir: str, leagues: list[tuple]
) -> list[tuple[str, str]]:
    canonical_names = {bare(row[2]): bare(row[1]) for row in sorted(leagues)}
    return [
        (canonical_names[key], team)
        for key, team in read_odds_teams(data_dir)
        if canonical_names.get(key)
    ]


def build_expected_mappings(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    existing_leagues = read_rows(data_dir, "league_names")
    rows = {
        league_id: [name, "", odds_name, "kept"]
        for league_id, name, odds_name, _ in existing_leagues
    }
    odds_names = sorted(
        {bare(row[0]) for row in read_rows(data_dir, "raw_weekly_odds")} - {""}
    )
    match_sequentially(rows, [("", name) for name in odds_names], 0.9)
    countries = {row[0]: row[3] for row in existing_leagues}
    leagues = [
        (key, row[0], row[2], countries.get(key), row[3]) for key, row in rows.items()
    ]

    teams = {
        team_id: [*names, "kept"]
        for team_id, *names in read_rows(data_dir, "team_names")
    }
    match_sequentially(teams, read_teams_in_mapped_leagues(data_dir, leagues), 0.72)
    return leagues, [(team_id, *row) for team_id, row in teams.items()]


@pytest.fixture(scope="module")
def contested_dir(tmp_path_factory):
    """Write tables where many name variants (typos, case, whitespace) compete for few mapping rows."""
    rng = Random(5)

    def make_variant(base_names: list[str]) -> str | None:
        text = apply_random_edits(rng, rng.choice(base_names), rng.choice([0, 0, 1, 2]))
        return rng.choice(
            [text] * 5 + [text.upper(), f" {text}", f"{text}\t", " ", None]
        )

    leagues = ["Northern Division One", "Northern Division Two", "Cup"]
    teams = ["Ashford Town", "Ashfield Town", "Birch"]
    loaded_at = "2025-03-10"
    return write_tables(
        tmp_path_factory.mktemp("contested"),
        league_names=[
            (
                league_id,
                make_variant(leagues),
                rng.choice([None, None, make_variant(leagues)]),
                "Land",
            )
            for league_id in rng.sample(range(-5, 90), 24)
        ],
        team_names=[
            (
                team_id,
                make_variant(teams),
                make_variant(leagues),
                rng.choice([None, "", make_variant(teams)]),
            )
            for team_id in rng.sample(range(900), 120)
        ],
        raw_weekly_odds=[
            make_quote(
                loaded_at,
                league=make_variant(leagues),
                home=make_variant(teams),
                away=make_variant(teams),
            )
            for _ in range(150)
        ],
    )


@pytest.fixture(params=["contested_dir", "medium_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def make_single_scope_dfs(spark, names, candidates) -> list:
    return [
        spark.createDataFrame(
            list(product("s", values)), f"scope string, {column} string"
        )
        for column, values in (("name", names), ("option", candidates))
    ]


def test_tiled_join_emits_each_pair_once(spark):
    shared_exprs = ["'hot' AS key", "20 AS left_rows", "9 AS right_rows"]
    left_df = spark.range(20).selectExpr("id AS a", *shared_exprs)
    right_df = spark.range(9).selectExpr("id AS b", *shared_exprs)
    pairs_df = tiled_join(left_df, right_df, ["key"], tile_rows=4).select("a", "b")
    assert_same_rows(pairs_df, product(range(20), range(9)))
