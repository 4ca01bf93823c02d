"""Tests for missing fixtures in finished seasons, season projections and odds-implied goals."""

import math
from collections import Counter
from datetime import date
from itertools import permutations, product

import numpy as np
import pytest
from kickcast.models.projection import project_seasons
from kickcast.plans.history.queries import missing_fixtures
from kickcast.plans.learning.queries import fitted_team_strengths, season_projection
from tests.builders import AS_OF, match
from tests.comparing import collect_sorted_rows
from tests.plans import get_query_plan


def poisson(mean: float, goals: int) -> float:
    return math.exp(-mean) * mean**goals / math.factorial(goals)


def compute_outcome_probabilities(
    home_mean: float, away_mean: float
) -> tuple[float, float, float]:
    grid = np.outer(
        *(
            [poisson(mean, goals) for goals in range(90)]
            for mean in (home_mean, away_mean)
        )
    )
    return np.tril(grid, -1).sum(), np.trace(grid), np.triu(grid, 1).sum()


def test_missing_fixtures_only_covers_nearly_complete_finished_seasons(
    spark, inputs_with
):
    def make_season(league: str, day: str, teams: str, num_missing: int) -> list[tuple]:
        return [match(day, *pair, league=league) for pair in permutations(teams, 2)][
            num_missing:
        ]

    results = [
        *make_season("North", "2023-07-01", "ABCDÉ", num_missing=3),
        match("2024-06-30", " a", "d ", status=None, league="NORTH "),
        match("2024-01-01", "A", "Guest"),
        *make_season("Patchy", "2023-08-01", "ABCDE", num_missing=3),
        *make_season("Running", "2024-07-01", "ABCDE", num_missing=1),
    ]
    assert collect_sorted_rows(
        missing_fixtures(spark, inputs_with(raw_results=results).folder)
    ) == [
        ("north", 2023, "a", "b", 5, 20230701, 20240630),
        ("north", 2023, "a", "c", 5, 20230701, 20240630),
    ]


def test_projection_matches_exact_probabilities(spark, inputs_with):
    # D loses every match and all other matches are draws. Only A vs. B is left to play.
    scores = {
        pair: (1 + (pair[1] == "D"), 1 + (pair[0] == "D"))
        for pair in permutations("ABCD", 2)
    }
    del scores["A", "B"]
    results = [match("2024-09-01", *pair, goals) for pair, goals in scores.items()]
    results += [
        match("2024-09-01", *pair, (1, 0), league="Cup")
        for pair in "AB BC CD DA".split()
    ]
    input_dir = inputs_with(raw_results=results).folder

    strengths = (
        fitted_team_strengths(spark, input_dir).filter("league = 'North'").collect()
    )
    a, b = sorted(strengths)[:2]
    home_base, away_base = np.mean(list(scores.values()), axis=0)
    p_win, _, p_loss = compute_outcome_probabilities(
        home_base * a.attack * b.defense, away_base * b.attack * a.defense
    )
    p_draw_0_0 = math.exp(
        -home_base * a.attack * b.defense - away_base * b.attack * a.defense
    )
    p_draw_1_1 = (
        p_draw_0_0 * home_base * a.attack * b.defense * away_base * b.attack * a.defense
    )

    projected = collect_sorted_rows(season_projection(spark, input_dir))
    assert projected == collect_sorted_rows(season_projection(spark, input_dir))
    probabilities = {
        (team, position): prob for _, team, position, _, _, prob in projected
    }
    assert {row[1]: row[3:5] for row in projected} == dict(
        A=(9, 1), B=(9, 1), C=(10, 0), D=(0, 0)
    )
    assert (
        len(projected) == 16
        and probabilities["D", 4] == 1
        and probabilities["A", 4] == 0
    )
    # C stays first after 0-0; 1-1 forces a random three-way tiebreak; higher draws put A and B ahead.
    p_high_draw = 1 - p_win - p_loss - p_draw_0_0 - p_draw_1_1
    assert probabilities["C", 1] == pytest.approx(p_draw_0_0 + p_draw_1_1 / 3, abs=0.02)
    assert probabilities["A", 1] == pytest.approx(
        p_win + p_draw_1_1 / 3 + p_high_draw / 2, abs=0.02
    )
    totals = Counter()
    for (team, position), prob in probabilities.items():
        totals.update({team: prob, position: prob})
    assert list(totals.values()) == pytest.approx([1] * 8)


def test_only_large_leagues_shuffle_simulation_results(inputs_with):
    played = [
        match("2024-09-01", *pair, (index % 3, index % 2), league=teams)
        for teams in ("ABCD", "ABCDE")
        for index, pair in enumerate(permutations(teams, 2))
        if index % 5
    ]
    results = inputs_with(raw_results=played)["raw_results"]
    single_task = project_seasons(results, AS_OF)
    distributed = project_seasons(results, AS_OF, task_teams=4)
    assert "tallies" not in get_query_plan(single_task) and "tallies" in get_query_plan(
        distributed
    )
    probabilities = collect_sorted_rows(single_task)
    assert len(probabilities) == 16 + 25 and probabilities == collect_sorted_rows(
        distributed
    )
