"""Tests that compare iteratively fitted ratings with direct solutions of their defining equations."""

from collections import Counter, defaultdict
from datetime import date
from itertools import groupby
from random import Random
from statistics import mean

import numpy as np
import pytest

from kickcast.models.solvers import ConvergenceError
from kickcast.models.strengths import FitSettings, fit_strengths
from kickcast.operators.matches import meetings
from kickcast.plans.learning import queries
from kickcast.sources.inputs import Inputs
from tests.builders import match, read_rows
from tests.comparing import assert_same_rows
from tests.plans import written_plans


def played(data_dir: str) -> list[tuple]:
    rows = read_rows(data_dir, "raw_results")
    return [
        r for r in rows if r[7] == "Full Time" and None not in r[5:7] and r[3] != r[4]
    ]


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir"])
def test_strengths_satisfy_fixed_point_equations(spark, request, data):
    data_dir = request.getfixturevalue(data)
    strengths = {
        row[:2]: row for row in queries.fitted_team_strengths(spark, data_dir).collect()
    }

    matches_by_league = defaultdict(list)
    for row in played(data_dir):
        if row[1] and date(2023, 9, 8) <= row[1].date() <= date(2025, 3, 9):
            matches_by_league[row[0]].append(row[3:7])
    team_totals = defaultdict(lambda: np.array([0.0, 10, 10, 10, 10]))
    for league, matches in matches_by_league.items():
        mean_goals = [mean(row[2 + side] for row in matches) for side in (0, 1)]
        for row in matches:
            for side, other_side in ((0, 1), (1, 0)):
                opponent = strengths[league, row[other_side]]
                expected_goals = [
                    mean_goals[side] * opponent.defense,
                    mean_goals[other_side] * opponent.attack,
                ]
                team_totals[league, row[side]] += [
                    1,
                    row[2 + side],
                    row[2 + other_side],
                    *expected_goals,
                ]
    expected = [
        (*team, int(t[0]), t[1] / t[3], t[2] / t[4]) for team, t in team_totals.items()
    ]
    assert_same_rows(strengths.values(), expected)


def test_distributed_fit_matches_single_task_fit(spark, awkward_dir):
    matches_df = meetings(Inputs(spark, awkward_dir)["raw_results"])
    matches_df = matches_df.filter(
        "league = 'North' OR (league = 'Cup' AND home = 'Ash')"
    )
    distributed_df = fit_strengths(
        matches_df, FitSettings(task_pairings=20, tolerance=1e-8)
    )
    assert_same_rows(distributed_df, fit_strengths(matches_df), tolerance=1e-6)


def test_fit_raises_when_not_converged(spark, awkward_dir):
    matches_df = meetings(Inputs(spark, awkward_dir)["raw_results"])
    with pytest.raises(ConvergenceError):
        fit_strengths(matches_df, FitSettings(task_pairings=0, max_sweeps=1))


def test_ratings_match_ridge_regression_solution(spark, awkward_dir):
    matches = played(awkward_dir)
    match_counts = Counter(team for row in matches for team in row[3:5])
    design_matrix = np.array(
        [
            [(row[3] == team) - (row[4] == team) for team in match_counts]
            for row in matches
        ]
    )
    goal_diffs = np.array([row[5] - row[6] for row in matches])
    normal_matrix = design_matrix.T @ design_matrix + 5 * np.eye(len(match_counts))
    ratings = 100 + np.linalg.solve(
        normal_matrix, design_matrix.T @ (goal_diffs - goal_diffs.mean())
    )
    expected = zip(match_counts, match_counts.values(), ratings)
    assert_same_rows(queries.cross_league_ratings(spark, awkward_dir), expected)


def test_elo_matches_sequential_monthly_updates(spark, awkward_dir):
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    sorted_matches = sorted(played(awkward_dir), key=lambda row: row[2])
    for month, matches in groupby(sorted_matches, key=lambda row: row[2] // 100):
        residuals = defaultdict(list)
        for _, _, _, home, away, goals_home, goals_away, *_ in matches:
            result = 0.5 if goals_home == goals_away else float(goals_home > goals_away)
            residual = result - 1 / (1 + 10 ** ((ratings[away] - ratings[home]) / 400))
            residuals[home].append(residual)
            residuals[away].append(-residual)
        for team, values in residuals.items():
            ratings[team] += 60 * mean(values)
            expected.append(
                (team, date(*divmod(month, 100), 1), len(values), ratings[team])
            )
    assert_same_rows(queries.elo_ratings(spark, awkward_dir), expected)


def test_elo_ratings_are_never_broadcast(spark, inputs_with):
    opponent_by_date = {
        "2025-01-01": "Birch",
        "2025-02-01": "Cedar",
        "2025-03-01": "Birch",
    }
    results = [
        match(day, away=away, goals=(1, 0)) for day, away in opponent_by_date.items()
    ]
    with written_plans() as plans:
        assert (
            queries.elo_ratings(spark, inputs_with(raw_results=results).folder).count()
            == 6
        )
    assert len(plans) > 3 and not any("Broadcast" in plan for plan in plans)


def test_connected_components_handle_long_chains_and_star_graphs(spark, inputs_with):
    chain = [f"chain {number}" for number in Random(9).sample(range(999), 100)]
    star = ["hub", *[f"spoke {number}" for number in range(50)]]
    edges = [
        *zip(chain, chain[1:]),
        *[(spoke, "hub") for spoke in star[1:]],
        ("alone", "alone"),
    ]
    results = [match("2025-01-01", *edge, goals=(1, 0)) for edge in edges]
    results += [match("2025-01-02", "hub", chain[0], (1, None))]
    results += [match("2025-01-02", "alone", "new")]

    groups_df = queries.comparable_team_groups(
        spark, inputs_with(raw_results=results).folder
    )

    expected = [chain, star, ["alone"], ["new"]]
    assert_same_rows(
        groups_df, [(team, min(g), len(g)) for g in expected for team in g]
    )
