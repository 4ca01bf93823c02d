"""Tests for trained models: holdout performance against baselines, data leakage and persistence."""

import math
from collections import Counter
from statistics import mean

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from kickcast.models.features import FEATURES, with_features
from kickcast.models.forecasters import forecast_goals, forecast_outcomes
from kickcast.models.low_scores import LowScoreModel
from kickcast.models.store import ModelStore
from kickcast.models.team_matcher import match_teams, score_all_teams
from kickcast.plans.learning import queries
from kickcast.sources.inputs import Inputs
from kickcast.sources.schemas import MATCH_KEY
from tests.builders import match, read_rows
from tests.comparing import assert_same_rows

CUTOFF = 20241201


class HoldoutSplit:
    """Matches from an input directory, split into training and holdout sets at the cutoff date."""

    def __init__(self, spark, folder: str):
        rows = read_rows(folder, "raw_results")
        finished = [
            row for row in rows if row[7] == "Full Time" and None not in row[5:7]
        ]
        self.training = [row[5:7] for row in finished if row[2] < CUTOFF]
        self.goals = {
            (row[0], *row[2:5]): row[5:7] for row in finished if row[2] >= CUTOFF
        }
        self.keys = sorted((row[0], *row[2:5]) for row in rows if row[2] >= CUTOFF)
        self.results = Inputs(spark, folder)["raw_results"]

    def by_match(self, forecasts_df) -> dict:
        rows = forecasts_df.collect()
        assert sorted(row[:4] for row in rows) == self.keys
        return {row[:4]: row for row in rows}

    def log_losses(self, forecasts: dict) -> tuple[float, float]:
        """Return the log loss of the forecasts and of a baseline predicting the training class priors."""

        def get_outcome(goals: tuple) -> str:
            home, away = goals
            return "draw" if home == away else "home_win" if home > away else "away_win"

        class_counts = Counter(map(get_outcome, self.training))
        labels = {key: get_outcome(goals) for key, goals in self.goals.items()}
        return (
            -mean(math.log(forecasts[key][label]) for key, label in labels.items()),
            -mean(
                math.log(class_counts[label] / class_counts.total())
                for label in labels.values()
            ),
        )


@pytest.fixture(scope="module")
def held_out(spark, medium_dir):
    return HoldoutSplit(spark, medium_dir)


def test_features_do_not_leak_same_day_or_future_results(spark, awkward_dir):
    results_df = Inputs(spark, awkward_dir)["raw_results"]
    should_perturb = F.col("date_key") >= 20250305
    overrides = {"goals_home": 9, "goals_away": 0, "match_status": "Full Time"}
    perturbed_df = results_df.withColumns(
        {
            name: F.when(should_perturb, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )
    before_df, after_df = (
        with_features(df).filter("date_key <= 20250305").select(*MATCH_KEY, *FEATURES)
        for df in (results_df, perturbed_df)
    )
    assert_same_rows(before_df, after_df)


def test_classifier_beats_class_prior_baseline(spark, medium_dir, held_out, tmp_path):
    forecasts_df = queries.outcome_classifier(spark, medium_dir, output=str(tmp_path))
    forecasts = held_out.by_match(forecasts_df)
    for row in forecasts.values():
        probabilities = {"home": row.home_win, "away": row.away_win, "draw": row.draw}
        assert min(probabilities.values()) > 0 and sum(
            probabilities.values()
        ) == pytest.approx(1)
        assert row.bet == max(probabilities, key=probabilities.get)
    loss, baseline = held_out.log_losses(forecasts)
    assert loss <= 0.98 * baseline

    store = ModelStore(spark, tmp_path / "models" / "outcomes")
    assert store.scores()["log_loss"] == pytest.approx(loss)
    holdout_df = with_features(held_out.results).filter(F.col("date_key") >= CUTOFF)
    rescored_df = forecast_outcomes(
        PipelineModel.load(store.current_folder()), holdout_df
    )
    assert_same_rows(rescored_df.select(*forecasts_df.columns), forecasts.values())


def test_regression_beats_mean_goals_baseline(spark, medium_dir, held_out, tmp_path):
    forecasts_df = queries.goals_regression(spark, medium_dir, output=str(tmp_path))
    forecasts = held_out.by_match(forecasts_df)
    assert all(0 < goals < math.inf for row in forecasts.values() for goals in row[4:])
    mean_goals = [mean(side) for side in zip(*held_out.training)]
    error = mean(
        math.dist(forecasts[key][4:], goals) ** 2
        for key, goals in held_out.goals.items()
    )
    assert error <= 0.95 * mean(
        math.dist(mean_goals, goals) ** 2 for goals in held_out.goals.values()
    )

    store = ModelStore(spark, tmp_path / "models" / "goals")
    assert store.scores()["mean_squared_error"] == pytest.approx(error / 2)
    holdout_df = with_features(held_out.results).filter(F.col("date_key") >= CUTOFF)
    rescored_df = forecast_goals(PipelineModel.load(store.current_folder()), holdout_df)
    assert_same_rows(rescored_df.select(*forecasts_df.columns), forecasts.values())


def test_low_score_model_beats_class_prior_baseline(
    spark, medium_dir, held_out, tmp_path
):
    forecasts_df = queries.low_score_model_fit(spark, medium_dir, output=str(tmp_path))
    forecasts = held_out.by_match(forecasts_df)
    for *_, phg, pag, rho, home_win, draw, away_win in forecasts.values():
        factors = {
            (0, 0): 1 - phg * pag * rho,
            (0, 1): 1 + phg * rho,
            (1, 0): 1 + pag * rho,
        }
        factors[1, 1] = 1 - rho
        assert min(factors.values()) > 0
        outcome_weights = Counter()
        for home, away in (divmod(cell, 8) for cell in range(64)):
            weight = phg**home * pag**away / math.factorial(home) / math.factorial(away)
            outcome_weights[(home > away) - (home < away)] += weight * factors.get(
                (home, away), 1
            )
        expected = [
            outcome_weights[sign] / outcome_weights.total() for sign in (1, 0, -1)
        ]
        assert [home_win, draw, away_win] == pytest.approx(expected)
    loss, baseline = held_out.log_losses(forecasts)
    assert loss <= 0.98 * baseline

    model_dir = ModelStore(spark, tmp_path / "models" / "low_scores").current_folder()
    holdout_df = held_out.results.filter(F.col("date_key") >= CUTOFF).select(*MATCH_KEY)
    assert_same_rows(
        LowScoreModel.load(spark, model_dir).forecast(holdout_df), forecasts.values()
    )


@pytest.mark.parametrize(
    "query",
    [queries.outcome_classifier, queries.goals_regression, queries.low_score_model_fit],
)
def test_forecasts_unseen_teams_from_single_one_sided_match(spark, inputs_with, query):
    results = [
        match("2024-05-01", goals=(3, 0)),
        match("2025-01-01", "New", "Newer", league="Cup"),
    ]
    (forecast,) = (
        query(spark, inputs_with(raw_results=results).folder)
        .drop("rho", "bet")
        .collect()
    )
    assert all(0 < value < math.inf for value in forecast[4:])


def test_matcher_predicts_holdout_mappings(spark, medium_dir, tmp_path):
    rows = read_rows(medium_dir, "team_names")
    mappings = [
        tuple((row[index] or "").strip(" ") for index in (2, 3, 1)) for row in rows
    ]
    holdout_mappings = {
        mapping for mapping in mappings if all(mapping) and len(mapping[0]) % 2 == 0
    }

    predictions = queries.learned_team_matcher(
        spark, medium_dir, str(tmp_path)
    ).collect()

    assert sorted(row[:2] for row in predictions) == sorted(
        {mapping[:2] for mapping in holdout_mappings}
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    accuracy = mean(row[:3] in holdout_mappings for row in predictions)
    store = ModelStore(spark, tmp_path / "models" / "team_matcher")
    assert accuracy >= 0.95 and store.scores()["accuracy"] == pytest.approx(accuracy)

    canonical_names = {
        "Ashford Utd": "Ashford United",
        "Ashford Utd (W)": "Ashford United Women",
        "RC Ashford": "Racing Ashford",
        "Birchwod City": "Birchwood City",
    }
    columns = ["league_name", "odds_team_name", "team_name"]
    # Build leagues in which 2, 26 and 500 distractor teams share the distinguishing token.
    distractor_counts = [2, 26, 500]
    expected = [
        (f"L{count}", *pair)
        for count in distractor_counts
        for pair in canonical_names.items()
    ]
    distractors = [
        (f"L{count}", None, f"Ashford {n} Club")
        for count in distractor_counts
        for n in range(count)
    ]
    ambiguous = [
        (f"L{count}", name, None)
        for count in distractor_counts
        for name in ("???", "Racing 1 Club")
    ]
    teams_df = spark.createDataFrame([*expected, *distractors, *ambiguous], columns)
    model = PipelineModel.load(store.current_folder())
    best_matches = {
        row[:2]: row[2:] for row in match_teams(model, teams_df, teams_df).collect()
    }
    assert [
        (*mapping[:2], best_matches[mapping[:2]][0]) for mapping in expected
    ] == expected

    all_scores = score_all_teams(model, teams_df, teams_df).collect()
    assert len(all_scores) == sum(6 * (count + 4) for count in distractor_counts)
    ascending_scores = sorted(
        all_scores, key=lambda row: (-row.score, row.team_name), reverse=True
    )
    assert best_matches == {row[:2]: row[2:] for row in ascending_scores}


def test_low_score_model_does_not_cap_expected_goals(spark, inputs_with):
    results = [
        match(f"2024-05-{day:02}", "Ash", "Birch", (14, 0)) for day in range(1, 21)
    ]
    results += [
        match(f"2024-05-{day:02}", "Cedar", "Fir", (1, 1)) for day in range(1, 21)
    ]
    folder = inputs_with(raw_results=[*results, match("2025-01-01")]).folder
    (forecast,) = queries.low_score_model_fit(spark, folder).collect()
    assert forecast.phg > 12
    # All low scores are draws, which drives rho to the bound that keeps the 0-1 factor positive.
    assert 0 < 1 + forecast.phg * forecast.rho < 1e-5
