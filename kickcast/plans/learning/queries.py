"""Queries that fit ratings or train a model. Models are saved under ``<output>/models``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickcast.models import (
    forecasters,
    low_scores,
    recalibration,
    strengths,
    team_scale,
)
from kickcast.models.projection import project_seasons
from kickcast.models.store import ModelStore
from kickcast.models.team_matcher import train_team_matcher
from kickcast.operators.matches import history_matches, meetings
from kickcast.operators.predictions import filter_decided
from kickcast.plans.common import (
    AS_OF,
    open_inputs,
    predictions_of_all_weeks,
    read_input,
)
from kickcast.scratch import new_scratch_path
from kickcast.sources.schemas import MATCH_KEY, PROBABILITIES

# Forecasters are trained on matches before this date and evaluated on the rest (the holdout set).
TRAINING_CUTOFF = date(2024, 12, 1)


def fitted_team_strengths(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Fit opponent-adjusted attack and defense per league over the model's lookback window."""
    history = history_matches(read_input(spark, data_dir, "raw_results"), as_of)
    return strengths.fit_strengths(meetings(history))


def season_projection(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each team's probability of each final position in its league's current season."""
    return project_seasons(read_input(spark, data_dir, "raw_results"), as_of)


def cross_league_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all teams on a common scale, where a difference of 1 equals one goal."""
    return team_scale.goal_difference_ratings(
        read_input(spark, data_dir, "raw_results")
    )


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's Elo rating after every month in which it played."""
    return team_scale.elo_ratings(read_input(spark, data_dir, "raw_results"))


def comparable_team_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the graph of teams linked by played matches."""
    return team_scale.connected_team_groups(read_input(spark, data_dir, "raw_results"))


def probability_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monotonic calibration curve per tier, mapping top probability to observed hit rate."""
    decided_predictions = filter_decided(
        predictions_of_all_weeks(open_inputs(spark, data_dir))
    )
    return recalibration.calibration_curves(decided_predictions)


def low_score_model_fit(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Forecast holdout matches with time-decayed strengths and a low-score correction."""
    results = read_input(spark, data_dir, "raw_results")
    store = _get_model_store(spark, output, "low_scores")
    forecasts = low_scores.train_low_score_model(results, cutoff, store)
    return forecasts.select(*MATCH_KEY, "phg", "pag", "rho", *PROBABILITIES)


def outcome_classifier(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Forecast the outcomes of holdout matches with a classifier trained on ratings and form."""
    results = read_input(spark, data_dir, "raw_results")
    store = _get_model_store(spark, output, "outcomes")
    forecasts = forecasters.train_outcome_classifier(results, cutoff, store)
    return forecasts.select(*MATCH_KEY, *PROBABILITIES, "bet")


def goals_regression(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Forecast the goals in holdout matches with a regression on ratings and form."""
    results = read_input(spark, data_dir, "raw_results")
    store = _get_model_store(spark, output, "goals")
    forecasts = forecasters.train_goals_regression(results, cutoff, store)
    return forecasts.select(*MATCH_KEY, "phg", "pag")


def learned_team_matcher(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a team name matcher on leagues with odd-length names and apply it to the rest."""
    is_training = F.length("league_name") % 2 == 1
    team_names = read_input(spark, data_dir, "team_names")
    return train_team_matcher(
        team_names, is_training, _get_model_store(spark, output, "team_matcher")
    )


def _get_model_store(spark: SparkSession, output: str | None, model: str) -> ModelStore:
    return ModelStore(spark, f"{output or new_scratch_path(spark)}/models/{model}")
