"""Queries for each stage of the prediction model, from history to settlement and evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kickcast.jobs import predictions as jobs
from kickcast.operators import (
    dimensions,
    evaluation,
    matches,
    predictions,
    ratings,
    scorelines,
)
from kickcast.operators.predictions import PREDICTION_COLUMNS, expected_goals_of_week
from kickcast.operators.ratings import TEAM_SIDE, RatingRules
from kickcast.plans.common import (
    AS_OF,
    extended_dimensions,
    open_inputs,
    open_run,
    predicted,
    predictions_of_all_weeks,
    read_input,
)
from kickcast.sources.schemas import MATCH_KEY


def weekly_matches(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the matches to predict for the week."""
    return matches.weekly_matches(read_input(spark, data_dir, "raw_results"), as_of)


def history_window(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the matches in the lookback window used for the week's ratings and tiers."""
    return matches.history_matches(read_input(spark, data_dir, "raw_results"), as_of)


def team_scores(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return historical goals scored and conceded by the week's teams, at home and away."""
    return _compute_team_scores(spark, data_dir, as_of).drop("week_start", "games")


def league_scores(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each league's mean home and away goals per game across the week's teams."""
    return ratings.league_scores(_compute_team_scores(spark, data_dir, as_of)).drop(
        "week_start"
    )


def team_ratings(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return attack and defense ratings for the week's teams, relative to their league."""
    ratings_df = ratings.team_ratings(_compute_team_scores(spark, data_dir, as_of))
    return ratings_df.select(
        *TEAM_SIDE, "avg_scored", "avg_received", "attack", "defense"
    )


def expected_goals(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return both teams' ratings and expected goals for each match of the week."""
    rating_columns = ["attack_home", "defense_home", "attack_away", "defense_away"]
    return _compute_expected_goals(spark, data_dir, as_of, "date_time", *rating_columns)


def poisson_pmf(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return both teams' Poisson goal distributions for each match of the week."""
    return scorelines.goal_distribution(_compute_expected_goals(spark, data_dir, as_of))


def scoreline_grid(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Write the probability of every scoreline for each match of the week; return the table."""
    _, warehouse = open_run(spark, data_dir, output)
    jobs.write_scorelines(warehouse, _compute_expected_goals(spark, data_dir, as_of))
    return warehouse["int_match_probabilities"]


def match_outcomes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return home/draw/away probabilities and the most likely outcome for the week's matches."""
    return scorelines.with_outcomes(
        _compute_expected_goals(spark, data_dir, as_of, "date_time")
    )


def goal_markets(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the week's most likely scores and over-2.5 and both-teams-to-score probabilities."""
    return scorelines.with_goal_markets(
        _compute_expected_goals(spark, data_dir, as_of)
    ).drop("phg", "pag")


def team_liability(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return how much recent match history is available for each team, at home and away."""
    inputs = open_inputs(spark, data_dir)
    return ratings.team_liability(
        inputs["raw_results"], extended_dimensions(inputs), as_of
    )


def match_predictions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Write the week's match predictions to the predictions fact table and return them."""
    inputs, warehouse = open_run(spark, data_dir, output)
    jobs.predict_week(inputs, warehouse, as_of)
    week_df = matches.weekly_matches(warehouse["fact_match_predictions"], as_of)
    return week_df.select(*PREDICTION_COLUMNS)


def ranked_predictions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the week's ranked predictions with labels, country and flag."""
    inputs = open_inputs(spark, data_dir)
    week_df, match_dims = predicted(
        inputs, partial(expected_goals_of_week, as_of=as_of)
    )
    countries = dimensions.country_dimension(inputs["country_flags"])
    leagues = dimensions.with_countries(
        match_dims.leagues, inputs["league_names"], countries
    )
    return predictions.rank_predictions(week_df, leagues, countries)


def prediction_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill predictions for all weeks without look-ahead bias; return the fact table."""
    inputs, warehouse = open_run(spark, data_dir, output)
    jobs.backfill_predictions(inputs, warehouse)
    return warehouse["fact_match_predictions"].drop("created_at")


def match_settlement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Settle every match against that week's prediction; return the results fact table."""
    inputs, warehouse = open_run(spark, data_dir, output)
    jobs.backfill_settlement(inputs, warehouse)
    return warehouse["fact_match_results"].drop("created_at")


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accuracy of settled predictions by league, tier and pick, with all subtotals."""
    settled = predictions.filter_decided(
        predictions_of_all_weeks(open_inputs(spark, data_dir))
    )
    return evaluation.accuracy_cube(settled)


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed outcome frequencies, per tier."""
    return evaluation.calibration(
        predictions_of_all_weeks(open_inputs(spark, data_dir))
    )


def model_parameter_sweep(
    spark: SparkSession, data_dir: str, history_days: Sequence[int] = (183, 366, 549)
) -> DataFrame:
    """Backtest the model over several lookback windows, with truncated and exact goal rates."""
    variants = [
        RatingRules(days, mode)
        for days in history_days
        for mode in ("truncate", "exact")
    ]
    return evaluation.backtest(read_input(spark, data_dir, "raw_results"), variants)


def poisson_goal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each league's observed goal counts with those expected under a Poisson model."""
    return evaluation.poisson_fit(read_input(spark, data_dir, "raw_results"))


def _compute_team_scores(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return ratings.team_scores(read_input(spark, data_dir, "raw_results"), as_of)


def _compute_expected_goals(
    spark: SparkSession, data_dir: str, as_of: date, *columns: str
) -> DataFrame:
    week_df = expected_goals_of_week(read_input(spark, data_dir, "raw_results"), as_of)
    return week_df.select(*MATCH_KEY, *columns, "phg", "pag")
