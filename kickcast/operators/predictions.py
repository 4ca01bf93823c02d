"""Predictions for one week or for all weeks, and their settlement against the results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.functions import outcomes
from kickcast.functions.columns import all_not_null
from kickcast.operators import ratings
from kickcast.operators.dimensions import (
    Dimensions,
    match_id,
    with_match_ids,
    with_match_ids_bucketed,
)
from kickcast.operators.matches import split_by_date_overlap, weekly_matches
from kickcast.operators.ordering import with_block_and_row_number, with_row_number
from kickcast.operators.ratings import DEFAULT_RULES, RatingRules
from kickcast.operators.scorelines import with_outcomes
from kickcast.sources.schemas import MATCH_KEY

_TEAM_IDS = ["home_team_id", "away_team_id"]
IDENTITY_COLUMNS = [*MATCH_KEY, "match_id", "league_id", "date_time", *_TEAM_IDS]
_PICK_COLUMNS = ["max_prob", "bet_id", "phg", "pag", "liability_id"]
PREDICTION_COLUMNS = [*IDENTITY_COLUMNS, *_PICK_COLUMNS]
_OUTCOME_COLUMNS = [
    "goals_home",
    "goals_away",
    "actual_result_id",
    "prediction_is_correct",
]
SETTLEMENT_COLUMNS = [*PREDICTION_COLUMNS, *_OUTCOME_COLUMNS]


def expected_goals_of_week(
    results: DataFrame, as_of: date, rules: RatingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the matches in ``as_of``'s week with both teams' ratings and expected goals."""
    team_ratings = ratings.team_ratings(ratings.team_scores(results, as_of, rules))
    return ratings.expected_goals(weekly_matches(results, as_of), team_ratings)


def expected_goals_of_all_weeks(
    results: DataFrame, rules: RatingRules = DEFAULT_RULES
) -> DataFrame:
    """Return expected goals for every match with a kick-off, using ratings as of its own week."""
    team_ratings = ratings.team_ratings(ratings.weekly_team_scores(results, rules))
    return ratings.expected_goals(results, team_ratings)


def with_pick(expected_goals: DataFrame) -> DataFrame:
    """Add the outcome probabilities, the most likely outcome and its ``bet_id``."""
    bet_id = outcomes.bet_id(F.col("bet"), F.col("phg"), F.col("pag"))
    return with_outcomes(expected_goals).withColumn("bet_id", bet_id)


def predict(expected_goals: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add probabilities, ids, the pick and its confidence tier, and round the expected goals.

    A team without an id has no graded history, so its match gets the lowest tier.
    """
    return _with_tier_and_rounded_goals(
        with_pick(with_match_ids(expected_goals, dimensions))
    )


def rates_of_all_weeks(
    results: DataFrame, rules: RatingRules = DEFAULT_RULES
) -> DataFrame:
    return ratings.materialize_rates(ratings.weekly_team_scores(results, rules))


def predict_all_weeks(
    results: DataFrame, rates: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Like ``predict``, but using the output of ``rates_of_all_weeks``.

    The ratings already include the ids, so the matches are joined only once for each side.
    """
    team_ratings = ratings.ratings_with_ids(rates, dimensions)
    expected_goals = ratings.expected_goals(
        results, team_ratings, also=["league_id", "team_id"]
    )
    team_id_renames = {
        f"team_id_{side}": f"{side}_team_id" for side in ("home", "away")
    }
    renamed = expected_goals.withColumnsRenamed(
        {"league_id_home": "league_id", **team_id_renames}
    )
    return _with_tier_and_rounded_goals(
        with_pick(renamed.drop("league_id_away").withColumn("match_id", match_id()))
    )


def with_correctness(matches: DataFrame) -> DataFrame:
    """Evaluate ``bet_id`` against the actual goals, regardless of match status."""
    return matches.withColumns(
        {
            "actual_result_id": outcomes.actual_result_id(),
            "prediction_is_correct": outcomes.prediction_is_correct(),
        }
    )


def settle_predictions(
    results: DataFrame,
    dimensions: Dimensions,
    predictions: DataFrame,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Left-join matches to their stored predictions and settle them, keeping ``extra_cols``."""
    picks = predictions.select(*MATCH_KEY, *_PICK_COLUMNS, *extra_cols)
    overlapping, non_overlapping = split_by_date_overlap(
        with_match_ids_bucketed(results, dimensions), picks
    )
    matches = overlapping.join(picks, MATCH_KEY, "left").unionByName(
        non_overlapping, allowMissingColumns=True
    )
    return settle_in_place(matches, extra_cols)


def settle_in_place(matches: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Settle rows that have both a prediction and goals. Null the pick if a team id is missing."""
    has_team_ids = all_not_null(_TEAM_IDS)
    masked = matches.withColumns(
        {
            name: F.when(has_team_ids, F.col(name))
            for name in [*_PICK_COLUMNS, *extra_cols]
        }
    )
    return with_correctness(masked).select(*SETTLEMENT_COLUMNS, *extra_cols)


def filter_decided(predictions: DataFrame) -> DataFrame:
    """Keep and settle the predictions that have both team ids and both actual goal counts."""
    required_cols = [*_TEAM_IDS, "goals_home", "goals_away"]
    return settle_in_place(predictions.filter(all_not_null(required_cols)))


def rank_predictions(
    predictions: DataFrame, leagues: DataFrame, countries: DataFrame
) -> DataFrame:
    """Rank predictions overall and per league by descending confidence, and add display labels."""
    order = [F.desc("liability_id"), F.round("max_prob", 9).desc(), *MATCH_KEY]
    projected = predictions.select(
        *MATCH_KEY, "league_id", "max_prob", "bet_id", "liability_id"
    )
    ranked = with_block_and_row_number(projected, order, "rank_no")
    league_countries = leagues.join(countries, "country_id").select(
        "league_id", "country_name", "flag_url"
    )
    return (
        with_row_number(ranked, ["league"], ["rank_no"], "league_rank_no")
        .join(league_countries, "league_id", "left")
        .select(
            *MATCH_KEY,
            "rank_no",
            "league_rank_no",
            "max_prob",
            outcomes.id_to_name(F.col("bet_id"), outcomes.BETS).alias("bet_name"),
            outcomes.id_to_name(F.col("liability_id"), outcomes.TIERS).alias(
                "liability_name"
            ),
            "country_name",
            "flag_url",
        )
    )


def _with_tier_and_rounded_goals(picks: DataFrame) -> DataFrame:
    home_tier, away_tier = (
        F.when(
            F.col(f"{side}_team_id").isNotNull(),
            outcomes.team_tier(F.col(f"games_{side}")),
        )
        for side in ("home", "away")
    )
    return picks.withColumns(
        {
            "liability_id": outcomes.match_tier_id(
                home_tier, away_tier, F.col("max_prob")
            ),
            "phg": _round_goals(F.col("phg")),
            "pag": _round_goals(F.col("pag")),
        }
    )


def _round_goals(expected_goals: Column) -> Column:
    """Round half up, tolerating floating-point error beyond the ninth decimal place."""
    return F.floor(expected_goals + (0.5 + 0.5e-9))
