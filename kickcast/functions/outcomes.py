"""Column expressions for match results, picks, confidence tiers and forecast scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kickcast.functions.columns import lookup_literal, record, total, explode_structs
from kickcast.sources.schemas import OUTCOMES

FULL_TIME = "Full Time"

# Pick IDs. The last two mean equal expected goals with a lean towards one side.
BETS = {"home": 1, "away": 2, "draw": 3, "draw->home": 4, "draw->away": 5}
# The picks that count as correct for each outcome.
WINNING_BETS = {
    "home": ["home", "draw->home"],
    "away": ["away", "draw->away"],
    "draw": ["draw", "draw->home", "draw->away"],
}
# Confidence tier IDs, and the match days of history a team needs for the mid and high tiers.
TIERS = {"low": 1, "mid": 2, "high": 3}
MID_TIER_GAMES = 11
HIGH_TIER_GAMES = 21
# Minimum pick probability that promotes a match between two mid-tier teams to the high tier.
NEAR_CERTAIN_THRESHOLD = 0.85

# Values within this tolerance count as tied, to absorb floating-point error.
TIE_TOLERANCE = 1e-9
# Keeps the log loss finite when a forecast gave the actual outcome zero probability.
LOG_LOSS_FLOOR = 1e-6


def is_finished() -> Column:
    """Return whether a match reached full time and has both goal counts."""
    return (
        F.col("match_status").eqNullSafe(FULL_TIME)
        & F.col("goals_home").isNotNull()
        & F.col("goals_away").isNotNull()
    )


def choose_by_result(
    home: Column | str, draw: Column | str, away: Column | str
) -> Column:
    """Select the value for the match result, or null if either goal count is null."""
    goal_diff = F.col("goals_home") - F.col("goals_away")
    return (
        F.when(goal_diff > 0, home).when(goal_diff == 0, draw).when(goal_diff < 0, away)
    )


def actual_outcome() -> Column:
    return choose_by_result(*OUTCOMES)


def actual_result_id() -> Column:
    return choose_by_result(*[F.lit(BETS[outcome]) for outcome in OUTCOMES])


def prediction_is_correct() -> Column:
    """Return 1 if ``bet_id`` is correct, 0 if not, and null if the score or pick is missing."""
    winning_bet_ids = [
        [BETS[bet] for bet in WINNING_BETS[outcome]] for outcome in OUTCOMES
    ]
    return choose_by_result(
        *[F.col("bet_id").isin(ids) for ids in winning_bet_ids]
    ).cast("int")


def points(goals_for: Column, goals_against: Column) -> Column:
    return (
        F.when(goals_for > goals_against, 3)
        .when(goals_for == goals_against, 1)
        .otherwise(0)
    )


def most_likely_outcome(
    home: Column, draw: Column, away: Column, tie: float = TIE_TOLERANCE
) -> Column:
    """Return the outcome with the highest probability.

    Ties within the relative tolerance ``tie`` are broken in the order home, away, draw.
    """
    tie_threshold = F.greatest(home, draw, away) * (1 - tie)
    return (
        F.when(home >= tie_threshold, "home")
        .when(away >= tie_threshold, "away")
        .otherwise("draw")
    )


def bet_id(bet: Column, home_xg: Column, away_xg: Column) -> Column:
    """Return the ID of a pick, given both teams' expected goals.

    Equal expected goals give equal win probabilities, and ties go to the home team, so such a pick
    can lean home but never away.
    """
    leans_home = (bet == "home") & (F.abs(home_xg - away_xg) < TIE_TOLERANCE)
    return F.when(leans_home, BETS["draw->home"]).otherwise(lookup_literal(bet, BETS))


def team_tier(games: Column) -> Column:
    return (
        F.when(games >= HIGH_TIER_GAMES, "high")
        .when(games >= MID_TIER_GAMES, "mid")
        .otherwise("low")
    )


def match_tier_id(home_tier: Column, away_tier: Column, max_prob: Column) -> Column:
    """Return a prediction's confidence tier ID; low if the team tiers differ or are unknown."""
    shared_tier = F.when(home_tier == away_tier, home_tier)
    return (
        F.when(
            (shared_tier == "high")
            | ((shared_tier == "mid") & (max_prob >= NEAR_CERTAIN_THRESHOLD)),
            TIERS["high"],
        )
        .when(shared_tier == "mid", TIERS["mid"])
        .otherwise(TIERS["low"])
    )


def id_to_name(id_col: Column, ids_by_name: Mapping[str, int]) -> Column:
    return lookup_literal(
        id_col, {id_value: name for name, id_value in ids_by_name.items()}
    )


def outcome_indicators() -> list[Column]:
    """One-hot encode the actual outcome as doubles, in ``OUTCOMES`` order."""
    return [(actual_outcome() == outcome).cast("double") for outcome in OUTCOMES]


def brier_score(probabilities: Sequence[Column]) -> Column:
    """Return the sum of squared errors between a home/draw/away forecast and the actual outcome."""
    errors = [
        forecast - actual
        for forecast, actual in zip(probabilities, outcome_indicators())
    ]
    return total([error * error for error in errors])


def log_loss(probabilities: Sequence[Column]) -> Column:
    return -F.log(F.greatest(choose_by_result(*probabilities), F.lit(LOG_LOSS_FLOOR)))


def unpivot_outcomes(**columns: Sequence[str]) -> Column:
    """Unpivot home/draw/away column triples into three rows, labelled by ``outcome``."""
    return explode_structs(
        record(
            outcome=F.lit(outcome),
            **{
                name: F.col(source_cols[index]) for name, source_cols in columns.items()
            },
        )
        for index, outcome in enumerate(OUTCOMES)
    )
