"""Point-in-time team and league features, using only data from before each match date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickcast.functions.columns import alias_columns
from kickcast.functions.dates import from_date_key
from kickcast.functions.outcomes import is_finished
from kickcast.operators.matches import team_appearances
from kickcast.scratch import materialize

# Smoothing prior (pseudo-matches and goals per side), so that new teams start out as average.
PRIOR_GAMES = 6.0
PRIOR_GOALS = 1.5
# Lookback window for the form features.
FORM_DAYS = 120

_TEAM_FEATURES = ["attack", "defense", "attack_form", "defense_form"]
FEATURES = [
    *[f"{side}_{feature}" for side in ("home", "away") for feature in _TEAM_FEATURES],
    "league_home_goals",
    "league_away_goals",
]


def with_features(results: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` columns: log goal rates over finished matches on earlier dates.

    Goals are pre-aggregated by day, so windows hold one row per day even for the largest league.
    """
    team_key, league_key = ["team"], ["league"]
    rates = [
        _log_rate(team_key, goals_col, lookback_days)
        for lookback_days in (None, FORM_DAYS)
        for goals_col in ("goals_for", "goals_against")
    ]
    team_stats = _daily_goals(
        team_appearances(results), team_key, ["goals_for", "goals_against"]
    )
    team_stats = materialize(
        team_stats.select(
            "team", "date_key", *alias_columns(dict(zip(_TEAM_FEATURES, rates)))
        )
    )
    league_stats = _daily_goals(
        results, league_key, ["goals_home", "goals_away"]
    ).select(
        "league",
        "date_key",
        _log_rate(league_key, "goals_home").alias("league_home_goals"),
        _log_rate(league_key, "goals_away").alias("league_away_goals"),
    )
    matches = results.join(league_stats, ["league", "date_key"])
    for side in ("home", "away"):
        columns = [f"{side}_{feature}" for feature in _TEAM_FEATURES]
        matches = matches.join(
            team_stats.toDF(side, "date_key", *columns), [side, "date_key"]
        )
    return matches


def _daily_goals(
    df: DataFrame, key: Sequence[str], goals_cols: Sequence[str]
) -> DataFrame:
    aggregations = {
        name: F.sum(F.when(is_finished(), F.col(name))) for name in goals_cols
    }
    aggregations["games"] = F.count_if(is_finished())
    daily_totals = df.groupBy(*key, "date_key").agg(*alias_columns(aggregations))
    return daily_totals.withColumn("day", F.unix_date(from_date_key()))


def _log_rate(
    key: Sequence[str], goals_col: str, lookback_days: int | None = None
) -> Column:
    window = Window.partitionBy(*key).orderBy("day")

    def cumulative_sum(column: str, days_ago: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, -days_ago)
        return F.coalesce(F.sum(column).over(frame), F.lit(0))

    def lookback_sum(column: str) -> Column:
        return (
            cumulative_sum(column, 1) - cumulative_sum(column, lookback_days + 1)
            if lookback_days
            else cumulative_sum(column, 1)
        )

    return F.log(
        (lookback_sum(goals_col) + PRIOR_GAMES * PRIOR_GOALS)
        / (lookback_sum("games") + PRIOR_GAMES)
    )
