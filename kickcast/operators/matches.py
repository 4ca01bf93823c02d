"""Common views of the results table, shared by many operators."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickcast.functions.columns import record, explode_structs
from kickcast.functions.dates import kicks_off_between, monday_of
from kickcast.functions.outcomes import is_finished
from kickcast.operators.rosters import bucket_by_league, aggregate_per_league
from kickcast.scratch import materialize

# Ratings and confidence tiers look back this many days from the Monday of a match's week.
HISTORY_DAYS = 549


def weekly_matches(results: DataFrame, as_of: date) -> DataFrame:
    """Return matches of any status that kick off from Monday to Sunday of ``as_of``'s week."""
    monday = monday_of(as_of)
    return results.filter(kicks_off_between(monday, monday + timedelta(days=6)))


def history_matches(
    results: DataFrame, as_of: date, lookback_days: int = HISTORY_DAYS
) -> DataFrame:
    """Return matches in the lookback window, which ends before ``as_of``'s week to avoid leakage."""
    monday = monday_of(as_of)
    return results.filter(
        kicks_off_between(monday - timedelta(lookback_days), monday - timedelta(days=1))
    )


def split_by_date_overlap(
    matches: DataFrame, other_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split matches into those whose ``date_key`` occurs in ``other_df`` and the rest.

    The rest cannot join to ``other_df``, so they can skip the shuffle. The collected list is small,
    with at most one entry per calendar day.
    """
    date_keys = other_df.agg(F.collect_set("date_key")).first()[0]
    has_overlap = F.col("date_key").isNotNull() & F.col("date_key").isin(date_keys)
    return matches.filter(has_overlap), matches.filter(~has_overlap)


def meetings(results: DataFrame) -> DataFrame:
    """Return finished matches between two different teams."""
    return results.filter(is_finished() & (F.col("home") != F.col("away")))


def team_appearances(matches: DataFrame) -> DataFrame:
    """Explode each match into two rows, one per team.

    Adds ``home_away``, ``team``, ``opponent``, ``goals_for`` and ``goals_against``.
    """
    side_structs = [
        record(
            home_away=F.lit(side),
            team=F.col(side),
            opponent=F.col(opponent_side),
            goals_for=F.col(f"goals_{side}"),
            goals_against=F.col(f"goals_{opponent_side}"),
        )
        for side, opponent_side in (("home", "away"), ("away", "home"))
    ]
    return matches.select("*", explode_structs(side_structs))


def league_teams(matches: DataFrame) -> DataFrame:
    """Return the distinct ``(league, team)`` pairs from the league, home and away columns."""
    team = F.explode(F.array("home", "away")).alias("team")
    return aggregate_per_league(
        matches, lambda df, league_cols: df.select(*league_cols, team).distinct()
    )


def stored_league_teams(results: DataFrame) -> DataFrame:
    """Materialize ``league_teams`` for date-partitioned results, where teams rarely repeat per task."""
    return materialize(
        league_teams(bucket_by_league(results.select("league", "home", "away")))
    )


def main_leagues(matches: DataFrame) -> DataFrame:
    """Return each ``team`` with the league in which it has the most matches, as ``group``."""
    counts = team_appearances(matches).groupBy("team", "league").count()
    return counts.groupBy("team").agg(
        F.max(F.struct("count", "league"))["league"].alias("group")
    )
