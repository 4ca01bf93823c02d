"""Detect double round-robin seasons and their missing fixtures."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickcast.functions.dates import current_season, season_of
from kickcast.parallelism import tiled_join
from kickcast.scratch import materialize

SEASON = ["league", "season"]
MIN_TEAMS = 4
# A finished season below this fixture coverage is treated as a cup or a series of friendlies.
COMPLETE_PERCENT = 90


class RoundRobins(NamedTuple):
    """Each season's ``teams`` and missing (``unlisted``) fixtures; both include the team count."""

    teams: DataFrame
    unlisted: DataFrame


def find_round_robins(matches: DataFrame, min_coverage_percent: int) -> RoundRobins:
    """Find seasons whose matches cover at least ``min_coverage_percent`` of possible fixtures.

    A season's teams are those that appear both at home and away. Seasons are filtered on counts
    before fixtures are generated, which bounds the output to a fixed multiple of the match count,
    however many teams a friendly league has.
    """
    recorded = materialize(matches.select(*SEASON, "home", "away").distinct())
    home_teams, away_teams = (
        recorded.select(*SEASON, F.col(side).alias("team")) for side in ("home", "away")
    )
    teams = materialize(home_teams.intersect(away_teams))

    valid_fixtures = recorded.filter(F.col("home") != F.col("away"))
    for side in ("home", "away"):
        valid_fixtures = valid_fixtures.join(
            teams.toDF(*SEASON, side), [*SEASON, side], "left_semi"
        )
    team_counts = teams.groupBy(*SEASON).agg(F.count("*").alias("teams"))
    num_teams = F.col("teams")
    is_covered = 100 * F.col("count") >= min_coverage_percent * num_teams.cast(
        "double"
    ) * (num_teams - 1)
    seasons = team_counts.join(valid_fixtures.groupBy(*SEASON).count(), SEASON)
    seasons = seasons.filter((num_teams >= MIN_TEAMS) & is_covered).drop("count")

    season_teams = materialize(teams.join(seasons, SEASON))
    with_counts = season_teams.withColumns(
        {"left_rows": num_teams, "right_rows": num_teams}
    )
    home, away = (
        with_counts.withColumnRenamed("team", side) for side in ("home", "away")
    )
    fixtures = tiled_join(home, away.drop("teams"), SEASON).filter(
        F.col("home") != F.col("away")
    )
    return RoundRobins(
        season_teams, fixtures.join(recorded, recorded.columns, "left_anti")
    )


def missing_fixtures(results: DataFrame, as_of: date) -> DataFrame:
    """Return fixtures missing from seasons ended before ``as_of``, with the date range to refetch.

    Matches of any status count. Names are trimmed and lowercased for both comparison and output.
    """
    normalized_names = {
        name: F.lower(F.trim(name)) for name in ("league", "home", "away")
    }
    past_results = results.withColumns({**normalized_names, "season": season_of()})
    past_results = past_results.filter(F.col("season") < current_season(as_of))
    date_ranges = past_results.groupBy(*SEASON).agg(
        F.min("date_key").alias("first_date_key"),
        F.max("date_key").alias("last_date_key"),
    )
    missing = find_round_robins(past_results, COMPLETE_PERCENT).unlisted
    return missing.select(*SEASON, "home", "away", "teams").join(date_ranges, SEASON)
