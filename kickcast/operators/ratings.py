"""Attack and defense ratings from rolling history, and the expected goals derived from them.

Teams are rated per league and separately at home and away, for each week with such a fixture.
History is aggregated per team before any join, so a team with a very large number of matches
contributes only one row per week.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickcast.buckets import BucketSpec
from kickcast.functions.columns import alias_columns, record, total
from kickcast.functions.dates import kicks_off_between, monday_of, week_start
from kickcast.functions.outcomes import FULL_TIME, team_tier
from kickcast.operators.dimensions import Dimensions, with_league_id, with_team_id
from kickcast.operators.matches import HISTORY_DAYS, team_appearances, history_matches
from kickcast.operators.rosters import bucket_by_league, aggregate_per_league
from kickcast.parallelism import prepare_for_skew_join
from kickcast.scratch import materialize

TEAM_SIDE = ["league", "team", "home_away"]
LEAGUE_WEEK = ["league", "home_away", "week_start"]


@dataclass(frozen=True)
class RatingRules:
    """The lookback window for ratings, and whether goals per game are truncated to integers."""

    history_days: int = HISTORY_DAYS
    per_game: Literal["truncate", "exact"] = "truncate"

    def __post_init__(self) -> None:
        if self.history_days < 1 or self.per_game not in ("truncate", "exact"):
            raise ValueError(f"Invalid rating rules: {self}")

    def rate(self, goals: Column, match_count: Column) -> Column:
        """Return goals per game, treating an empty history as one match with no goals."""
        mean = goals / F.greatest(match_count, F.lit(1))
        return F.floor(mean) if self.per_game == "truncate" else mean


DEFAULT_RULES = RatingRules()


def team_scores(
    results: DataFrame, as_of: date, rules: RatingRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate match history per league for the teams that play in the week of ``as_of``."""
    monday = monday_of(as_of)
    in_date_range = kicks_off_between(
        monday - timedelta(rules.history_days), monday + timedelta(days=6)
    )
    days_back = _days_before(monday)
    in_history = F.col("days_back") >= 0
    played_on = F.when(
        in_history & (F.col("match_status") == FULL_TIME), F.col("days_back")
    )
    totals = record(
        **_goal_totals(in_history),
        games=_count_distinct_days(played_on, rules.history_days),
    )
    fixture_count = F.count_if(~in_history).alias("fixtures")

    def aggregate_teams(matches: DataFrame, league_keys: list[str]) -> DataFrame:
        appearances = team_appearances(matches.withColumn("days_back", days_back))
        return appearances.groupBy(*league_keys, "team", "home_away").agg(
            fixture_count, totals.alias("history")
        )

    teams = aggregate_per_league(
        bucket_by_league(results.filter(in_date_range).drop("date_key", "update_date")),
        aggregate_teams,
    )
    history = teams.filter(F.col("fixtures") > 0).withColumn(
        "week_start", F.lit(monday)
    )
    return _aggregate_scores(history, F.col("history"), rules)


def weekly_team_scores(
    results: DataFrame, rules: RatingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``team_scores`` for every week in the results at once."""
    history = weekly_history(results, [rules.history_days])
    return _aggregate_scores(history, F.col(f"history_{rules.history_days}"), rules)


def weekly_history(results: DataFrame, lookbacks: Iterable[int]) -> DataFrame:
    """Return totals over the preceding days as ``history_<days>``, per team, side and week played.

    Each lookback window consists of whole weeks plus the last days of one more week. Weekly totals
    and running sums are therefore sufficient, which avoids a range join between matches and weeks.
    """
    lookbacks = sorted(set(lookbacks))
    tail_lengths = sorted({7} | {days % 7 for days in lookbacks})
    dated_results = results.filter(F.col("date_time").isNotNull()).withColumns(
        {"week_start": match_week(), "weekday": F.weekday("date_time")}
    )
    detail_cols = [
        "week_start",
        "weekday",
        "match_status",
        "goals_for",
        "goals_against",
    ]
    appearances = team_appearances(dated_results).select(*TEAM_SIDE, *detail_cols)
    weekly_totals = (
        # Teams rarely play twice a week, so pre-aggregating would only shuffle their rows twice.
        BucketSpec.fitting(appearances)
        .by(appearances, TEAM_SIDE)
        .groupBy(*TEAM_SIDE, "week_start")
        .agg(
            F.count("*").alias("fixtures"),
            *[
                _week_totals(tail_days).alias(f"last_{tail_days}")
                for tail_days in tail_lengths
            ],
        )
        .withColumn("monday", F.unix_date("week_start"))
    )
    history_cols = [
        _totals_before_week(days).alias(f"history_{days}") for days in lookbacks
    ]
    return weekly_totals.select(*TEAM_SIDE, "week_start", "fixtures", *history_cols)


def league_scores(scores: DataFrame) -> DataFrame:
    """Return the unweighted mean of the teams' goals per game, by league, side and week."""
    return scores.groupBy(*LEAGUE_WEEK).agg(
        F.avg("goals_scored_per_game").alias("avg_scored"),
        F.avg("goals_received_per_game").alias("avg_received"),
    )


def strength(rate: Column, league_mean: Column) -> Column:
    """Normalize a rate by the league mean. A zero rate would rule out goals, so it yields the mean."""
    return F.when(rate > 0, F.try_divide(rate, league_mean)).otherwise(league_mean)


def team_ratings(scores: DataFrame) -> DataFrame:
    """Join team rates to their league means and derive ``attack`` and ``defense``."""
    rates = materialize_rates(scores)
    return _with_relative_strengths(rates, prepare_for_skew_join(league_scores(rates)))


def materialize_rates(scores: DataFrame) -> DataFrame:
    """Materialize the score columns that ratings need, for reuse at team and league level."""
    return materialize(scores.drop("matches", "goals_scored", "goals_received"))


def ratings_with_ids(rates: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build ratings with ``team_id`` from ``materialize_rates``; ``league_id`` is joined via the means."""
    ratings = _with_relative_strengths(
        rates, with_league_id(league_scores(rates), dimensions)
    )
    return with_team_id(ratings, dimensions, "team", "team_id")


def match_week() -> Column:
    return week_start(F.to_date("date_time"))


def with_home_away_ratings(
    matches: DataFrame, ratings: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join ``columns`` from both teams' ratings for the match week, suffixed with their side."""
    matches = matches.withColumn("week_start", match_week())
    for side in ("home", "away"):
        side_ratings = ratings.filter(F.col("home_away") == side).select(
            "league",
            F.col("team").alias(side),
            "week_start",
            *[F.col(name).alias(f"{name}_{side}") for name in columns],
        )
        matches = matches.join(side_ratings, ["league", side, "week_start"])
    return matches


def expected_goals(
    matches: DataFrame, ratings: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Add both teams' ratings and the expected home and away goals, ``phg`` and ``pag``."""
    columns = ["attack", "defense", "avg_scored", "avg_received", "games", *also]
    return with_home_away_ratings(matches, ratings, columns).withColumns(
        {
            "phg": F.col("attack_home")
            * F.col("defense_away")
            * F.col("avg_scored_home"),
            "pag": F.col("attack_away")
            * F.col("defense_home")
            * F.col("avg_scored_away"),
        }
    )


def team_liability(
    results: DataFrame,
    dimensions: Dimensions,
    as_of: date,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Count each team's recent days with a full-time match, home and away, and assign tiers."""
    finished_matches = history_matches(results, as_of, history_days).filter(
        F.col("match_status") == FULL_TIME
    )
    days_back = F.col("days_back")
    counts = {
        f"{side}_games": _count_distinct_days(
            F.when(F.col("home_away") == side, days_back), history_days
        )
        for side in ("home", "away")
    }
    games_per_team = (
        team_appearances(
            finished_matches.withColumn("days_back", _days_before(monday_of(as_of)))
        )
        .groupBy(F.col("league").alias("league_name"), F.col("team").alias("team_name"))
        .agg(*alias_columns(counts))
    )
    league_names = dimensions.leagues.select("league_id", "league_name")
    return (
        dimensions.teams.join(league_names, "league_id", "left")
        .join(games_per_team, ["league_name", "team_name"], "left")
        .fillna(0, list(counts))
        .select(
            "team_id",
            "league_id",
            *counts,
            team_tier(F.col("home_games")).alias("home_liability"),
            team_tier(F.col("away_games")).alias("away_liability"),
        )
    )


def _with_relative_strengths(rates: DataFrame, league_means: DataFrame) -> DataFrame:
    return rates.join(league_means, LEAGUE_WEEK).withColumns(
        {
            "attack": strength(F.col("goals_scored_per_game"), F.col("avg_scored")),
            "defense": strength(
                F.col("goals_received_per_game"), F.col("avg_received")
            ),
        }
    )


def _aggregate_scores(
    teams: DataFrame, history: Column, rules: RatingRules
) -> DataFrame:
    """Return totals and per-game rates. Only the totals are scaled by the week's fixture count."""
    fixture_count = F.col("fixtures")
    match_count = history["matches"]
    return teams.select(
        *TEAM_SIDE,
        (F.greatest(match_count, F.lit(1)) * fixture_count).alias("matches"),
        (history["goals_scored"] * fixture_count).alias("goals_scored"),
        (history["goals_received"] * fixture_count).alias("goals_received"),
        rules.rate(history["goals_scored"], match_count).alias("goals_scored_per_game"),
        rules.rate(history["goals_received"], match_count).alias(
            "goals_received_per_game"
        ),
        "week_start",
        history["games"].alias("games"),
    )


def _goal_totals(condition: Column) -> dict[str, Column]:
    """Aggregate appearances of any status that meet ``condition`` and have non-null ``goals_for``."""
    is_counted = condition & F.col("goals_for").isNotNull()
    goals_received = F.coalesce("goals_against", F.lit(0))
    return {
        "matches": F.count_if(is_counted),
        "goals_scored": F.sum(F.when(is_counted, F.col("goals_for")).otherwise(0)),
        "goals_received": F.sum(F.when(is_counted, goals_received).otherwise(0)),
    }


def _week_totals(tail_days: int) -> Column:
    in_tail = F.col("weekday") >= 7 - tail_days
    played_on = F.when(in_tail & (F.col("match_status") == FULL_TIME), F.col("weekday"))
    return record(**_goal_totals(in_tail), games=_count_distinct_days(played_on, 7))


def _totals_before_week(days: int) -> Column:
    # Team comes first: its names have shorter common prefixes, which makes the sort cheaper.
    team_window = Window.partitionBy("team", "league", "home_away").orderBy("monday")
    partial_week_offset = -7 * (days // 7 + 1)

    def sum_over_range(column: str, start: int, end: int) -> Column:
        return F.coalesce(
            F.sum(column).over(team_window.rangeBetween(start, end)), F.lit(0)
        )

    totals = {
        name: sum_over_range(f"last_7.{name}", Window.unboundedPreceding, -7)
        - sum_over_range(
            f"last_7.{name}", Window.unboundedPreceding, partial_week_offset
        )
        + sum_over_range(
            f"last_{days % 7}.{name}", partial_week_offset, partial_week_offset
        )
        for name in ("matches", "goals_scored", "goals_received", "games")
    }
    return record(**totals)


def _days_before(monday: date) -> Column:
    """Return the match's age in days, where the Sunday before ``monday`` is 0."""
    return F.datediff(F.lit(monday), F.to_date("date_time")) - 1


def _count_distinct_days(day: Column, num_days: int) -> Column:
    """Return an aggregate that counts distinct day offsets from 0 to ``num_days - 1``.

    A bitmap can be merged before the shuffle, whereas a distinct count shuffles a row per day.
    """
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), day % 64)
    word_index = F.shiftright(day, 6)
    words = [
        F.bit_or(F.when(word_index == index, bit_mask).otherwise(0))
        for index in range(num_days // 64 + 1)
    ]
    return total(F.bit_count(word) for word in words).cast("long")
