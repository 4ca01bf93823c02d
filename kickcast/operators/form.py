"""League standings, recent form and head-to-head records.

Rows are reduced to a few per day before windowing across dates. This bounds window partition size
by the number of days, even when the data is skewed towards one team or pairing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickcast.functions.columns import alias_columns, record
from kickcast.functions.dates import from_date_key, season_of
from kickcast.functions.outcomes import FULL_TIME, is_finished, points
from kickcast.operators.matches import team_appearances
from kickcast.operators.ordering import preceding_rows_window
from kickcast.scratch import materialize
from kickcast.sources.schemas import MATCH_KEY

FORM_MATCHES = 5
RESCHEDULE_DAYS = 180


def league_standings(results: DataFrame) -> DataFrame:
    """Compute standings per league and season. Teams tied on all criteria share a rank."""
    season_key = ["league", "season"]
    scored = F.col("goals_for")
    conceded = F.col("goals_against")
    team_stats = materialize(
        team_appearances(results.filter(is_finished()))
        .groupBy("league", season_of().alias("season"), "team")
        .agg(
            F.count("*").alias("played"),
            F.count_if(scored > conceded).alias("won"),
            F.count_if(scored == conceded).alias("drawn"),
            F.count_if(scored < conceded).alias("lost"),
            F.sum(scored).alias("goals_for"),
            F.sum(conceded).alias("goals_against"),
            F.sum(points(scored, conceded)).alias("points"),
        )
    )
    # Rank only distinct totals, which keeps window partitions small even with millions of teams.
    rank_key = [*season_key, "points", "goals_for", "goals_against"]
    rank_window = preceding_rows_window(
        season_key, [F.desc("points"), (scored - conceded).desc(), scored.desc()]
    )
    rank = F.coalesce(F.sum("count").over(rank_window), F.lit(0)) + 1
    ranks = team_stats.groupBy(*rank_key).count().select(*rank_key, rank.alias("place"))
    return team_stats.join(ranks, rank_key).select(*team_stats.columns, "place")


def team_form(results: DataFrame, num_matches: int = FORM_MATCHES) -> DataFrame:
    """Compute both teams' form over their last finished matches in the league before match day."""
    team_key = ["league", "team"]
    team_day_key = ["league", "team", "date_key"]
    tiebreakers = ["home", "away", "home_away"]
    appearances = team_appearances(results).withColumn("finished", is_finished())

    # Only the last ``num_matches`` finished matches of each day can affect form.
    latest_first = [F.desc(name) for name in ["finished", *tiebreakers]]
    recency_rank = F.row_number().over(
        Window.partitionBy(*team_day_key).orderBy(*latest_first)
    )
    pruned = appearances.withColumn("from_last", recency_rank).filter(
        F.col("from_last") <= num_matches
    )

    form_window = (
        Window.partitionBy(*team_key, "finished")
        .orderBy("date_key", *tiebreakers)
        .rowsBetween(1 - num_matches, Window.currentRow)
    )
    rolling_stats = {
        "games": F.count("*").over(form_window).cast("int"),
        "points": F.sum(points(F.col("goals_for"), F.col("goals_against"))).over(
            form_window
        ),
        "goals_for": F.sum("goals_for").over(form_window),
        "goals_against": F.sum("goals_against").over(form_window),
    }
    # Forward-fill each end-of-day form until the next day with a finished match.
    form_before = F.last("form_after", True).over(
        preceding_rows_window(team_key, ["date_key"])
    )
    daily_form = (
        pruned.repartition(*team_key)
        .withColumn(
            "form_after",
            F.when(F.col("finished"), record(day=from_date_key(), **rolling_stats)),
        )
        .filter(F.col("from_last") == 1)
        .select(*team_day_key, form_before.alias("form"))
    )
    return appearances.join(daily_form, team_day_key).select(
        *MATCH_KEY,
        "home_away",
        *[
            F.coalesce(F.col("form")[name], F.lit(0)).alias(name)
            for name in rolling_stats
        ],
        F.datediff(from_date_key(), "form.day").alias("rest_days"),
    )


def head_to_head(results: DataFrame) -> DataFrame:
    """Compute each match's head-to-head record from finished meetings on earlier dates."""
    pair_day_key = ["first", "second", "date_key"]
    matches = results.withColumns(
        {"first": F.least("home", "away"), "second": F.greatest("home", "away")}
    )
    first_at_home = F.col("home") == F.col("first")
    home_goal_diff = F.col("goals_home") - F.col("goals_away")
    first_goal_diff = F.when(
        is_finished() & (F.col("home") != F.col("away")),
        F.when(first_at_home, home_goal_diff).otherwise(-home_goal_diff),
    )
    aggregations = {
        "meetings": F.count(first_goal_diff),
        "first_wins": F.count_if(first_goal_diff > 0),
        "draws": F.count_if(first_goal_diff == 0),
        "second_wins": F.count_if(first_goal_diff < 0),
    }
    history_window = preceding_rows_window(["first", "second"], ["date_key"])
    meeting_date_key = F.when(F.col("meetings") > 0, F.col("date_key"))
    history = (
        matches.groupBy(*pair_day_key)
        .agg(*alias_columns(aggregations))
        .select(
            *pair_day_key,
            *[
                F.coalesce(F.sum(name).over(history_window), F.lit(0)).alias(name)
                for name in aggregations
            ],
            F.max(meeting_date_key).over(history_window).alias("last_date_key"),
        )
    )
    first_wins = F.col("first_wins")
    second_wins = F.col("second_wins")
    return matches.join(history, pair_day_key).select(
        *MATCH_KEY,
        "meetings",
        F.when(first_at_home, first_wins)
        .otherwise(second_wins)
        .alias("home_team_wins"),
        "draws",
        F.when(first_at_home, second_wins)
        .otherwise(first_wins)
        .alias("away_team_wins"),
        "last_date_key",
    )


def rescheduled_matches(
    results: DataFrame, max_delay_days: int = RESCHEDULE_DAYS
) -> DataFrame:
    """Link each postponed fixture to its next full-time result within ``max_delay_days``."""
    status = F.col("match_status")
    matches = results.filter(status.isin("Postponed", FULL_TIME)).withColumn(
        "day", from_date_key()
    )
    lookahead_window = preceding_rows_window(
        ["league", "home", "away"], [F.desc("date_key")]
    )
    played = F.when(
        status == FULL_TIME, F.struct("date_key", "day", "goals_home", "goals_away")
    )
    delay_days = F.datediff("played.day", "day")
    return (
        matches.withColumn("played", F.last(played, True).over(lookahead_window))
        .filter(status == "Postponed")
        .withColumn("played", F.when(delay_days <= max_delay_days, F.col("played")))
        .select(
            *MATCH_KEY,
            F.col("played.date_key").alias("played_date_key"),
            delay_days.alias("delay_days"),
            "played.goals_home",
            "played.goals_away",
        )
    )
