"""Use fixtures to suggest a canonical league for odds leagues that cannot be resolved by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickcast.functions.dates import from_date_key, iso_date
from kickcast.functions.text import strip_to_null
from kickcast.operators.matches import league_teams
from kickcast.operators.ordering import first_per_group
from kickcast.operators.reconcile import TEAM_CUTOFF, unresolved_leagues
from kickcast.operators.shortlists import shortlist_candidates
from kickcast.operators.similar_names import gestalt_pairs
from kickcast.scratch import materialize

_SIDES = ["home", "away"]
_FIXTURE_KEY = [*_SIDES, "day"]


def suggest_leagues(
    raw_odds: DataFrame, results: DataFrame, league_names: DataFrame
) -> DataFrame:
    """For each ``odds_league`` without a canonical name, return the league matching the most events.

    There is no league to block on, so lowercased team names are fuzzy-matched across all leagues,
    with ties going to the name that sorts last. Each event then votes for the league in which its
    teams met on that date or, failing that, the next day, since the odds service uses UTC dates.
    Tied votes go to the league name that sorts first. With no votes, ``league_name`` is null.
    """
    team_cols = [F.lower(strip_to_null(side)).alias(side) for side in _SIDES]
    day = iso_date(F.col("match_date")).alias("day")
    odds_fixtures = materialize(
        raw_odds.select("league", *_SIDES, "match_date").distinct()
    )
    events = (
        odds_fixtures.select(
            strip_to_null("league").alias("odds_league"), *team_cols, day
        )
        .dropna()
        .distinct()
    )
    unresolved = materialize(
        unresolved_leagues(league_teams(odds_fixtures), league_names)
    )
    events = materialize(events.join(unresolved, "odds_league"))

    candidate_days = events.select(
        F.explode(F.array("day", F.date_add("day", 1))).alias("day")
    ).distinct()
    dated_results = results.select("league", *team_cols, from_date_key().alias("day"))
    by_fixture = (
        dated_results.join(materialize(candidate_days), "day")
        .dropna()
        .groupBy(_FIXTURE_KEY)
    )
    fixtures = materialize(by_fixture.agg(F.min("league").alias("league_name")))

    votes = _select_league_by_votes(_fuzzy_match_teams(events, fixtures), fixtures)
    vote_counts = votes.groupBy("odds_league", "league_name").count()
    top_leagues = first_per_group(
        vote_counts, ["odds_league"], [F.desc("count"), "league_name"]
    )
    event_counts = events.groupBy("odds_league").agg(F.count("*").alias("events"))
    return (
        unresolved.join(
            top_leagues.withColumnRenamed("count", "votes"), "odds_league", "left"
        )
        .join(event_counts, "odds_league", "left")
        .fillna(0)
    )


def _fuzzy_match_teams(events: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Replace team names with their best match in ``fixtures``; drop events with an unmatched team."""

    def explode_teams(df: DataFrame, output_col: str) -> DataFrame:
        return df.select(F.explode(F.array(_SIDES)).alias(output_col))

    shortlists = shortlist_candidates(
        explode_teams(events, "name"), explode_teams(fixtures, "option"), TEAM_CUTOFF
    )
    candidates = materialize(shortlists).withColumn("scope", F.col("name"))
    scored_pairs = gestalt_pairs(
        candidates.drop("option"), candidates.drop("name"), TEAM_CUTOFF
    )
    best_match = F.max(F.struct("similarity", "option"))["option"]
    name_mapping = materialize(
        scored_pairs.groupBy("name").agg(best_match.alias("option"))
    )
    for side in _SIDES:
        matched = events.join(name_mapping.withColumnRenamed("name", side), side)
        events = matched.drop(side).withColumnRenamed("option", side)
    return events


def _select_league_by_votes(events: DataFrame, fixtures: DataFrame) -> DataFrame:
    shifted_fixtures = fixtures.withColumn("day", F.date_sub("day", 1))
    next_day_fixtures = shifted_fixtures.withColumnRenamed("league_name", "next_league")
    joined = events.join(fixtures, _FIXTURE_KEY, "left").join(
        next_day_fixtures, _FIXTURE_KEY, "left"
    )
    league = F.coalesce("league_name", "next_league").alias("league_name")
    return joined.select("odds_league", league).dropna()
