"""Dimension tables with dense, immutable surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickcast.functions.outcomes import BETS, TIERS
from kickcast.functions.text import name_key, trim_to_null
from kickcast.operators.matches import stored_league_teams
from kickcast.operators.ordering import with_global_row_number
from kickcast.operators.rosters import bucket_by_league, with_team_ids
from kickcast.parallelism import run_concurrently, prepare_for_skew_join
from kickcast.scratch import materialize


class Dimensions(NamedTuple):
    leagues: DataFrame
    teams: DataFrame


def extend_dimension(
    existing: DataFrame | None,
    candidates: DataFrame,
    id_column: str,
    natural_key: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Append new candidates to the existing dimension rows, flagged with ``is_new``.

    A candidate is new if no existing row matches it on ``natural_key``. New ids continue from the
    maximum existing id and are assigned in ``order``.
    """
    columns = [id_column, *candidates.columns]
    if existing is None:
        new_rows = with_global_row_number(candidates, order, id_column)
        return new_rows.select(*columns, F.lit(True).alias("is_new"))
    unmatched = candidates.join(existing, list(natural_key), "left_anti")
    numbered, max_id = run_concurrently(
        existing.sparkSession,
        lambda: with_global_row_number(unmatched, order, id_column),
        lambda: greatest_id(existing, id_column),
    )
    new_rows = numbered.withColumn(id_column, F.col(id_column) + max_id)
    existing_rows = existing.select(*columns, F.lit(False).alias("is_new"))
    return existing_rows.union(new_rows.select(*columns, F.lit(True)))


def greatest_id(df: DataFrame, id_column: str) -> int:
    return df.agg(F.max(id_column)).first()[0] or 0


def bet_dimension(spark: SparkSession) -> DataFrame:
    return _static_dimension(spark, BETS).toDF("bet_id", "bet_name")


def tier_dimension(spark: SparkSession) -> DataFrame:
    return _static_dimension(spark, TIERS).toDF("liability_id", "liability_name")


def country_dimension(flags: DataFrame) -> DataFrame:
    return flags.select(
        "country_id", F.col("country").alias("country_name"), "flag_url"
    ).distinct()


def league_dimension(existing: DataFrame | None, league_teams: DataFrame) -> DataFrame:
    """Append new ``league`` values from ``league_teams`` with a null ``country_id``."""
    candidates = league_teams.select(
        F.col("league").alias("league_name"),
        F.lit(None).cast("long").alias("country_id"),
    ).distinct()
    return extend_dimension(
        existing, candidates, "league_id", ["league_name"], ["league_name"]
    )


def with_countries(
    leagues: DataFrame, league_names: DataFrame, countries: DataFrame
) -> DataFrame:
    """Backfill null ``country_id`` values from the league mapping, preserving existing values."""
    country_ids = countries.groupBy(F.col("country_name").alias("country")).agg(
        F.min("country_id").alias("listed_id")
    )
    league_countries = (
        league_names.join(prepare_for_skew_join(country_ids), "country")
        .groupBy("league_name")
        .agg(F.min("listed_id").alias("listed_id"))
    )
    return (
        leagues.join(league_countries, "league_name", "left")
        .withColumn("country_id", F.coalesce("country_id", "listed_id"))
        .select(*leagues.columns)
    )


def team_dimension(
    existing: DataFrame | None,
    league_teams: DataFrame,
    leagues: DataFrame,
    per_league: bool = False,
) -> DataFrame:
    """Append new teams from the ``(league, team)`` pairs, one row per team and league.

    By default the natural key is the team name alone, so an existing team gets no row for a league
    it joins later, and its matches there have a null team id. ``per_league`` adds those rows too.
    """
    candidates = league_teams.join(
        league_ids(leagues, "league"), "league", "left"
    ).select(F.col("team").alias("team_name"), "league_id")
    order = ["team_name", "league_id"]
    natural_key = order if per_league else ["team_name"]
    return extend_dimension(existing, candidates, "team_id", natural_key, order)


def match_dimensions(
    results: DataFrame, leagues: DataFrame | None, teams: DataFrame | None
) -> Dimensions:
    """Build or extend the league and team dimensions in a single scan of the results."""
    league_teams = stored_league_teams(results)
    leagues = league_dimension(leagues, league_teams)
    return Dimensions(leagues, team_dimension(teams, league_teams, leagues))


def bookmaker_dimension(existing: DataFrame | None, raw_odds: DataFrame) -> DataFrame:
    """Append new bookmakers, assigning ids as if the loads were processed sequentially.

    Names are matched against earlier loads ignoring case and surrounding whitespace. Spellings
    first seen in the same load each get a row, and lookups use the lowest of their ids.
    """
    spellings = materialize(
        raw_odds.groupBy(trim_to_null("bookmaker").alias("bookmaker_name"))
        .agg(F.min("loaded_at").alias("first_loaded_at"))
        .dropna(subset="bookmaker_name")
        .withColumn("name_key", name_key("bookmaker_name"))
    )
    first_loads = spellings.groupBy("name_key").agg(
        F.min("first_loaded_at").alias("first_loaded_at")
    )
    candidates = spellings.join(first_loads, first_loads.columns, "left_semi").select(
        *spellings.columns
    )
    if existing is not None:
        existing = existing.withColumn("name_key", name_key("bookmaker_name"))
    order = ["first_loaded_at", "bookmaker_name"]
    extended = extend_dimension(
        existing, candidates, "bookmaker_id", ["name_key"], order
    )
    return extended.drop("name_key", "is_new")


def with_match_ids(
    df: DataFrame,
    dimensions: Dimensions,
    league_column: str = "league",
    home_column: str = "home",
    away_column: str = "away",
) -> DataFrame:
    """Look up the league and team ids and combine them with ``date_key`` into ``match_id``.

    The row count is preserved: unmatched names get null ids, and names with several ids get the
    lowest.
    """
    df = with_team_id(
        with_league_id(df, dimensions, league_column),
        dimensions,
        home_column,
        "home_team_id",
    )
    return with_team_id(df, dimensions, away_column, "away_team_id").withColumn(
        "match_id", match_id()
    )


def with_match_ids_bucketed(matches: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add ids like ``with_match_ids`` to a stored table of any size, shuffling most rows once."""
    teams = dimensions.teams.groupBy(F.col("team_name").alias("team"), "league_id")
    teams = prepare_for_skew_join(teams.agg(F.min("team_id").alias("team_id")))
    leagues = league_ids(dimensions.leagues, "league")
    name_columns = {f"{side}_team_id": F.col(side) for side in ("home", "away")}
    with_ids = with_team_ids(bucket_by_league(matches), leagues, teams, name_columns)
    return with_ids.withColumn("match_id", match_id())


def with_league_id(
    df: DataFrame, dimensions: Dimensions, league_column: str = "league"
) -> DataFrame:
    return df.join(league_ids(dimensions.leagues, league_column), league_column, "left")


def with_team_id(
    df: DataFrame, dimensions: Dimensions, team_column: str, id_column: str
) -> DataFrame:
    """Look up the team id by ``team_column`` and ``league_id`` and add it as ``id_column``."""
    team_ids = prepare_for_skew_join(
        dimensions.teams.groupBy("team_name", "league_id").agg(F.min("team_id"))
    )
    return df.join(
        team_ids.toDF(team_column, "league_id", id_column),
        [team_column, "league_id"],
        "left",
    )


def with_bookmaker_id(df: DataFrame, bookmakers: DataFrame) -> DataFrame:
    """Look up ``bookmaker_id`` by ``bookmaker_name``, ignoring case and surrounding whitespace."""
    join_key = name_key("bookmaker_name").alias("name_key")
    ids = bookmakers.groupBy(join_key).agg(F.min("bookmaker_id").alias("bookmaker_id"))
    return (
        df.select("*", join_key)
        .join(prepare_for_skew_join(ids), "name_key", "left")
        .drop("name_key")
    )


def match_id() -> Column:
    parts = ["date_key", "league_id", "home_team_id", "away_team_id"]
    return F.concat_ws(
        "_", *[F.coalesce(F.col(part).cast("string"), F.lit("")) for part in parts]
    )


def league_ids(leagues: DataFrame, name_column: str) -> DataFrame:
    """Return a lookup from each league name, in ``name_column``, to its lowest ``league_id``."""
    min_ids = leagues.groupBy("league_name").agg(F.min("league_id"))
    return prepare_for_skew_join(min_ids).toDF(name_column, "league_id")


def _static_dimension(spark: SparkSession, ids_by_name: Mapping[str, int]) -> DataFrame:
    members = [
        F.struct(F.lit(member_id), F.lit(name))
        for name, member_id in ids_by_name.items()
    ]
    return spark.tvf.inline(F.array(*members))
