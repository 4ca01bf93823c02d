"""Queries that match league and team names between the odds and results sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickcast.functions.text import name_key
from kickcast.operators import audits, identity, lineage, uploads
from kickcast.operators.matches import league_teams
from kickcast.operators.suggestions import suggest_leagues
from kickcast.plans.common import open_inputs, open_run
from kickcast.scratch import materialize
from kickcast.sources.inputs import Inputs
from kickcast.sources.mappings import Mappings


def odds_team_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct league and team names in the odds, which the mappings must cover."""
    return league_teams(open_inputs(spark, data_dir)["raw_weekly_odds"])


def league_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a canonical league for each unmapped odds league, based on its fixtures."""
    inputs = open_inputs(spark, data_dir)
    return suggest_leagues(
        inputs["raw_weekly_odds"], inputs["raw_results"], inputs["league_names"]
    )


def mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team mappings that are incomplete or would drop or duplicate odds rows."""
    inputs = open_inputs(spark, data_dir)
    return audits.mapping_issues(inputs["team_names"], inputs["raw_results"])


def club_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every team name in the results, odds and uploaded aliases to a club."""
    inputs = open_inputs(spark, data_dir)
    records = materialize(uploads.split_records(inputs["csv_files"]))
    staged = [
        uploads.staged_records(records, name)
        for name in ("raw_team_aliases", "raw_teams")
    ]
    results = inputs["raw_results"]
    raw_odds = inputs["raw_weekly_odds"]
    return identity.resolve_clubs(results, raw_odds, Mappings.of(inputs), *staged)


def overseas_club_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every team name in the unmapped leagues to a club, following name changes."""
    inputs = open_inputs(spark, data_dir)
    return lineage.club_lineage(inputs["overseas_results"], inputs["club_renamings"])


def _load_odds_teams(inputs: Inputs) -> DataFrame:
    return materialize(league_teams(inputs["raw_weekly_odds"]))
