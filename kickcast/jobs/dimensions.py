"""Jobs that update the dimension tables.

Each job merges into the warehouse's existing dimension. If the league or team dimension does not
exist yet, it is seeded from the optional ``stored_leagues`` or ``stored_teams`` input. All jobs
return the dimension as written.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from kickcast.operators import dimensions
from kickcast.operators.dimensions import Dimensions
from kickcast.operators.matches import stored_league_teams
from kickcast.operators.merging import replace_by_key
from kickcast.parallelism import run_concurrently
from kickcast.sources.inputs import Inputs
from kickcast.sources.warehouse import Warehouse

# Auxiliary tables written by the team repair job. They are discarded when IDs are reassigned.
RETIRED_TEAMS = "retired_teams"
TEAM_SPELLINGS = "team_spellings"
MATCH_ID_CHANGES = "match_id_changes"
REPAIR_RECORDS = [RETIRED_TEAMS, TEAM_SPELLINGS, MATCH_ID_CHANGES]


def with_team_aliases(warehouse: Warehouse, teams: DataFrame) -> DataFrame:
    """Add an alias row to ``teams`` for each merged spelling so that lookups can resolve it."""
    aliases = warehouse.table(TEAM_SPELLINGS).read_or(None)
    return (
        teams
        if aliases is None
        else teams.unionByName(aliases, allowMissingColumns=True)
    )


def update_countries(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    countries = warehouse.stamped(dimensions.country_dimension(inputs["country_flags"]))
    warehouse.table("dim_countries").update(
        countries, partial(replace_by_key, key=["country_id"])
    )
    return warehouse["dim_countries"]


def update_leagues(
    inputs: Inputs,
    warehouse: Warehouse,
    league_teams: DataFrame,
    countries: DataFrame | None,
) -> DataFrame:
    """Add new leagues from ``league_teams``. Fill missing countries if ``countries`` is given."""
    existing = warehouse.table("dim_leagues").read_or(inputs.optional("stored_leagues"))
    leagues = dimensions.league_dimension(existing, league_teams)
    if countries is not None:
        leagues = dimensions.with_countries(leagues, inputs["league_names"], countries)
    return _publish_dimension(warehouse, "dim_leagues", leagues)


def update_teams(
    inputs: Inputs, warehouse: Warehouse, league_teams: DataFrame, leagues: DataFrame
) -> DataFrame:
    """Add new teams from the ``(league, team)`` pairs in ``league_teams``."""
    existing = warehouse.table("dim_teams").read_or(inputs.optional("stored_teams"))
    if warehouse.table(TEAM_SPELLINGS).exists():
        aliases = warehouse[TEAM_SPELLINGS].withColumnRenamed("team_name", "team")
        league_teams = league_teams.join(aliases, "team", "left_anti")
    return _publish_dimension(
        warehouse,
        "dim_teams",
        dimensions.team_dimension(existing, league_teams, leagues),
    )


def update_bookmakers(warehouse: Warehouse, raw_odds: DataFrame) -> DataFrame:
    existing = warehouse.table("dim_bookmakers").read_or(None)
    return _publish_dimension(
        warehouse, "dim_bookmakers", dimensions.bookmaker_dimension(existing, raw_odds)
    )


def update_match_dimensions(inputs: Inputs, warehouse: Warehouse) -> Dimensions:
    """Update the league and team dimensions from a single scan of the results."""
    league_teams = stored_league_teams(inputs["raw_results"])
    country_flags = inputs.optional("country_flags")
    countries = (
        None if country_flags is None else dimensions.country_dimension(country_flags)
    )
    leagues = update_leagues(inputs, warehouse, league_teams, countries)
    teams = update_teams(inputs, warehouse, league_teams, leagues)
    return Dimensions(leagues, with_team_aliases(warehouse, teams))


def rebuild_match_dimensions(results: DataFrame, warehouse: Warehouse) -> Dimensions:
    """Rebuild the league and team dimensions with new surrogate keys and publish both atomically.

    League countries are populated by the next update. If the warehouse has fact tables, use
    ``full_refresh`` instead, because they reference the old keys.
    """
    leagues, teams = dimensions.match_dimensions(results, None, None)
    with warehouse.replacing(
        ["dim_leagues", "dim_teams", *REPAIR_RECORDS]
    ) as staged_warehouse:
        run_concurrently(
            warehouse.spark,
            partial(_publish_dimension, staged_warehouse, "dim_leagues", leagues),
            partial(_publish_dimension, staged_warehouse, "dim_teams", teams),
        )
    return Dimensions(warehouse["dim_leagues"], warehouse["dim_teams"])


def _publish_dimension(warehouse: Warehouse, name: str, merged: DataFrame) -> DataFrame:
    """Overwrite a dimension with ``merged``, which already has all existing members and IDs."""
    warehouse.table(name).replace(warehouse.stamped(merged))
    return warehouse[name]
