"""Tests for warehouse job reruns, incremental loads and failure recovery."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from kickcast.jobs import dimensions, odds
from kickcast.jobs.predictions import predict_week
from kickcast.operators.dimensions import team_dimension
from kickcast.operators.matches import league_teams
from kickcast.operators.odds_fact import FACT_COLUMNS
from kickcast.plans.statements import build_statement
from kickcast.sources.inputs import Inputs
from kickcast.sources.mappings import Mappings
from tests.builders import parse_utc_timestamp, match, make_quote
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql


def test_existing_team_is_added_to_new_league_only_when_per_league_is_set(inputs_with):
    timestamp = parse_utc_timestamp("2025-01-01")
    inputs = inputs_with(
        raw_results=[match("2025-03-11", league="Cup")],
        stored_leagues=[(1, "North", None, timestamp), (2, "Cup", None, timestamp)],
        stored_teams=[(5, "Ash", 1, timestamp)],
    )
    memberships = league_teams(inputs["raw_results"])
    args = inputs["stored_teams"], memberships, inputs["stored_leagues"]
    assert collect_sorted_rows(team_dimension(*args).filter("is_new")) == [
        (6, "Birch", 2, True)
    ]
    assert collect_sorted_rows(
        team_dimension(*args, per_league=True).filter("is_new")
    ) == [
        (6, "Ash", 2, True),
        (7, "Birch", 2, True),
    ]


def test_bookmaker_ids_are_stable_across_loads(inputs_with, warehouse):
    for day, names in (
        ("2025-03-03", ["Zed", "ZED", " "]),
        ("2025-03-06", [" zed ", "Acme"]),
    ):
        inputs = inputs_with(
            raw_weekly_odds=[make_quote(day, bookmaker=name) for name in names]
        )
        bookmakers = dimensions.update_bookmakers(warehouse, inputs["raw_weekly_odds"])
    actual = bookmakers.select("bookmaker_id", "bookmaker_name")
    assert collect_sorted_rows(actual) == [(1, "ZED"), (2, "Zed"), (3, "Acme")]


@pytest.fixture
def odds_and_lookups(spark, awkward_dir, warehouse):
    inputs = Inputs(spark, awkward_dir)
    teams = dimensions.update_match_dimensions(inputs, warehouse)
    bookmakers = dimensions.update_bookmakers(warehouse, inputs["raw_weekly_odds"])
    return inputs["raw_weekly_odds"], (Mappings.of(inputs), teams, bookmakers)


def test_incremental_loads_are_resumable_and_idempotent(
    odds_and_lookups, awkward_dir, warehouse
):
    raw_odds, lookups = odds_and_lookups
    for batch in (
        raw_odds.filter(F.col("loaded_at") < parse_utc_timestamp("2025-02-20")),
        raw_odds,
        raw_odds,
    ):
        odds.add_loads_to_fact(warehouse, batch, *lookups)
    expected = run_sql(awkward_dir, build_statement("bookmaker_odds_incremental"))
    assert_same_rows(warehouse[odds.FACT].select(*FACT_COLUMNS, "loaded_at"), expected)


def test_every_staged_row_is_loaded_or_quarantined(
    odds_and_lookups, awkward_dir, warehouse
):
    raw_odds, lookups = odds_and_lookups
    odds.stage_odds(warehouse, raw_odds)
    odds.load_odds_fact(warehouse, *lookups)

    totals_sql = f"SELECT reason, sum(odds_rows)::INT FROM ({build_statement('odds_drop_report')}) GROUP BY 1"
    expected = dict(collect_sorted_rows(run_sql(awkward_dir, totals_sql)))
    expected["contested"] = expected.pop("kept") - warehouse[odds.FACT].count()
    reason_counts = warehouse.quarantine(odds.FACT).read().groupBy("reason").count()
    assert dict(collect_sorted_rows(reason_counts)) == expected
