"""Tests for repairs, quality gates, refreshes, backfills and reads on an existing warehouse."""

from datetime import date

import pytest
from kickcast.jobs import odds
from kickcast.plans.warehouse import queries
from kickcast.sources.warehouse import Warehouse
from tests.builders import parse_utc_timestamp, match, make_quote
from tests.comparing import assert_same_rows, collect_sorted_rows

TIMESTAMP = parse_utc_timestamp("2025-01-20")
NORTH = [(1, "North", "North", None)]


def make_team_mappings(**teams_by_odds_name: str) -> list[tuple]:
    mappings = enumerate(teams_by_odds_name.items(), 1)
    return [
        (team_id, team, "North", odds_name) for team_id, (odds_name, team) in mappings
    ]


def test_incremental_refresh_matches_full_refresh(inputs_with, warehouse, tmp_path):
    tables = {"raw_results": [match("2025-03-12"), match("2025-03-12", "Elm", "Fir")]}
    tables["league_names"] = NORTH
    old_quotes = [
        make_quote("2024-09-01", "2024-09-05"),
        make_quote("2024-10-01", "2024-10-05", home="Elm"),
        make_quote("2024-11-01", "2024-11-05", home="Mistake"),
        make_quote("2024-12-01", "2024-12-05", home="Moved"),
        make_quote("2025-01-01", "2025-01-05", home="Unknown"),
        make_quote("2025-01-01", "someday"),
        make_quote("2025-03-06", bookmaker="ACME"),
    ]
    new_quotes = [
        make_quote("2025-03-10", prices=(2.5, 3.0, 4.0)),
        make_quote("2025-03-10", away="Unknown"),
    ]
    old_mappings = make_team_mappings(
        Ash="Ash", Birch="Birch", Mistake="Ash", Moved="Ash"
    )
    new_mappings = make_team_mappings(Ash="Ash", Birch="Birch", Elm="Elm", Moved="Fir")

    odds.refresh_odds_fact(
        inputs_with(**tables, raw_weekly_odds=old_quotes, team_names=old_mappings),
        warehouse,
    )
    september_files = warehouse.table(odds.FACT).read([date(2024, 9, 5)]).inputFiles()
    incremental_inputs = inputs_with(
        **tables, raw_weekly_odds=new_quotes, team_names=new_mappings
    )
    full_inputs = inputs_with(
        **tables, raw_weekly_odds=old_quotes + new_quotes, team_names=new_mappings
    )
    full_warehouse = Warehouse(
        warehouse.spark, f"{tmp_path}/whole", run_time=warehouse.run_time
    )
    odds.refresh_odds_fact(full_inputs, full_warehouse)
    for _ in range(2):
        odds.refresh_odds_fact(incremental_inputs, warehouse, since=date(2025, 3, 10))
        assert_same_rows(warehouse[odds.FACT], full_warehouse[odds.FACT])
        assert_same_rows(
            warehouse.quarantine(odds.FACT).read(),
            full_warehouse.quarantine(odds.FACT).read(),
        )

    expected_keys = [
        "20240905_1_1_2",
        "20241005_1_3_2",
        "20241205_1_4_2",
        "20250312_1_1_2",
    ]
    assert collect_sorted_rows(warehouse[odds.FACT].select("match_id")) == [
        (key,) for key in expected_keys
    ]
    assert (
        warehouse.table(odds.FACT).read([date(2024, 9, 5)]).inputFiles()
        == september_files
    )
