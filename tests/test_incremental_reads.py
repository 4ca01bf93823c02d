"""Tests that incremental runs read only changed partitions and still match a full refresh."""

import re
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import DataFrameReader

from kickcast.jobs import odds
from kickcast.sources.tables import Table
from kickcast.sources.warehouse import Warehouse
from tests.builders import AS_OF, match, make_quote
from tests.comparing import assert_same_rows


@pytest.fixture
def opened(monkeypatch):
    """Record which ``slice`` partitions of each table are opened for reading."""
    partitions_by_table = defaultdict(set)
    read_parquet = DataFrameReader.parquet

    def record_and_read(reader, *paths):
        for table, partition in re.findall(
            r"(\w+)/data/\w+/slice=(\S+)", " ".join(paths)
        ):
            partitions_by_table[table].add(partition)
        return read_parquet(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", record_and_read)
    return partitions_by_table


def raise_storage_error(*_, **__):
    raise OSError("The store is away.")


def test_mapping_change_reprocesses_only_affected_partitions(
    inputs_with, warehouse, opened, tmp_path
):
    quotes = [
        make_quote("2024-09-01", "2024-09-05"),
        make_quote("2024-10-01", "2024-10-05", home="Elm"),
        make_quote("2024-10-01", "2024-10-06", home="Unknown"),
        make_quote("2024-11-01", "2024-11-05", home="Elm", league="South"),
        make_quote("2024-12-01", "2024-12-05", home=None, away=None, league="West"),
        make_quote("2024-12-01", "someday", league="West"),
    ]
    tables = {"raw_results": [match("2025-03-12"), match("2025-03-12", "Elm")]}
    leagues = [(1, "North", "North", None), (2, "South", "South", None)]
    teams = [
        (team_id, name, "North", name)
        for team_id, name in enumerate(["Ash", "Birch", "Elm"])
    ]
    tables |= {"league_names": leagues, "team_names": teams[:2]}
    odds.refresh_odds_fact(inputs_with(**tables, raw_weekly_odds=quotes), warehouse)

    west_mappings = [(3, "North", "West", None), (4, "South", "West", None)]
    cases = [
        ([], {"2024-10-01"}),
        ([], set()),
        (west_mappings, {"2024-12-01", "undated"}),
    ]
    for extra_leagues, expected_partitions in cases:
        tables |= {"league_names": leagues + extra_leagues, "team_names": teams}
        output_tables = [warehouse.table(odds.FACT), warehouse.quarantine(odds.FACT)]
        paths_before = [table.slice_folders() for table in output_tables]
        opened.clear()
        odds.refresh_odds_fact(inputs_with(**tables), warehouse, since=AS_OF)
        assert opened[odds.STAGING] == expected_partitions >= opened[odds.FACT]
        for old, new in zip(
            paths_before, (table.slice_folders() for table in output_tables)
        ):
            assert {
                name for name in old | new if old.get(name) != new.get(name)
            } <= expected_partitions

    full_refresh = Warehouse(
        warehouse.spark, f"{tmp_path}/whole", run_time=warehouse.run_time
    )
    odds.refresh_odds_fact(inputs_with(**tables, raw_weekly_odds=quotes), full_refresh)
    assert full_refresh[odds.FACT].count() == 2
    assert_same_rows(warehouse[odds.FACT], full_refresh[odds.FACT])
    assert_same_rows(
        warehouse.quarantine(odds.FACT).read(),
        full_refresh.quarantine(odds.FACT).read(),
    )
