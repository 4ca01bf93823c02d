"""Tests for versioned tables, published mappings and scratch storage."""

from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from kickcast.operators.merging import DuplicateKeyError, merge_by_key, replace_by_key
from kickcast.parallelism import run_concurrently
from kickcast.scratch import materialize, scratch_scope, get_checkpoint_root
from kickcast.sources.inputs import Inputs
from kickcast.sources.mappings import Mappings
from kickcast.sources.tables import Table
from kickcast.sources.versions import Sweeper, VersionLog
from tests.comparing import assert_same_rows, collect_sorted_rows

JANUARY = date(2025, 1, 5)
FEBRUARY = date(2025, 2, 5)
REPLACE_BY_DAY = partial(replace_by_key, key=["day"])


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, "day date, value int")


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "table", day=F.col("day"))


def test_retention_cleaner_removes_only_unreferenced_files_from_own_run(
    spark, table, rows
):
    table.replace(rows((JANUARY, 0), (FEBRUARY, 0)))
    earlier_run_snapshot = table.read()
    table_with_retention = Table(
        spark, table.path, F.col("day"), sweeper=Sweeper(kept_versions=2)
    )
    table_with_retention.update(rows((JANUARY, 1)), REPLACE_BY_DAY)
    for value in range(2, 6):
        previous_snapshot = table_with_retention.read()
        table_with_retention.update(rows((FEBRUARY, value)), REPLACE_BY_DAY)

    assert_same_rows(table_with_retention.read(), [(JANUARY, 1), (FEBRUARY, 5)])
    assert_same_rows(previous_snapshot, [(JANUARY, 1), (FEBRUARY, 4)])
    assert_same_rows(earlier_run_snapshot, [(JANUARY, 0), (FEBRUARY, 0)])
    assert len(list(Path(table.path, "data").iterdir())) == 4


def test_update_rewrites_only_affected_partitions(table, rows):
    table.replace(rows((JANUARY, 1), (FEBRUARY, 2), (None, 3)))
    january_files = table.read([JANUARY]).inputFiles()

    table.update(rows((FEBRUARY, 20), (None, 30)), REPLACE_BY_DAY)

    assert_same_rows(table.read(), [(JANUARY, 1), (FEBRUARY, 20), (None, 30)])
    assert table.read([JANUARY]).inputFiles() == january_files


def test_new_columns_are_null_in_unaffected_partitions(table, rows):
    table.replace(rows((JANUARY, 1), (FEBRUARY, 2)))
    table.update(
        rows((FEBRUARY, 5)).withColumnRenamed("value", "extra"), REPLACE_BY_DAY
    )
    assert_same_rows(table.read(), [(JANUARY, 1, None), (FEBRUARY, None, 5)])


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows((JANUARY, 1)))
    failing_batch = rows((JANUARY, 2), (FEBRUARY, 0)).withColumn(
        "value", F.expr("int(4 div value)")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing_batch)
    assert collect_sorted_rows(table.read()) == [(JANUARY, 1)]


def test_replayed_batch_is_ignored(table, rows):
    for batch_id in (0, 0, 1, 1):
        table.append(rows((JANUARY, batch_id)), batch_id)
    table.update(rows((JANUARY, 9)), REPLACE_BY_DAY, batch_id=1)
    assert_same_rows(table.read(), [(JANUARY, 0), (JANUARY, 1)])


def test_empty_table_preserves_schema_and_initial_partition_granularity(
    spark, tmp_path, rows
):
    Table(spark, tmp_path, F.col("day"), "week").replace(rows())
    reopened = Table(spark, tmp_path, F.col("day"), "month")
    assert reopened.read().dtypes == [("day", "date"), ("value", "int")]

    reopened.update(rows((JANUARY, 1)), REPLACE_BY_DAY)
    assert reopened.slice_starts() == [date(2024, 12, 30)]


def test_latest_version_is_found_and_never_overwritten(spark, tmp_path):
    version_log = VersionLog(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        version_log.current()
    for version in range(1, 11):
        base = version_log.latest()
        version_log.publish(base, note=version)
        assert version_log.current() == {"version": version, "note": version}
    with pytest.raises(FileExistsError):
        version_log.publish(base, note="from a second writer")


def test_null_keys_accumulate_only_when_null_safe_is_disabled(rows):
    stored = rows((None, 1))
    batch = rows((None, 2), (None, 2))
    assert replace_by_key(stored, batch, ["day"]).count() == 2
    assert replace_by_key(stored, batch, ["day"], null_safe=False).count() == 3


def test_merge_rejects_duplicate_keys(rows):
    with pytest.raises(DuplicateKeyError):
        merge_by_key(rows(), rows((JANUARY, 1), (JANUARY, 2)), ["day"])


def test_mappings_round_trip_through_csv(inputs_with, warehouse):
    names = [
        " padded ",
        'say "hi", \\',
        "two\nlines",
        "two\r\nlines",
        "#1 Élan 𝔒",
        " ",
        None,
    ]
    leagues = [(league_id, name, name, None) for league_id, name in enumerate(names)]
    store = warehouse.mappings()
    store.replace(
        Mappings.of(inputs_with(league_names=leagues, team_names=[(1, "", "x", None)]))
    )

    assert_same_rows(store.read().league_names, leagues)
    assert collect_sorted_rows(store.read().team_names) == [(1, None, "x", None)]
    (file,) = Path(store.current_folder(), "team_names").glob("*.csv")
    header = "\N{BYTE ORDER MARK}team_id,team_name,league_name,odds_team_name"
    assert file.read_bytes().decode() == f"{header}\r\n1,,x,\r\n"


def test_mappings_are_published_atomically(inputs_with, warehouse):
    store = warehouse.mappings()
    one_row = [(1, "a", "b", "c")]
    original = Mappings.of(inputs_with(league_names=one_row, team_names=one_row))
    store.replace(original)
    failing_teams = original.team_names.withColumn(
        "team_name", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        store.replace(Mappings(original.league_names.limit(0), failing_teams))
    assert store.read().league_names.count() == 1


def test_manually_maintained_inputs_can_be_read_from_csv(spark, tmp_path):
    text = '\N{BYTE ORDER MARK}country_id,country,flag_url\r\n-1,"Isles, The",\r\n'
    (tmp_path / "country_flags.csv").write_bytes(text.encode())
    inputs = Inputs(spark, str(tmp_path))
    assert collect_sorted_rows(inputs["country_flags"]) == [(-1, "Isles, The", None)]
    assert inputs.optional("stored_teams") is None


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert get_checkpoint_root(spark).removeprefix("file:") in file


def test_scratch_scope_removes_only_its_own_files(spark):
    unscoped = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped,) = run_concurrently(spark, lambda: materialize(unscoped))
        file = Path(urlparse(scoped.inputFiles()[0]).path)
        assert file.exists()
    assert not file.exists() and unscoped.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
