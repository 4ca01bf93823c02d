"""Tests for schema evolution: tables stay readable when incoming column types change."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kickcast.cli import main
from kickcast.operators.merging import replace_by_key
from kickcast.sources.drift import TypeDriftError
from kickcast.sources.tables import Table
from tests.builders import match
from tests.comparing import collect_sorted_rows

REPLACE_BY_DAY = partial(replace_by_key, key=["day"])


@pytest.fixture
def row(spark):
    """Return a factory that builds a one-row DataFrame from a month of 2025 and SQL expressions."""
    return lambda month, *exprs: spark.range(1).selectExpr(
        f"make_date(2025, {month}, 1) day", *exprs
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path, day=F.col("day"))


def test_type_widening_keeps_partitions_readable_without_rewrites(table, row):
    table.replace(row(1, "1 AS value"))
    january_files = table.read().inputFiles()
    expected = [1]
    steps = [
        ("2L", 2, "bigint"),
        ("3", 3, "bigint"),
        ("4.5D", 4.5, "double"),
        ("5L", 5, "double"),
    ]
    for month, (literal, value, dtype) in enumerate(
        [*steps, ("null", None, "double")], 2
    ):
        table.update(row(month, f"{literal} AS value"), REPLACE_BY_DAY)
        expected.append(value)
        assert table.read().dtypes == [("day", "date"), ("value", dtype)]
        assert [value for _, value in collect_sorted_rows(table.read())] == expected

    assert table.read([date(2025, 1, 1)]).inputFiles() == january_files
    assert table.read([date(2025, 2, 1)]).filter("value = 2").dtypes[1] == (
        "value",
        "double",
    )
    table.update(
        row(2, "6 AS value").union(row(3, "7")).union(row(1, "8")), REPLACE_BY_DAY
    )
    assert len(table.layouts()) == 1


def test_appends_and_empty_batches_widen_column_types(table, row):
    table.append(row(1, "1 AS value"))
    table.append(row(1, "2L AS value", "'new' AS note"))
    table.update(row(2, "0D AS VALUE").limit(0), REPLACE_BY_DAY)
    table.append(row(1, "'only' AS note"))
    assert table.read().dtypes[1:] == [("value", "double"), ("note", "string")]
    assert {r[1:] for r in collect_sorted_rows(table.read())} == {
        (1.0, None),
        (2.0, "new"),
        (None, "only"),
    }


@pytest.mark.parametrize(
    "stored, incoming, message",
    [
        ("'x'", "array('x')", "other is stored as string but arrives as array<string>"),
        ("1", "'1'", "other is stored as int but arrives as string"),
        ("now()", "localtimestamp()", "as timestamp but arrives as timestamp_ntz"),
        (f"{2**53 + 1}L", "1D", "as bigint but arrives as double: some whole numbers"),
        ("1D", f"-{2**53 + 1}L", "as double but arrives as bigint: some whole numbers"),
    ],
)
def test_incompatible_types_are_rejected_before_any_write(
    table, row, stored, incoming, message
):
    table.replace(row(1, "1 AS value", f"{stored} AS other"))
    files = set(Path(table.path).rglob("*"))
    with pytest.raises(TypeDriftError, match=message):
        table.update(row(2, "2D AS value", f"{incoming} AS other"), REPLACE_BY_DAY)
    assert set(Path(table.path).rglob("*")) == files


def test_recreating_dropped_column_with_new_type_does_not_restore_old_values(
    table, row
):
    table.replace(row(1, "'text' AS value"))
    table.update(row(2), lambda _, batch: batch)
    table.update(row(3, "3 AS value"), REPLACE_BY_DAY)
    assert [value for _, value in collect_sorted_rows(table.read())] == [None, None, 3]


def test_rejected_batch_does_not_block_next_batch(inputs_with, warehouse, tmp_path):
    inputs = inputs_with(raw_results=[match("2025-01-01", goals=(1, 1))])
    goals_by_batch = {"refused": F.lit("one"), "accepted": F.lit(2.5)}
    for name, goals in goals_by_batch.items():
        inputs["raw_results"].withColumn("goals_home", goals).write.parquet(
            f"{tmp_path}/{name}"
        )
    path_args = ["--inputs", inputs.folder, "--warehouse", warehouse.root]
    assert (
        main(
            [
                "replace-results",
                *path_args,
                *[f"{tmp_path}/{name}" for name in goals_by_batch],
            ]
        )
        == 1
    )
    assert collect_sorted_rows(
        warehouse["raw_results"].select("goals_home", "goals_away")
    ) == [(2.5, 1)]
