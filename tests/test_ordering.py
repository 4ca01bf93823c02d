"""Block-wise ordering operators match single-task results, even when a group spans many blocks."""

from collections import Counter, defaultdict
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from kickcast.operators import ordering
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

_random = Random(3)
ROWS = [
    (_random.choice("aaaaaabcd"), step, _random.choice([None] * 30 + [*range(4)]))
    for step in range(400)
]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS[::-1], "key string, step int, value int")


@pytest.mark.parametrize("block_rows", [0, 1000])
def test_global_row_numbers_are_consecutive_and_ordered(rows, block_rows):
    numbered = ordering.with_global_row_number(
        rows, ["key", "step"], "number", block_rows
    )
    assert_same_rows(
        numbered, [(*row, number) for number, row in enumerate(sorted(ROWS), 1)]
    )


def test_row_numbering_handles_empty_input(rows):
    assert ordering.with_block_and_row_number(
        rows.filter("step < 0"), ["step"], "number"
    ).isEmpty()


@pytest.mark.parametrize("cut", [["step"], ["key", "step"]])
def test_row_numbers_continue_across_blocks(rows, cut):
    blocks = ordering.with_block_id(rows, cut)
    assert blocks.filter("key = 'a'").select(ordering.BLOCK).distinct().count() > 1

    counts, expected = Counter(), []
    for row in ROWS:
        counts[row[0]] += 1
        expected.append((*row, counts[row[0]]))
    numbered = ordering.with_row_number(blocks, ["key"], ["step"], "number")
    assert_same_rows(numbered.select(*rows.columns, "number"), expected)


def test_last_known_values_forward_fill_across_blocks(rows):
    last_by_key, expected = {}, []
    for key, step, value in ROWS:
        expected.append((step, last_by_key.get(key)))
        if value is not None:
            last_by_key[key] = value
    filled = ordering.with_last_known(
        rows, ["key"], ["step"], {"earlier": F.col("value")}
    )
    assert_same_rows(filled.select("step", "earlier"), expected)


@pytest.mark.parametrize("modulus", [2, 7, 1000])
def test_medians_are_exact(rows, modulus):
    groups = defaultdict(list)
    for key, step, _ in ROWS:
        groups[key].append(step % modulus)
    values = rows.withColumn("value", F.col("step") % modulus)
    assert_same_rows(
        ordering.exact_medians(values, ["key"], "value", "median"),
        [(key, float(median(group_values))) for key, group_values in groups.items()],
    )
