"""Tests that bucketed joins return the same rows as regular joins."""

import pytest

from kickcast.buckets import BucketSpec
from kickcast.operators.merging import without_keys_in
from tests.comparing import assert_same_rows
from tests.plans import get_query_plan, shuffles


@pytest.mark.parametrize("count", [0, 3])
def test_joins_handle_duplicate_and_null_keys(spark, count):
    key_values = [
        ("a", 1),
        ("a", 1),
        ("a", 2),
        ("a", None),
        (None, 1),
        ("b", 1),
        (None, None),
    ]
    rows = [(*key, index or None) for index, key in enumerate(key_values)]
    left_df = spark.createDataFrame(rows, "name string, day int, own int")
    right_df = spark.createDataFrame(
        [*rows[:5], ("c", 1, 9)], "name string, day int, other int"
    )
    bucket_spec = BucketSpec(count)
    join_keys = ["name", "day"]
    tables_before = spark.catalog.listTables()

    joined_df = bucket_spec.left_join(left_df, right_df, join_keys, ["name"])
    assert shuffles(get_query_plan(joined_df)) == (0 if count else 1)
    assert_same_rows(joined_df, left_df.join(right_df, join_keys, "left"))
    unmatched_df = bucket_spec.without_keys_in(left_df, right_df, join_keys, ["name"])
    assert_same_rows(unmatched_df, without_keys_in(left_df, right_df, join_keys))
    assert spark.catalog.listTables() == tables_before


@pytest.mark.parametrize("count", [0, 3])
def test_deduplication_adds_no_sort_to_merge_join(spark, count):
    # The last two rows differ only in which column is null, so their hashes collide.
    rows = [
        ("a", 1.0, 2.0),
        ("b", float("nan"), 2.0),
        (None, None, None),
        (None, 1.0, 2.0),
    ]
    rows += [("a", 1.0, None), ("a", None, 1.0)]
    left_df = spark.createDataFrame(3 * rows, "name string, low double, high double")
    right_df = spark.createDataFrame(
        [("a", 1), ("a", 2), (None, 3)], "name string, other int"
    )

    joined_df = (
        BucketSpec(count)
        .distinct_by(left_df, ["name"])
        .join(right_df.hint("merge"), "name", "left")
    )
    assert get_query_plan(joined_df).count("- Sort ") == 2
    expected_df = left_df.distinct().join(right_df, "name", "left")
    assert sorted(map(str, joined_df.collect())) == sorted(
        map(str, expected_df.collect())
    )


def test_large_table_bucket_uses_at_most_half_of_task_memory(spark):
    num_rows = 100_000_000
    row_bytes = 500
    task_bytes = 800_000_000
    assert (
        2 * row_bytes * num_rows / BucketSpec.fitting(spark.range(num_rows)).count
        <= task_bytes
    )
