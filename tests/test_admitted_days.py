"""Tests for the running watermark filter that selects the load for each match date."""

from datetime import date

from kickcast.operators.odds_fact import filter_by_running_watermark
from tests.comparing import collect_sorted_rows
from tests.plans import get_query_plan


def test_watermark_filter_uses_broadcast_join(spark):
    input_rows = [
        (date(2025, 3, day), load) for day, load in [(2, 1), (3, 2), (1, 2), (2, 2)]
    ]
    pending_df = spark.createDataFrame(input_rows, ["match_date", "update_date"])
    filtered_df = filter_by_running_watermark(pending_df)
    assert "BroadcastHashJoin" in get_query_plan(filtered_df)
    assert collect_sorted_rows(filtered_df) == input_rows[:2]
