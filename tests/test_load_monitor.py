"""Tests for the query plans that the load monitor runs in each micro-batch."""

from kickcast.streaming.monitors import monitor_loads
from kickcast.streaming.runs import StreamRun
from tests.builders import write_landing_file, make_quote
from tests.comparing import collect_sorted_rows
from tests.plans import written_plans


def test_joins_existing_rows_only_for_previously_seen_loads(
    inputs_with, warehouse, tmp_path
):
    run = StreamRun(inputs_with(), str(tmp_path / "landing"), warehouse)
    batch_used_join = []
    for loaded_at in ("2025-03-10", "2025-03-11", "2025-03-10"):
        write_landing_file(run.landing, "raw_weekly_odds", [make_quote(loaded_at)] * 2)
        with written_plans() as plans:
            monitor_loads(run).awaitTermination()
        batch_used_join.append(
            any("LeftAnti" in plan or "REBALANCE" in plan for plan in plans)
        )
    assert batch_used_join == [False, False, True]
    counts_df = warehouse["odds_load_monitor"].select("odds_rows", "distinct_rows")
    assert collect_sorted_rows(counts_df) == [(6, 2), (6, 2)]
