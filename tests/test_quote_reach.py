"""Tests for filtering streamed quotes before the join with final scores."""

from kickcast.streaming import prices
from kickcast.streaming.runs import StreamRun
from tests.builders import (
    parse_utc_timestamp,
    write_landing_file,
    make_quote,
    make_scrape,
)
from tests.comparing import collect_sorted_rows


def test_quotes_outside_scrape_windows_are_not_joined(
    inputs_with, warehouse, tmp_path, monkeypatch
):
    inputs = inputs_with(
        league_names=[(1, "North", "North", None)],
        team_names=[(1, "Ash", "North", "Ash"), (2, "Birch", "North", "Birch")],
    )
    run = StreamRun(inputs, str(tmp_path / "landing"), warehouse)
    load_times = [
        "2025-02-26 19:59",
        "2025-02-26 20:00",
        "2025-03-12 20:00",
        "2025-03-12 20:01",
    ]
    write_landing_file(
        run.landing,
        "raw_weekly_odds",
        [make_quote(loaded_at) for loaded_at in load_times],
    )
    write_landing_file(
        run.landing,
        "scraped_results",
        [make_scrape(1, load_times[2], "2025-03-12", goals=(1, 0))],
    )
    join_input_rows = []
    original_join = prices.with_final_scores

    def spy_join(quotes, *args):
        join_input_rows.extend(collect_sorted_rows(quotes.select("loaded_at")))
        return original_join(quotes, *args)

    monkeypatch.setattr(prices, "with_final_scores", spy_join)
    prices.pair_quotes_with_finals(run).awaitTermination()
    expected = [(parse_utc_timestamp(loaded_at),) for loaded_at in load_times[1:3]]
    assert (
        join_input_rows
        == expected
        == collect_sorted_rows(warehouse["quote_results"].select("loaded_at"))
    )
