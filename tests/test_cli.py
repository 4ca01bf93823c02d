"""End-to-end CLI tests, from an empty warehouse to predictions."""

import pytest

from kickcast.cli import main
from tests.builders import (
    AS_OF,
    card,
    make_event,
    parse_utc_timestamp,
    write_landing_file,
    match,
    make_bookmaker_offer,
    make_payload,
    make_scrape,
)
from tests.comparing import collect_sorted_rows


def test_commands_run_pipeline_end_to_end(inputs_with, warehouse):
    page = card("Northern Division", ("7:30 PM", "Ashford Town", "Birch City"))
    offer = make_bookmaker_offer(
        "Acme", ("Ashford", 2.0), ("Draw", 3.0), ("Birch City", 4.0)
    )
    event = make_event(
        offer, league="Northern Division.", home="Ashford", away="Birch City"
    )
    inputs = inputs_with(
        scoreboard_pages=[(1, AS_OF, parse_utc_timestamp("2025-03-11"), page)],
        odds_payloads=[make_payload(1, "2025-03-11", [event])],
        sport_feeds=[("north", "Soccer", None)],
        league_names=[(1, "Northern Division", None, None)],
        team_names=[
            (1, "Ashford Town", "Northern Division", None),
            (2, "Birch City", "Northern Division", None),
        ],
    )
    cli_args = [
        "--inputs",
        inputs.folder,
        "--warehouse",
        warehouse.root,
        "--as-of",
        "2025-03-12",
    ]

    for command in (
        "ingest-results",
        "ingest-odds",
        "import-mappings",
        "reconcile",
        "add-odds",
    ):
        assert main([command, *cli_args]) == 0
    assert main(["build", *cli_args, "--check", "--grain", "day"]) == 0

    joined_df = warehouse["fact_match_predictions"].join(
        warehouse["fact_bookmakers_odds"], "match_id"
    )
    assert collect_sorted_rows(joined_df.select("match_id", "bet_id", "draw_odds")) == [
        ("20250312_1_1_2", 3, 3.0)
    ]

    teams_df = warehouse["dim_teams"]
    warehouse.table("dim_teams").replace(teams_df.union(teams_df))
    assert main(["check", *cli_args]) == 1


def test_resumed_refresh_stages_new_pull_once(inputs_with, warehouse):
    inputs = inputs_with(
        scoreboard_pages=[
            (
                1,
                AS_OF,
                parse_utc_timestamp("2025-03-11"),
                card("North", ("FT", "Ash", "Birch")),
            )
        ],
        odds_payloads=[
            make_payload(1, "2025-03-11", [make_event(make_bookmaker_offer("Acme"))])
        ],
        sport_feeds=[("north", "Soccer", None)],
        league_names=[(1, None, "North", None)],
    )
    cli_args = [
        "--inputs",
        inputs.folder,
        "--warehouse",
        warehouse.root,
        "--as-of",
        "2025-03-12",
    ]
    for stage in ("odds", "dimensions"):
        assert main(["daily", *cli_args, "--stop-after", stage]) == 0
    assert warehouse["stg_weekly_odds"].count() == 1


def test_query_uses_as_of_argument(spark, inputs_with, tmp_path):
    inputs = inputs_with(raw_results=[match("2024-01-03"), match("2025-03-12")])
    cli_args = [
        "--inputs",
        inputs.folder,
        "--as-of",
        "2024-01-01",
        "--save",
        f"{tmp_path}/week",
    ]
    assert main(["query", "weekly_matches", *cli_args]) == 0
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/week").select("date_key")
    ) == [(20240103,)]


def test_stream_processes_available_landing_files(inputs_with, warehouse, tmp_path):
    for scrape_id, goals in ((2, (2, None)), (1, (1, 1))):
        row = make_scrape(scrape_id, "2025-03-12", "2025-03-11", goals=goals)
        write_landing_file(str(tmp_path), "scraped_results", [row])
    cli_args = ["--inputs", inputs_with().folder, "--warehouse", warehouse.root]
    assert (
        main(
            [
                "stream",
                "scrapes",
                *cli_args,
                f"--landing={tmp_path}",
                "--files-per-batch=1",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        warehouse["live_results"].select("goals_home", "goals_away")
    ) == [(2, 1)]


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["query", "nonsense", "--inputs", "anywhere"])
