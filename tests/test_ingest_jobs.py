"""Tests for what the ingest jobs write, report, quarantine and reject. Malformed inputs are synthetic."""

from datetime import date

import pytest

from kickcast.jobs.odds import ingest_latest_pull, publish_clean_quotes, stage_odds
from kickcast.jobs.uploads import load_uploads
from kickcast.sources.csv_files import read_uploads
from tests.builders import (
    make_event,
    match,
    make_bookmaker_offer,
    make_payload,
    make_quote,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

FEEDS = [("north", "Soccer", "North")]


def upsert_row_by_row(
    existing_rows: list[tuple], scraped_rows: list[tuple]
) -> list[tuple]:
    rows_by_key = {(row[0], *row[2:5]): row for row in existing_rows}
    for _, scraped_at, *row in sorted(scraped_rows, key=lambda row: (row[1], row[0])):
        key = (row[0], *row[2:5])
        if None in key:
            continue
        existing = rows_by_key.get(key, (*row, scraped_at))
        goals = [
            old if new is None else new for old, new in zip(existing[5:7], row[5:7])
        ]
        updated_at = existing[8] if list(existing[5:7]) == row[5:7] else scraped_at
        rows_by_key[key] = (
            row[0],
            existing[1] or row[1],
            *row[2:5],
            *goals,
            row[7],
            updated_at,
        )
    return list(rows_by_key.values())


def test_quarantines_bad_payloads_and_loads_valid_ones(inputs_with, warehouse):
    offer = make_bookmaker_offer(None, ("Birch", 4), ("Ash", 2.5), ("Ash", 9.0))
    no_outcomes_offer = {
        "title": "Bets",
        "markets": [{"key": "h2h"}, *offer["markets"]],
    }
    inputs = inputs_with(
        sport_feeds=FEEDS,
        odds_payloads=[
            make_payload(
                1, "2025-03-11", [make_event(make_bookmaker_offer("Yesterday"))]
            ),
            make_payload(
                2,
                "2025-03-12",
                [
                    7,
                    None,
                    make_event(offer, no_outcomes_offer, make_bookmaker_offer("Empty")),
                ],
            ),
            make_payload(3, "2025-03-12", [make_event(offer)], status=429),
            make_payload(4, "2025-03-12", '[{"home_team": "As'),
            make_payload(5, "2025-03-12", "[] []"),
        ],
    )
    for _ in range(2):
        assert ingest_latest_pull(inputs, warehouse) == (4, 1, 2)
        assert_same_rows(
            warehouse["raw_weekly_odds"],
            [
                make_quote("2025-03-12", prices=(2.5, None, 4.0), bookmaker="some_key"),
                make_quote("2025-03-12", prices=(None, None, None), bookmaker="Empty"),
            ],
        )
    quarantined_df = (
        warehouse.quarantine("raw_weekly_odds").read().select("payload_id", "problem")
    )
    assert collect_sorted_rows(quarantined_df) == [
        (3, "failed"),
        (4, "unreadable"),
        (5, "unreadable"),
    ]


def test_match_date_uses_given_time_zone(inputs_with, warehouse):
    late_kickoff_payload = make_payload(
        1,
        "2025-03-12",
        [make_event(make_bookmaker_offer("Acme"), start="2025-03-12T23:30:00Z")],
    )
    inputs = inputs_with(sport_feeds=FEEDS, odds_payloads=[late_kickoff_payload])
    ingest_latest_pull(inputs, warehouse, "Europe/Paris")
    assert warehouse["raw_weekly_odds"].first().match_date == "2025-03-13"


def test_staging_ignores_duplicate_and_late_arriving_loads(inputs_with, warehouse):
    older_load = [
        make_quote("2025-03-06"),
        make_quote("2025-03-06", bookmaker=None),
        make_quote("2025-03-06", "TBD"),
    ]
    newer_load = [
        make_quote("2025-03-10"),
        make_quote("2025-03-10"),
        make_quote("2025-03-10", bookmaker=None),
    ]
    for load in (older_load, newer_load, newer_load, older_load):
        stage_odds(warehouse, inputs_with(raw_weekly_odds=load)["raw_weekly_odds"])
    assert_same_rows(warehouse["stg_weekly_odds"], [*newer_load, older_load[2]])


def test_quarantines_invalid_quotes_with_reason(inputs_with, warehouse):
    invalid_quotes = {
        "missing_name": make_quote("2025-03-10", away=None),
        "bad_date": make_quote("2025-03-10", "2025-02-30"),
        "already_played": make_quote("2025-03-13"),
        "no_bookmaker": make_quote("2025-03-10", bookmaker="  "),
        "bad_price": make_quote("2025-03-10", prices=(2.0, 1.0, 3.0)),
    }
    inputs = inputs_with(
        raw_weekly_odds=[make_quote("2025-03-12 23:59"), *invalid_quotes.values()]
    )
    publish_clean_quotes(warehouse, inputs["raw_weekly_odds"])
    assert warehouse["clean_quotes"].count() == 1
    expected = [(*row, reason) for reason, row in invalid_quotes.items()]
    assert_same_rows(warehouse.quarantine("clean_quotes").read(), expected)


def test_uploads_overwrite_target_tables(spark, tmp_path, warehouse):
    csv_texts = ["id,name,flag\n1,Old,\n", 'id,name,flag\r\n-2,"A, B",\r\nx,C,\r\n3,D']
    for index, text in enumerate(csv_texts):
        upload_dir = tmp_path / f"upload{index}"
        upload_dir.mkdir()
        (upload_dir / "country_flags.csv").write_bytes(text.encode())
        row_counts = load_uploads(read_uploads(spark, str(upload_dir)), warehouse)

    assert row_counts == {
        "raw_flags": 1,
        "raw_teams": 0,
        "raw_leagues": 0,
        "raw_team_aliases": 0,
    }
    flags_df = warehouse["raw_flags"].select("country_id", "country", "flag_url")
    assert collect_sorted_rows(flags_df) == [(-2, "A, B", None)]
    quarantined_df = warehouse.quarantine("uploads").read().select("record", "problem")
    assert collect_sorted_rows(quarantined_df) == [
        ("3,D", "field_count"),
        ("x,C,", "bad_id"),
    ]
