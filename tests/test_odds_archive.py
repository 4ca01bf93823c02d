"""Tests that the odds archive retains every pull, regardless of pull order or interrupted runs."""

import pytest

from kickcast.cli import main
from kickcast.plans.market.queries import closing_odds
from tests.builders import make_event, make_bookmaker_offer, make_payload, make_quote
from tests.comparing import assert_same_rows

FEEDS = [("north", "Soccer", None)]


def pull(day: int, home_price: float, id_offset: int = 0) -> tuple:
    offer = make_bookmaker_offer(
        "Acme", ("Ash", home_price), ("Draw", 3.0), ("Birch", 4.0)
    )
    return make_payload(10 * day + id_offset, f"2025-03-{day:02}", [make_event(offer)])


def price(day: int, home_price: float) -> tuple:
    return make_quote(f"2025-03-{day:02}", prices=(home_price, 3.0, 4.0))


def test_closing_odds_include_archived_pulls(spark, inputs_with, warehouse):
    for day, command in ((8, "ingest-odds"), (9, "ingest-odds"), (10, "archive-odds")):
        tables = {
            "odds_payloads": [pull(day, day / 2)],
            "raw_weekly_odds": [price(7, 1.5)],
        }
        inputs = inputs_with(**tables, sport_feeds=FEEDS)
        assert (
            main([command, "--inputs", inputs.folder, "--warehouse", warehouse.root])
            == 0
        )
        (row,) = closing_odds(spark, warehouse.on_top_of(inputs)).collect()
        assert (row.loads, row.open_home_odds, row.home_odds) == (day - 6, 1.5, day / 2)
        assert_same_rows(warehouse["raw_weekly_odds"], [price(day, day / 2)])
