"""Tests for the number of shuffles used to stage and load odds."""

import re

from kickcast.jobs import odds
from kickcast.operators.odds_fact import STAGED_KEY
from tests.builders import match, make_quote
from tests.comparing import collect_sorted_rows
from tests.plans import shuffles, written_plans


def test_odds_are_staged_with_one_shuffle(inputs_with, warehouse):
    quotes = [
        make_quote(day, home=home)
        for day in ("2025-03-03", "2025-03-10")
        for home in ("A", None)
    ]
    raw_odds = inputs_with(raw_weekly_odds=[*quotes, *quotes])["raw_weekly_odds"]
    with written_plans() as plans:
        odds.stage_odds(warehouse, raw_odds)
    assert sum(map(shuffles, plans)) == 1
    staged = warehouse[odds.STAGING].select(*STAGED_KEY, "update_date")
    assert collect_sorted_rows(staged) == collect_sorted_rows(
        (*row[:5], row[-1]) for row in 2 * quotes[2:]
    )


def test_new_odds_fact_is_written_without_extra_shuffle(inputs_with, warehouse):
    inputs = inputs_with(
        raw_results=[match("2025-03-12")],
        raw_weekly_odds=[
            make_quote("2025-03-10", bookmaker=name)
            for name in ("Acme", "acme", "Bolt")
        ],
        league_names=[(1, "North", "North", None)],
        team_names=[(1, "Ash", "North", "Ash"), (2, "Birch", "North", "Birch")],
    )
    with written_plans() as plans:
        odds.refresh_odds_fact(inputs, warehouse)
    assert [shuffles(plan) for plan in plans if "AS loaded_at" in plan] == [0]
    assert collect_sorted_rows(warehouse[odds.FACT].select("bookmaker_name")) == [
        ("Acme",),
        ("Bolt",),
    ]
    quarantined = warehouse.quarantine(odds.FACT).read()
    assert collect_sorted_rows(quarantined.select("bookmaker_name")) == [("acme",)]


def test_odds_are_deduplicated_without_hash_aggregation(
    inputs_with, warehouse, monkeypatch
):
    monkeypatch.setattr("kickcast.buckets.FEW_ROWS", 0)
    inputs = inputs_with(
        raw_results=[match("2025-03-12")],
        raw_weekly_odds=3
        * [make_quote("2025-03-10", home=home) for home in ("Ash", "Elm")],
        league_names=[(1, "North", "North", None)],
        team_names=[(1, "Ash", "North", "Ash"), (2, "Birch", "North", "Birch")],
    )
    with written_plans() as plans:
        odds.refresh_odds_fact(inputs, warehouse)
    assert not re.search(r"HashAggregate\(keys=\[[^]]*home_odds", "\n".join(plans))
    assert collect_sorted_rows(warehouse[odds.FACT].select("home_team")) == [("Ash",)]
    quarantined = warehouse.quarantine(odds.FACT).read()
    assert collect_sorted_rows(quarantined.select("home_team", "reason")) == [
        ("Elm", "team_unmapped")
    ]
