"""Tests for matching leagues by their fixtures when the league names are not similar."""

from collections import Counter
from datetime import date
from difflib import get_close_matches
from random import Random

from kickcast.plans.names.queries import league_suggestions
from tests.builders import match, make_quote, read_rows, write_tables
from tests.comparing import assert_same_rows


def test_suggestions_match_brute_force_search(spark, inputs_with):
    rng = Random(1)
    teams = [
        f"{stem} {suffix}"
        for stem in ("ashford", "ashfield", "elm")
        for suffix in ("town", "fc")
    ]
    days = [date(2025, 3, day) for day in range(1, 9)]

    def generate_fixtures(leagues: str, transform_name) -> set[tuple]:
        samples = ((rng.choice(leagues), *rng.sample(teams, 2)) for _ in range(120))
        return {
            (league, *map(transform_name, pair), rng.choice(days))
            for league, *pair in samples
        }

    played = generate_fixtures("ABC", str)
    quoted = generate_fixtures("XYZM", lambda name: name[rng.randrange(5) :].strip())
    quoted.add(("Far", "nobody", "elm fc", days[0]))

    def vote_for_league(home: str, away: str, day: date) -> list[str]:
        pair = tuple(
            next(iter(get_close_matches(n, teams, 1, 0.72)), None) for n in (home, away)
        )
        candidates = [
            (p[3], p[0])
            for p in played
            if p[1:3] == pair and (p[3] - day).days in (0, 1)
        ]
        return [league for _, league in sorted(candidates)[:1]]

    expected = [("Undated", None, 0, 0)]
    for league in ("X", "Y", "Z", "Far"):
        events = [event[1:] for event in quoted if event[0] == league]
        votes = Counter(
            sorted(vote for event in events for vote in vote_for_league(*event))
        )
        expected.append(
            (league, *(votes.most_common(1) or [(None, 0)])[0], len(events))
        )

    quotes = [
        make_quote(
            "2025-02-28", str(day), league=f"{league} ", home=home.upper(), away=away
        )
        for league, home, away, day in [
            *quoted,
            *quoted,
            ("Undated", *teams[:2], "TBD"),
        ]
    ]
    inputs = inputs_with(
        raw_results=[
            match(str(day), home, away, league=name) for name, home, away, day in played
        ],
        raw_weekly_odds=quotes,
        league_names=[(1, "A", "M", None), (2, None, "X", None)],
    )
    assert_same_rows(league_suggestions(spark, inputs.folder), expected)


def test_held_out_league_mappings_are_recovered(spark, medium_dir, tmp_path):
    tables = {
        name: read_rows(medium_dir, name) for name in ("raw_results", "raw_weekly_odds")
    }
    rows = league_suggestions(spark, write_tables(tmp_path, **tables)).collect()
    mappings = [
        row[1:3] for row in read_rows(medium_dir, "league_names") if all(row[1:3])
    ]
    held_out = {
        odds_name.strip(): name.strip() for name, odds_name in mappings if name.strip()
    }
    hits = [
        row.league_name == held_out[row.odds_league]
        for row in rows
        if row.odds_league in held_out
    ]
    assert len(hits) > 10 and sum(hits) >= 0.9 * len(hits)
