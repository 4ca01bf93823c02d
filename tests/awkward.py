"""Synthetic input tables with many ties, nulls, duplicates and conflicting records.

Values are drawn from small pools to force frequent key collisions.
"""

from __future__ import annotations

import json
from datetime import date, datetime, time, timedelta
from random import Random

from kickcast.functions.dates import date_key_of
from tests.builders import (
    AS_OF,
    card,
    make_event,
    parse_utc_timestamp,
    make_bookmaker_offer,
    make_quote,
)

LEAGUES = ["North", "North", "North", "north ", "Süd", "Cup", "Юг"]
TEAMS = [
    "Ash",
    "Ash",
    "Ash",
    "Birch",
    "Birch",
    "Cedar",
    "Élan",
    "élan",
    " Ash",
    "𝔒ak",
    "ｚ",
]
STATUSES = ["Full Time"] * 8 + [
    "Postponed",
    "Upcoming",
    "Canceled",
    "Other",
    "full time",
]
BOOKMAKERS = [
    "Acme",
    "ACME",
    " acme ",
    "Bets",
    "Çash",
    "Dime",
    "Edge",
    "Flux",
    "Gain",
    " ",
    None,
]
PRICES = [2.0, 2.0, 2.2, 1.8, 3.0, 3.3, 2.005, 4.5, 1.01] * 6 + [
    1.0,
    1000.0,
    1000.5,
    None,
]
LABELS = [
    "FT",
    "FT-Pens",
    "ft",
    "POSTPONED",
    "canceled",
    "7:30 PM",
    "12:5 am",
    "13:00 PM",
    "",
]


def build_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    results = _results(rng)
    recent_results = [row for row in results if row[2] > 20241220]
    stored_at = parse_utc_timestamp("2025-01-20")
    return {
        "raw_results": results,
        "scraped_results": _generate_scrapes(
            rng, [row for row in recent_results if row[2] > 20250305]
        ),
        "scoreboard_pages": _generate_pages(rng),
        "raw_weekly_odds": _generate_odds(rng, recent_results),
        "odds_payloads": _generate_payloads(rng),
        "sport_feeds": [
            ("a", "Soccer", "A"),
            ("b", "SOCCER cups", None),
            ("c", " Soccer", "C"),
            ("d", None, "D"),
            ("silent", "soccer", "E"),
        ],
        "league_names": [
            (9, "North", "North", "Norland"),
            (3, "North", "North", None),
            (4, "Cup", "North", "Nowhere"),
            (5, None, "Süd", None),
            (2, "Süd", "Süd", "Sudland"),
            (6, "Cup", " Cup", "Norland"),
            (7, "Юг", " ", "Sudland"),
        ],
        "team_names": _generate_team_names(rng),
        "country_flags": [(7, "Norland", "n"), (-2, "Norland", None), (3, None, "x")]
        * 2
        + [(4, "Sudland", "s")],
        "csv_files": [
            (
                1,
                "teams.csv",
                '\N{BOM}a,b,c,d\r\n1,"x,""y""",, z \r\n\r\n2,"p\r\nq",r,""',
            ),
            (
                2,
                "country_flags.csv",
                "\n\na,b,c\n-3,N,\n-3,N,\n+4,N,f\n5,N\n,N,f\n6,N,f,g\n",
            ),
            (3, "leagues.csv", None),
            (4, "Teams.csv", "a,b,c,d\n1,2,3,4"),
            (
                5,
                "team_aliases.csv",
                'a,b,c\n"7",Ash,ASH\n1234567890123456789,Ash,A\n8,Birch,B.',
            ),
        ],
        "stored_leagues": [
            (8, "North", None, stored_at),
            (5, "North", 99, stored_at),
            (6, "Old", 4, stored_at),
        ],
        "stored_teams": [
            (30, "Ash", 5, stored_at),
            (12, "Ash", 5, stored_at),
            (13, "Ash", 8, stored_at),
            (14, "Birch", 5, stored_at),
            (15, "Cedar", None, stored_at),
            (16, "Élan", 9, stored_at),
            (17, "Gone", 77, stored_at),
        ],
    }


def _generate_goals(rng: Random) -> list[int | None]:
    return rng.choices([0, 0, 1, 1, 1, 2, 2, 3, 4, 11, None], k=2)


def _results(rng: Random) -> list[tuple]:
    rows_by_key = {}
    for _ in range(1500):
        days_ago = rng.choice([rng.randint(-6, 12), *rng.choices(range(600), k=3)])
        match_date = AS_OF - timedelta(days_ago)
        # The kick-off is occasionally null or on a different day than the date key.
        kick_off = datetime.combine(match_date, rng.choice([time(), time(23, 59)]))
        kick_off = rng.choice([kick_off] * 18 + [kick_off + timedelta(days=1), None])
        league, home, away = rng.choice(LEAGUES), *rng.choices(TEAMS, k=2)
        status = rng.choice([*STATUSES, None])
        updated_at = parse_utc_timestamp(rng.choice(["2025-03-01", "2025-03-09 23:30"]))
        row = (
            league,
            kick_off,
            date_key_of(match_date),
            home,
            away,
            *_generate_goals(rng),
            status,
            updated_at,
        )
        rows_by_key[league, match_date, home, away] = row
    return list(rows_by_key.values())


def _generate_scrapes(rng: Random, results: list[tuple]) -> list[tuple]:
    rows = []
    for row_id in rng.sample(range(5000), 600):
        # Skew the data: about a third of the rows belong to a single match.
        stored_result = rng.choice([results[0], *rng.sample(results, 2)])
        league, _, date_key, home, away, *_ = stored_result
        league = rng.choice([league] * 12 + ["New", None])
        away = rng.choice([away] * 20 + [None])
        scraped_at = parse_utc_timestamp("2025-03-08 07:00") + timedelta(
            days=rng.randrange(16)
        )
        kick_off = datetime(2025, 3, 11, rng.randrange(24))
        outcome = [*_generate_goals(rng), rng.choice(STATUSES)]
        rows.append(
            (row_id, scraped_at, league, kick_off, date_key, home, away, *outcome)
        )
    return rows


def _generate_pages(rng: Random) -> list[tuple]:
    def generate_cells() -> tuple:
        scores = rng.choices(["0", "1", "02", "-", "1 (4)", "1234567890"], k=2)
        cells = (rng.choice(LABELS), *rng.choices(TEAMS, k=2), *scores)
        return cells[: rng.choice([2, 3, 5, 5, 5, 5])]

    rows = []
    for page_id in rng.sample(range(500), 60):
        cards = [
            card(
                rng.choice([*LEAGUES, None]),
                *[generate_cells() for _ in range(rng.randrange(5))],
            )
            for _ in range(rng.randrange(4))
        ]
        page_date = date(2025, 3, rng.choice([6, 7, 11, 12, 19, 20]))
        fetched_at = parse_utc_timestamp(
            rng.choice(["2025-03-07", "2025-03-11 23:59", "2025-03-13"])
        )
        rows.append((page_id, page_date, fetched_at, "".join(cards) or None))
    return rows


def _generate_odds(rng: Random, results: list[tuple]) -> list[tuple]:
    # Trigram similarity to the home team name is just above, exactly and just below 70%.
    similar_names = [" ASHFIELD𝔒12", "Ashfield𝔒123", "Ashfield𝔒1234"]
    rows = [
        make_quote("2025-03-10 07:00", home="Ashfield𝔒", away=name)
        for name in similar_names
    ]
    for league, _, date_key, home, away, *_ in rng.sample(results, 90):
        match_date = date.fromisoformat(str(date_key)) + timedelta(
            rng.choice([0, 0, 0, -1, 1, 2])
        )
        for _ in range(rng.choice([3, 30, 60])):
            loaded_at = parse_utc_timestamp(
                f"{match_date - timedelta(rng.choice([-1, 0, 3, 6]))} 07:00"
            )
            raw_date = rng.choice(
                [match_date.isoformat()] * 40 + ["2025-02-30", "2025-3-12", None]
            )
            names = [rng.choice([name] * 40 + [None]) for name in (league, home, away)]
            prices = rng.choices([*PRICES, float("nan")], k=3)
            row = (*names, raw_date, rng.choice(BOOKMAKERS), *prices, loaded_at)
            rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_payloads(rng: Random) -> list[tuple]:
    def generate_offer() -> dict:
        names = rng.choices(["Ash", "Birch", "Draw", "draw", None], k=rng.randrange(5))
        outcomes = [(name, rng.choice(PRICES)) for name in names]
        title = rng.choice(BOOKMAKERS)
        market = rng.choice(["h2h"] * 4 + ["totals"])
        return make_bookmaker_offer(title, *outcomes, market=market)

    rows = []
    for payload_id in rng.sample(range(500), 50):
        events = [
            make_event(
                generate_offer(),
                generate_offer(),
                away=rng.choice(["Birch", "Ash", None]),
            )
            for _ in range(rng.randrange(4))
        ]
        events_json = json.dumps(events)
        body = rng.choice(
            [events_json] * 8 + [events_json[:-1], events_json + "]", "{}", None]
        )
        pulled_at = parse_utc_timestamp(f"2025-03-1{rng.randrange(3)} 09:00")
        status = rng.choice([200] * 6 + [500])
        rows.append((payload_id, rng.choice("aaabbcde"), pulled_at, status, body))
    return rows


def _generate_team_names(rng: Random) -> list[tuple]:
    mappings = [
        (team, league, team)
        for team in sorted(set(TEAMS))
        for league in ("North", "Süd")
    ]
    mappings = rng.sample(mappings, 14) + mappings[:3]
    for _ in range(25):
        team, odds_name = rng.choices([*TEAMS, None, None, None, "", " "], k=2)
        mappings.append((team, rng.choice([*LEAGUES, None]), odds_name))
    return [
        (team_id, *mapping)
        for team_id, mapping in zip(rng.sample(range(99), len(mappings)), mappings)
    ]
