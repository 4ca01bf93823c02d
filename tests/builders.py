"""Builders for test input rows and tables. All names, pages and prices are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from kickcast.functions.dates import date_key_of
from kickcast.sources.schemas import INPUT_SCHEMAS

AS_OF = date(2025, 3, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    fields = [field.split() for field in INPUT_SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    ]


def write_landing_file(landing_dir: str, table_name: str, rows: list[tuple]) -> None:
    folder = Path(landing_dir, table_name)
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows), folder / f"{uuid4().hex}.parquet"
    )


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def match(
    kick_off: str,
    home: str = "Ash",
    away: str = "Birch",
    goals: tuple = (None, None),
    status: str | None = "Full Time",
    league: str = "North",
    updated: str = "2025-03-09",
) -> tuple:
    """Build a ``raw_results`` row."""
    kick_off_at = datetime.fromisoformat(kick_off)
    return (
        league,
        kick_off_at,
        date_key_of(kick_off_at),
        home,
        away,
        *goals,
        status,
        parse_utc_timestamp(updated),
    )


def make_scrape(
    row_id: int, scraped_at: str, kick_off: str, *match_args, **match_kwargs
) -> tuple:
    """Build a ``scraped_results`` row, forwarding extra arguments to ``match``."""
    return (
        row_id,
        parse_utc_timestamp(scraped_at),
        *match(kick_off, *match_args, **match_kwargs)[:-1],
    )


def make_quote(
    loaded_at: str,
    match_date: str = "2025-03-12",
    prices: tuple = (2.0, 3.0, 4.0),
    bookmaker: str = "Acme",
    home: str = "Ash",
    away: str = "Birch",
    league: str = "North",
) -> tuple:
    """Build a ``raw_weekly_odds`` row."""
    return (
        league,
        home,
        away,
        match_date,
        bookmaker,
        *prices,
        parse_utc_timestamp(loaded_at),
    )


def card(league: str | None, *matches: tuple) -> str:
    """Build the HTML for a league's scoreboard card.

    Each match is a tuple of a time or status label, up to two teams and up to two scores.
    """
    parts = [] if league is None else [f'<h3 class="Card__Header__Title">{league}</h3>']
    for cells in matches:
        for cell_type, text in zip(
            ["Time", "TeamName", "TeamName", "Score", "Score"], cells
        ):
            parts.append(f'<div class="ScoreCell__{cell_type}">{text}</div>')
    return f'<section class="Card gameModules">{"".join(parts)}</section>'


def make_event(
    *bookmakers: dict,
    home: str = "Ash",
    away: str | None = "Birch",
    start: str = "2025-03-12T23:30:00Z",
    league: str = "North",
) -> dict:
    names = {"sport_title": league, "home_team": home, "away_team": away}
    return {**names, "commence_time": start, "bookmakers": list(bookmakers)}


def make_bookmaker_offer(
    title: str | None, *outcomes: tuple, market: str = "h2h"
) -> dict:
    outcome_records = [{"name": name, "price": price} for name, price in outcomes]
    return {
        "key": "some_key",
        "title": title,
        "markets": [{"key": market, "outcomes": outcome_records}],
    }


def make_payload(
    payload_id: int, pulled_at: str, body, status: int = 200, feed: str = "north"
) -> tuple:
    """Build an ``odds_payloads`` row, serializing ``body`` to JSON if it is a list."""
    text = json.dumps(body) if isinstance(body, list) else body
    return payload_id, feed, parse_utc_timestamp(pulled_at), status, text
