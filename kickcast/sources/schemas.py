"""Schemas and key columns of the input tables."""

# Stored matches. date_time is the local kick-off time; date_key is the local date as yyyymmdd.
_RESULTS = (
    "league string, date_time timestamp_ntz, date_key bigint, home string, away string, "
    "goals_home int, goals_away int, match_status string, update_date timestamp"
)

INPUT_SCHEMAS = {
    "raw_results": _RESULTS,
    # Leagues without odds or mappings, and their manually maintained club name change notices.
    "overseas_results": _RESULTS,
    "club_renamings": (
        "notice_id bigint, league string, old_name string, new_name string, announced_on date"
    ),
    # Scraped match rows that have not been merged into the results yet.
    "scraped_results": (
        "row_id bigint, scraped_at timestamp, league string, date_time timestamp_ntz, "
        "date_key bigint, home string, away string, goals_home int, goals_away int, "
        "match_status string"
    ),
    # Raw scoreboard pages; page_date is the match date shown on the page.
    "scoreboard_pages": "page_id bigint, page_date date, fetched_at timestamp, html string",
    # Flattened decimal odds using the odds service's names; one loaded_at per load.
    "raw_weekly_odds": (
        "league string, home string, away string, match_date string, bookmaker string, "
        "home_odds double, draw_odds double, away_odds double, loaded_at timestamp"
    ),
    # Raw responses from the odds service; one pulled_at per pull.
    "odds_payloads": (
        "payload_id bigint, feed_key string, pulled_at timestamp, status_code int, body string"
    ),
    "sport_feeds": "feed_key string, feed_group string, title string",
    # Manually maintained mappings from the odds service's names to those in the results.
    "league_names": "league_id bigint, league_name string, league_odds string, country string",
    "team_names": "team_id bigint, team_name string, league_name string, odds_team_name string",
    "country_flags": "country_id bigint, country string, flag_url string",
    # Uploaded CSV files, one row per file with its full text.
    "csv_files": "file_id bigint, file_name string, content string",
    # Seed dimensions, used when the warehouse has none yet.
    "stored_leagues": (
        "league_id bigint, league_name string, country_id bigint, update_date timestamp"
    ),
    "stored_teams": "team_id bigint, team_name string, league_id bigint, update_date timestamp",
}

MATCH_KEY = ["league", "date_key", "home", "away"]
# The key prefix shared by all matches in the same league on the same date.
MATCH_DAY = ["league", "date_key"]
MATCH_COLUMNS = [
    "league",
    "date_time",
    "date_key",
    "home",
    "away",
    "goals_home",
    "goals_away",
    "match_status",
]

# An event is a match identified by the odds service's names and date.
EVENT_KEY = ["league", "home", "away", "match_date"]
QUOTE_KEY = [*EVENT_KEY, "bookmaker"]

OUTCOMES = ["home", "draw", "away"]
PRICES = ["home_odds", "draw_odds", "away_odds"]
PROBABILITIES = ["home_win", "draw", "away_win"]
