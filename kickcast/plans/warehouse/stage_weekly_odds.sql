SELECT * RENAME (
    home AS home_team, away AS away_team, bookmaker AS bookmaker_name, loaded_at AS update_date
)
FROM raw_weekly_odds
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY league, home, away, match_date, bookmaker)
