-- uses: clean_quotes
SELECT
    league, home, away, match_date, bookmaker, loaded_at, outcome,
    lag(loaded_at) OVER life AS previous_loaded_at, lag(new_price) OVER life AS old_price, new_price
FROM (
    SELECT
        *,
        unnest(['home', 'draw', 'away']) AS outcome,
        unnest([home_odds, draw_odds, away_odds]) AS new_price
    FROM clean_quotes
)
WINDOW life AS (PARTITION BY league, home, away, match_date, bookmaker, outcome ORDER BY loaded_at)
QUALIFY round(new_price / old_price, 9) >= 1.1 OR round(new_price / old_price, 9) <= 0.9
