-- uses: clean_quotes
WITH runs AS (
    SELECT *, row_number() OVER (
        PARTITION BY league, home, away, match_date, bookmaker ORDER BY loaded_at
    ) - row_number() OVER (
        PARTITION BY league, home, away, match_date, bookmaker, home_odds, draw_odds, away_odds
        ORDER BY loaded_at
    ) AS run
    FROM clean_quotes
)
SELECT
    league, home, away, match_date, bookmaker,
    min(loaded_at) AS valid_from,
    lead(min(loaded_at)) OVER (
        PARTITION BY league, home, away, match_date, bookmaker ORDER BY min(loaded_at)
    ) AS valid_to,
    count(*) AS loads, home_odds, draw_odds, away_odds
FROM runs
GROUP BY league, home, away, match_date, bookmaker, home_odds, draw_odds, away_odds, run
