WITH typed AS (
    SELECT
        league, home, away,
        CASE WHEN match_date SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_cast(match_date AS DATE) END
            AS match_date,
        lower(trim(bookmaker, ' ')) AS bookmaker,
        loaded_at, home_odds, draw_odds, away_odds
    FROM raw_weekly_odds
)
SELECT DISTINCT ON (league, home, away, match_date, bookmaker, loaded_at) *
FROM typed
WHERE league || home || away IS NOT NULL
    AND match_date >= make_timestamp(epoch_us(loaded_at))::DATE
    AND bookmaker <> ''
    AND len([p FOR p IN [home_odds, draw_odds, away_odds] IF p > 1 AND p <= 1000]) = 3
ORDER BY home_odds, draw_odds, away_odds
