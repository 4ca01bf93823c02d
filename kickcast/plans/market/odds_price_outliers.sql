-- uses: clean_quotes
SELECT
    league, home, away, match_date, loaded_at, bookmaker, outcome, price,
    list_sort(list(price) OVER peers)[(count(*) OVER peers + 1) // 2] AS median_price,
    count(*) OVER peers AS bookmakers
FROM (
    SELECT
        *,
        unnest(['home', 'draw', 'away']) AS outcome,
        unnest([home_odds, draw_odds, away_odds]) AS price
    FROM clean_quotes
)
WINDOW peers AS (PARTITION BY league, home, away, match_date, loaded_at, outcome)
QUALIFY bookmakers >= 5 AND (price > 2 * median_price OR price < median_price / 2)
