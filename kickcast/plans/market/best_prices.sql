-- uses: clean_quotes
WITH best AS (
    SELECT
        league, home, away, match_date, loaded_at, count(*) AS bookmakers,
        max(q.home_odds) AS home_odds, max(q.draw_odds) AS draw_odds, max(q.away_odds) AS away_odds,
        first(bookmaker ORDER BY q.home_odds DESC, bookmaker) AS home_bookmaker,
        first(bookmaker ORDER BY q.draw_odds DESC, bookmaker) AS draw_bookmaker,
        first(bookmaker ORDER BY q.away_odds DESC, bookmaker) AS away_bookmaker
    FROM clean_quotes AS q
    GROUP BY ALL
)
SELECT
    *, 1 / home_odds + 1 / draw_odds + 1 / away_odds AS overround,
    round(overround, 9) < 1 AS is_arbitrage
FROM best
