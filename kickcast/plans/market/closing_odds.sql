-- uses: clean_quotes
SELECT
    league, home, away, match_date, bookmaker,
    count(*) AS loads, min(loaded_at) AS opened_at, max(loaded_at) AS closed_at,
    arg_min(q.home_odds, loaded_at) AS open_home_odds,
    arg_min(q.draw_odds, loaded_at) AS open_draw_odds,
    arg_min(q.away_odds, loaded_at) AS open_away_odds,
    arg_max(q.home_odds, loaded_at) AS home_odds,
    arg_max(q.draw_odds, loaded_at) AS draw_odds,
    arg_max(q.away_odds, loaded_at) AS away_odds
FROM clean_quotes AS q
GROUP BY ALL
