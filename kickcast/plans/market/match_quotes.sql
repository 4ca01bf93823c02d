-- The closing prices of all linked events, under the key of their match.
-- uses: closing_odds, odds_result_links
SELECT l.league, l.date_key, l.home, l.away, bookmaker, [home_odds, draw_odds, away_odds] AS prices
FROM closing_odds AS c
JOIN odds_result_links AS l
    ON odds_league = c.league AND odds_home = c.home AND odds_away = c.away
    AND l.match_date = c.match_date
WHERE l.league IS NOT NULL
