-- uses: clean_quotes, team_translations
SELECT DISTINCT ON (q.league, q.home, q.away, match_date, bookmaker, loaded_at)
    q.league, q.home, q.away, match_date, bookmaker, loaded_at, row_id, goals_home, goals_away,
    [away_odds, draw_odds, home_odds][sign(goals_home - goals_away) + 2] AS winning_price
FROM clean_quotes AS q
JOIN team_translations AS h ON h.league_odds = q.league AND h.odds_team_name = q.home
JOIN team_translations AS a ON a.league_odds = q.league AND a.odds_team_name = q.away
JOIN scraped_results AS f
    ON f.league = h.league_name AND f.league = a.league_name
    AND f.home = h.team_name AND f.away = a.team_name
WHERE match_status = 'Full Time' AND goals_home IS NOT NULL AND goals_away IS NOT NULL
    AND abs(strptime(date_key::TEXT, '%Y%m%d')::DATE - match_date) <= 1
    AND epoch(scraped_at) - epoch(loaded_at) BETWEEN 0 AND 336 * 3600
ORDER BY scraped_at DESC, row_id DESC
