-- uses: resolved_odds
SELECT * EXCLUDE (is_staged, match_day, league_id, home_team_id, away_team_id, bookmaker_id)
FROM resolved_odds
WHERE is_staged
