-- uses: odds_fact_candidates
SELECT DISTINCT ON (match_id, bookmaker_id) * EXCLUDE (update_date, is_staged)
FROM odds_fact_candidates
WHERE is_staged
ORDER BY
    update_date DESC, bookmaker_name, league, home_team, away_team, home_odds, draw_odds, away_odds
