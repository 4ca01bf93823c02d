-- uses: resolved_odds
SELECT
    strftime(match_day, '%Y%m%d') || '_' || league_id || '_' || home_team_id || '_' || away_team_id
        AS match_id,
    bookmaker_id, match_day AS match_date, strftime(match_day, '%Y%m%d')::BIGINT AS date_key,
    league_id, home_team_id, away_team_id, home_odds, draw_odds, away_odds,
    bookmaker_name, league, home_team, away_team, update_date, is_staged
FROM resolved_odds
WHERE match_id IS NOT NULL AND bookmaker_id IS NOT NULL
