-- uses: league_ids, team_ids
SELECT
    league, date_key, home, away,
    array_to_string(
        [ifnull(part::TEXT, '') FOR part IN [date_key, league_id, home_team_id, away_team_id]], '_'
    ) AS match_id,
    league_id, date_time, home_team_id, away_team_id
FROM raw_results
JOIN league_ids USING (league)
LEFT JOIN team_ids AS h (league, home, home_team_id) USING (league, home)
LEFT JOIN team_ids AS a (league, away, away_team_id) USING (league, away)
