-- uses: league_ids
SELECT team_id, team_name, league_id, false AS is_new FROM stored_teams
UNION ALL
SELECT
    (SELECT ifnull(max(team_id), 0) FROM stored_teams) + rank() OVER (ORDER BY team, league_id),
    team, league_id, true
FROM (SELECT DISTINCT league, unnest([home, away]) AS team FROM raw_results)
JOIN league_ids USING (league)
WHERE team NOT IN (SELECT team_name FROM stored_teams)
