-- The id that a team name is looked up as within a league.
-- uses: dim_teams, league_ids
SELECT league, team_name AS team, min(team_id) AS team_id
FROM dim_teams JOIN league_ids USING (league_id)
GROUP BY ALL
