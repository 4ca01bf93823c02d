-- uses: dim_teams, dim_leagues, appearances
WITH match_days AS (
    SELECT DISTINCT
        league AS league_name, team AS team_name, home_away, date_time::DATE AS played_on
    FROM appearances
    WHERE match_status = 'Full Time' AND played_on BETWEEN DATE '2023-09-08' AND DATE '2025-03-09'
)
SELECT
    team_id, league_id,
    count(*) FILTER (home_away = 'home') AS home_games,
    count(*) FILTER (home_away = 'away') AS away_games,
    if(home_games <= 10, 'low', if(home_games <= 20, 'mid', 'high')) AS home_liability,
    if(away_games <= 10, 'low', if(away_games <= 20, 'mid', 'high')) AS away_liability
FROM dim_teams
LEFT JOIN dim_leagues USING (league_id)
LEFT JOIN match_days USING (league_name, team_name)
GROUP BY team_id, league_id
