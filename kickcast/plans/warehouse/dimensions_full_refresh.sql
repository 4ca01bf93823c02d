SELECT
    rank() OVER (ORDER BY team_name, league) AS team_id, team_name,
    dense_rank() OVER (ORDER BY league) AS league_id, league AS league_name
FROM (SELECT DISTINCT league, unnest([home, away]) AS team_name FROM raw_results)
