-- The named odds teams, each with its canonical league where the mapping gives one.
-- uses: odds_team_entries
SELECT DISTINCT trim(league) AS odds_league, trim(team) AS odds_name, (
    SELECT nullif(trim(arg_max_null(n.league_name, league_id)), '')
    FROM league_names AS n
    WHERE trim(league_odds) = trim(league)
) AS league_name
FROM odds_team_entries
WHERE trim(league) <> '' AND trim(team) <> ''
