-- uses: placed_odds_teams
SELECT league_name, odds_name FROM placed_odds_teams WHERE league_name IS NOT NULL
EXCEPT
SELECT trim(league_name), trim(odds_team_name) FROM team_names
