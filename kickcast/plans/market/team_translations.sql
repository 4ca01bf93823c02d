-- Every way in which an odds league and team translate into a league and team of the results.
SELECT DISTINCT league_odds, odds_team_name, league_name, team_name
FROM league_names JOIN team_names USING (league_name)
