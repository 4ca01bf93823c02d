-- uses: team_ratings
SELECT DISTINCT league, home_away, avg_scored, avg_received FROM team_ratings
