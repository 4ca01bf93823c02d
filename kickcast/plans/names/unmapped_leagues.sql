-- uses: placed_odds_teams
SELECT DISTINCT odds_league FROM placed_odds_teams WHERE league_name IS NULL
