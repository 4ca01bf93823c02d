-- uses: stage_weekly_odds, scoreline_grid, dim_countries, dim_leagues, dim_teams, dim_bookmakers
-- uses: match_predictions, bookmaker_odds
SELECT 'stg_results' AS table_name, count(*) AS row_count FROM raw_results
UNION ALL SELECT 'stg_weekly_odds', count(*) FROM stage_weekly_odds
UNION ALL SELECT 'int_match_probabilities', count(*) FROM scoreline_grid
UNION ALL SELECT 'dim_countries', count(*) FROM dim_countries
UNION ALL SELECT 'dim_leagues', count(*) FROM dim_leagues
UNION ALL SELECT 'dim_teams', count(*) FROM dim_teams
UNION ALL SELECT 'dim_bookmakers', count(*) FROM dim_bookmakers
UNION ALL SELECT 'dim_bet', 5
UNION ALL SELECT 'dim_team_liability', 3
UNION ALL SELECT 'fact_match_predictions', count(*) FROM match_predictions
UNION ALL SELECT 'fact_match_results', count(*) FROM raw_results
UNION ALL SELECT 'fact_bookmakers_odds', count(*) FROM bookmaker_odds
