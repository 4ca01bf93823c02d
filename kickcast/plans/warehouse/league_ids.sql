-- The id that a league name is looked up as.
-- uses: dim_leagues
SELECT league_name AS league, min(league_id) AS league_id FROM dim_leagues GROUP BY ALL
