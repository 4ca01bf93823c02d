-- uses: dim_countries, dim_leagues, dim_teams
-- uses: match_predictions, match_settlement, stage_weekly_odds
WITH ids AS (
    SELECT 'dim_leagues' AS table_name, 'league_id' AS column_name, league_id AS id FROM dim_leagues
    UNION ALL SELECT 'dim_teams', 'team_id', team_id FROM dim_teams
    UNION ALL SELECT 'dim_countries', 'country_id', country_id FROM dim_countries
    UNION ALL
    SELECT
        fact,
        unnest(['league_id', 'home_team_id', 'away_team_id']),
        unnest([league_id, home_team_id, away_team_id])
    FROM (
        SELECT 'fact_match_predictions' AS fact, * FROM match_predictions
        UNION ALL BY NAME
        SELECT 'fact_match_results' AS fact, * FROM match_settlement
    )
),
keyed AS (
    SELECT table_name, column_name, [id::TEXT] AS parts FROM ids WHERE table_name LIKE 'dim%'
    UNION ALL SELECT 'stg_results', 'key', [league, date_key::TEXT, home, away] FROM raw_results
    UNION ALL
    SELECT 'stg_weekly_odds', 'key', [league, home_team, away_team, match_date, bookmaker_name]
    FROM stage_weekly_odds
),
findings AS (
    SELECT
        table_name, column_name, 'not_null' AS check_name,
        count(*) AS rows_checked, count(*) - count(id) AS failures
    FROM ids
    GROUP BY ALL
    UNION ALL
    SELECT
        table_name, column_name, 'unique',
        sum(copies)::BIGINT, count(*) FILTER (copies > 1 AND list_count(parts) = len(parts))
    FROM (SELECT *, count(*) AS copies FROM keyed GROUP BY ALL)
    GROUP BY ALL
)
SELECT *, failures = 0 AS passed FROM findings
