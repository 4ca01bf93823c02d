-- uses: match_predictions, identified_matches, stage_weekly_odds
WITH ids AS (
    SELECT
        table_name, date_trunc(grain, strptime(date_key::TEXT, '%Y%m%d'))::DATE AS first_day,
        unnest(['league_id', 'home_team_id', 'away_team_id']) AS column_name,
        unnest([league_id, home_team_id, away_team_id]) AS id
    FROM (
        SELECT 'fact_match_predictions' AS table_name, 'week' AS grain, * FROM match_predictions
        UNION ALL BY NAME
        SELECT 'fact_match_results' AS table_name, 'month' AS grain, * FROM identified_matches
    )
),
keyed AS (
    SELECT
        'stg_results' AS table_name, strptime(date_key::TEXT, '%Y%m%d')::DATE AS match_day,
        [league, date_key::TEXT, home, away] AS parts
    FROM raw_results
    UNION ALL
    SELECT
        'stg_weekly_odds',
        CASE WHEN match_date SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_cast(match_date AS DATE) END,
        [league, home_team, away_team, match_date, bookmaker_name]
    FROM stage_weekly_odds
)
SELECT
    table_name, first_day, column_name, 'not_null' AS check_name,
    count(*) AS rows_checked, count(*) - count(id) AS failures
FROM ids
GROUP BY ALL
UNION ALL
SELECT
    table_name, date_trunc('month', match_day)::DATE, 'key', 'unique',
    sum(copies)::BIGINT, count(*) FILTER (copies > 1 AND list_count(parts) = len(parts))
FROM (SELECT *, count(*) AS copies FROM keyed GROUP BY ALL)
GROUP BY ALL
