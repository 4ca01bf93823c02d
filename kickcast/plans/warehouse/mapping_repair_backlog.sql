-- uses: stage_weekly_odds, team_ids
WITH sides AS (
    SELECT DISTINCT
        league, unnest([home_team, away_team]) AS team,
        CASE WHEN match_date SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_cast(match_date AS DATE) END
            AS match_day
    FROM stage_weekly_odds
)
SELECT
    s.league, s.team,
    CASE
        WHEN count(l.league_name) = 0 THEN 'league_unmapped'
        WHEN count(t.team_name) = 0 THEN 'team_unmapped'
        ELSE 'not_in_dimension'
    END AS reason,
    count(DISTINCT match_day) AS match_days,
    count(DISTINCT date_trunc('month', match_day)) AS slices,
    min(match_day) AS first_day, max(match_day) AS last_day
FROM sides AS s
LEFT JOIN league_names AS l ON l.league_odds = s.league
LEFT JOIN team_names AS t ON t.league_name = l.league_name AND t.odds_team_name = s.team
LEFT JOIN team_ids AS i ON i.league = l.league_name AND i.team = t.team_name
WHERE s.league IS NOT NULL AND s.team IS NOT NULL AND match_day IS NOT NULL
GROUP BY s.league, s.team
HAVING count(i.team_id) = 0
