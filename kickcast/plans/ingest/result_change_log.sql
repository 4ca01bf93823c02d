-- uses: result_versions
SELECT
    row_id, scraped_at, league, date_key, home, away,
    CASE
        WHEN is_first THEN 'inserted'
        WHEN goals_home <> old_goals_home OR goals_away <> old_goals_away THEN 'corrected'
        WHEN old_goals_home IS NULL AND goals_home IS NOT NULL THEN 'scored'
        WHEN old_goals_away IS NULL AND goals_away IS NOT NULL THEN 'scored'
        WHEN match_status IS DISTINCT FROM old_status THEN 'status'
    END AS change_type,
    old_goals_home, old_goals_away, old_status,
    coalesce(goals_home, old_goals_home) AS new_goals_home,
    coalesce(goals_away, old_goals_away) AS new_goals_away,
    match_status AS new_status
FROM result_versions
WHERE step > 0 AND change_type IS NOT NULL
UNION ALL BY NAME
SELECT row_id, scraped_at, league, date_key, home, away, 'rejected' AS change_type
FROM scraped_results
WHERE league IS NULL OR away IS NULL
