-- Each match's stored row (step 0) and scraped rows, with what was stored just before each.
WITH versions AS (
    SELECT * EXCLUDE (update_date), update_date AS scraped_at, 0 AS step FROM raw_results
    UNION ALL BY NAME
    SELECT *, row_number() OVER (ORDER BY scraped_at, row_id) AS step
    FROM scraped_results
    WHERE league IS NOT NULL AND away IS NOT NULL
)
SELECT
    *,
    count(*) OVER earlier = 0 AS is_first,
    last_value(goals_home IGNORE NULLS) OVER earlier AS old_goals_home,
    last_value(goals_away IGNORE NULLS) OVER earlier AS old_goals_away,
    last_value(match_status) OVER earlier AS old_status
FROM versions
WINDOW earlier AS (
    PARTITION BY league, date_key, home, away ORDER BY step
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
