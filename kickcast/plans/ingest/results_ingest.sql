-- uses: scoreboard_matches, reread_window
WITH versions AS (
    SELECT *, 0 AS step FROM raw_results
    UNION ALL BY NAME
    SELECT
        m.*, fetched_at AS update_date,
        row_number() OVER (ORDER BY fetched_at, page_id, section_no, match_no) AS step
    FROM scoreboard_matches AS m
    JOIN scoreboard_pages USING (page_id)
    JOIN reread_window ON page_date BETWEEN first_day AND last_day
    WHERE league IS NOT NULL AND away IS NOT NULL
),
compared AS (
    SELECT
        *,
        count(*) OVER earlier = 0
        OR goals_home IS DISTINCT FROM last_value(goals_home IGNORE NULLS) OVER earlier
        OR goals_away IS DISTINCT FROM last_value(goals_away IGNORE NULLS) OVER earlier AS is_news
    FROM versions
    WINDOW earlier AS (
        PARTITION BY league, date_key, home, away ORDER BY step
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    league, arg_min(date_time, step) AS date_time, date_key, home, away,
    arg_max(goals_home, step) AS goals_home,
    arg_max(goals_away, step) AS goals_away,
    arg_max_null(match_status, step) AS match_status,
    arg_max(update_date, step) FILTER (is_news) AS update_date
FROM compared
GROUP BY league, date_key, home, away
