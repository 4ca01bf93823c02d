-- uses: result_versions
SELECT
    league, arg_min(date_time, step) AS date_time, date_key, home, away,
    arg_max(goals_home, step) AS goals_home,
    arg_max(goals_away, step) AS goals_away,
    arg_max_null(match_status, step) AS match_status,
    arg_max(scraped_at, step) FILTER (
        is_first
        OR v.goals_home IS DISTINCT FROM old_goals_home
        OR v.goals_away IS DISTINCT FROM old_goals_away
    ) AS update_date
FROM result_versions AS v
GROUP BY league, date_key, home, away
