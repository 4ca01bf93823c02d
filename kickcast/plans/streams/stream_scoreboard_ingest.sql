-- uses: scoreboard_matches
SELECT
    league, arg_min(date_time, step) AS date_time, date_key, home, away,
    arg_max(goals_home, step) AS goals_home,
    arg_max(goals_away, step) AS goals_away,
    arg_max(match_status, step) AS match_status,
    count(*) AS sightings,
    max(fetched_at) AS last_fetched_at
FROM (
    SELECT *, row_number() OVER (ORDER BY fetched_at, page_id, section_no, match_no) AS step
    FROM scoreboard_matches JOIN scoreboard_pages USING (page_id)
    WHERE league IS NOT NULL AND away IS NOT NULL
)
GROUP BY league, date_key, home, away
