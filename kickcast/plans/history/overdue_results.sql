-- uses: reread_window
SELECT
    league, date_key, home, away,
    CASE
        WHEN match_status IS NULL THEN 'no_status'
        WHEN match_status = 'Upcoming' THEN 'still_upcoming'
        WHEN match_status = 'Full Time' AND goals_home + goals_away IS NULL THEN 'score_missing'
    END AS reason,
    (first_day - strptime(date_key::TEXT, '%Y%m%d')::DATE)::INT AS days_overdue
FROM raw_results JOIN reread_window ON date_key < strftime(first_day, '%Y%m%d')::BIGINT
WHERE reason IS NOT NULL
