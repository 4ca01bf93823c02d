SELECT
    league, date_key, home, away,
    count(*) OVER fixture AS copies,
    row_number() OVER (fixture ORDER BY update_date DESC, league, home, away) AS copy_no,
    count(DISTINCT goals_home || ':' || goals_away) OVER fixture > 1 AS scores_differ
FROM raw_results
WINDOW fixture AS (
    PARTITION BY date_key, lower(trim(league, ' ')), lower(trim(home, ' ')), lower(trim(away, ' '))
)
QUALIFY copies > 1
