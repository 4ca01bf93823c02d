-- Per week, team and side that plays in it, and length of history: the totals of that history.
-- uses: appearances
WITH playing AS (
    SELECT
        league, team, home_away, date_trunc('week', date_time)::DATE AS week_start,
        count(*) AS fixtures, unnest([183, 366, 549]) AS history_days
    FROM appearances
    WHERE date_time IS NOT NULL
    GROUP BY league, team, home_away, week_start
)
SELECT
    p.*,
    greatest(count(h.goals_for), 1) AS played,
    ifnull(sum(h.goals_for), 0)::BIGINT AS scored,
    ifnull(sum(h.goals_against) FILTER (h.goals_for IS NOT NULL), 0)::BIGINT AS received,
    count(DISTINCT h.date_time::DATE) FILTER (h.match_status = 'Full Time') AS match_days
FROM playing AS p
LEFT JOIN appearances AS h
    ON h.league = p.league AND h.team = p.team AND h.home_away = p.home_away
    AND p.week_start - h.date_time::DATE BETWEEN 1 AND p.history_days
GROUP BY ALL
