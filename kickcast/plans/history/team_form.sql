-- uses: appearances
WITH last_five AS (
    SELECT
        m.league, m.date_key, m.home, m.away, m.home_away,
        e.goals_for AS scored, e.goals_against AS received, m.key_day - e.key_day AS days_ago
    FROM appearances AS m
    LEFT JOIN appearances AS e
        ON e.finished AND e.league = m.league AND e.team = m.team AND e.date_key < m.date_key
    QUALIFY row_number() OVER (
        PARTITION BY m.league, m.date_key, m.home, m.away, m.home_away
        ORDER BY e.date_key DESC, e.home DESC, e.away DESC, e.home_away DESC
    ) <= 5
)
SELECT
    league, date_key, home, away, home_away,
    count(scored)::INT AS games,
    3 * count(*) FILTER (scored > received) + count(*) FILTER (scored = received) AS points,
    ifnull(sum(scored), 0)::BIGINT AS goals_for,
    ifnull(sum(received), 0)::BIGINT AS goals_against,
    min(days_ago)::INT AS rest_days
FROM last_five
GROUP BY ALL
