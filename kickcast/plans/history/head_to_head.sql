-- uses: appearances
SELECT
    m.league, m.date_key, m.home, m.away,
    count(e.team) AS meetings,
    count(*) FILTER (e.goals_for > e.goals_against) AS home_team_wins,
    count(*) FILTER (e.goals_for = e.goals_against) AS draws,
    count(*) FILTER (e.goals_for < e.goals_against) AS away_team_wins,
    max(e.date_key) AS last_date_key
FROM raw_results AS m
LEFT JOIN appearances AS e
    ON e.finished AND e.team <> e.opponent
    AND e.team = m.home AND e.opponent = m.away AND e.date_key < m.date_key
GROUP BY ALL
