WITH listings AS (
    SELECT *, strptime(date_key::TEXT, '%Y%m%d')::DATE AS key_day FROM raw_results
)
SELECT DISTINCT ON (p.league, p.date_key, p.home, p.away)
    p.league, p.date_key, p.home, p.away,
    f.date_key AS played_date_key, (f.key_day - p.key_day)::INT AS delay_days,
    f.goals_home, f.goals_away
FROM listings AS p
LEFT JOIN listings AS f
    ON f.match_status = 'Full Time' AND f.league = p.league AND f.home = p.home AND f.away = p.away
    AND f.key_day - p.key_day BETWEEN 1 AND 180
WHERE p.match_status = 'Postponed'
ORDER BY f.date_key
