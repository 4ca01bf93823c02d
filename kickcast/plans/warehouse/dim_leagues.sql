WITH members AS (
    SELECT league_id, league_name, country_id, false AS is_new FROM stored_leagues
    UNION ALL
    SELECT
        (SELECT ifnull(max(league_id), 0) FROM stored_leagues) + rank() OVER (ORDER BY league),
        league, NULL, true
    FROM (SELECT league FROM raw_results EXCEPT SELECT league_name FROM stored_leagues)
)
SELECT * REPLACE (
    ifnull(m.country_id, (
        SELECT min(f.country_id)
        FROM league_names AS n JOIN country_flags AS f USING (country)
        WHERE n.league_name = m.league_name
    )) AS country_id
)
FROM members AS m
