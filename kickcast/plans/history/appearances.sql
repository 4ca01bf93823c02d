-- Each match from either team's point of view.
SELECT
    *,
    strptime(date_key::TEXT, '%Y%m%d')::DATE AS key_day,
    ifnull(match_status = 'Full Time' AND goals_home + goals_away IS NOT NULL, false) AS finished,
    unnest(['home', 'away']) AS home_away,
    unnest([home, away]) AS team,
    unnest([away, home]) AS opponent,
    unnest([goals_home, goals_away]) AS goals_for,
    unnest([goals_away, goals_home]) AS goals_against
FROM raw_results
