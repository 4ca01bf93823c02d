-- uses: expected_goals
SELECT
    league, date_key, home, away, phg, pag, goals,
    exp(-phg) * phg ** goals / gamma(goals + 1) AS home_prob,
    exp(-pag) * pag ** goals / gamma(goals + 1) AS away_prob
FROM (SELECT *, unnest(range(8))::INT AS goals FROM expected_goals)
