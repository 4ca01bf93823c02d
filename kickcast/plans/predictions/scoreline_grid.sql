-- uses: standard_forecasts
SELECT
    league, date_key, home, away, (cell // 8)::INT AS home_goals, (cell % 8)::INT AS away_goals,
    phg, pag, if(mass < 1e-200, 0, mass) AS prob
FROM (
    SELECT *, unnest(range(64)) AS cell, unnest(grid) AS mass
    FROM standard_forecasts
    WHERE week_start = DATE '2025-03-10'
)
