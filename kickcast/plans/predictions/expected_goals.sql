-- uses: standard_forecasts
SELECT
    league, date_key, home, away, date_time,
    attack_home, defense_home, attack_away, defense_away, phg, pag
FROM standard_forecasts
WHERE week_start = DATE '2025-03-10'
