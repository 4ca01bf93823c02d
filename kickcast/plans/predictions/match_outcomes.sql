-- uses: standard_forecasts
SELECT league, date_key, home, away, date_time, phg, pag, home_win, draw, away_win, max_prob, bet
FROM standard_forecasts
WHERE week_start = DATE '2025-03-10'
