-- uses: variant_forecasts
SELECT * FROM variant_forecasts WHERE history_days = 549 AND per_game = 'truncate'
