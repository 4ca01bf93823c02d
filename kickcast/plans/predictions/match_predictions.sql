-- uses: prediction_backfill
SELECT * EXCLUDE (week_start, home_win, draw, away_win)
FROM prediction_backfill
WHERE week_start = DATE '2025-03-10'
