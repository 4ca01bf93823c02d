-- uses: variant_ratings
SELECT league, team, home_away, avg_scored, avg_received, attack, defense
FROM variant_ratings
WHERE history_days = 549 AND per_game = 'truncate' AND week_start = DATE '2025-03-10'
