-- uses: history_totals
SELECT
    league, team, home_away,
    fixtures * played AS matches,
    fixtures * scored AS goals_scored,
    fixtures * received AS goals_received,
    scored // played AS goals_scored_per_game,
    received // played AS goals_received_per_game
FROM history_totals
WHERE history_days = 549 AND week_start = DATE '2025-03-10'
