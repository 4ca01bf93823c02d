-- uses: variant_forecasts, finished_matches
SELECT
    history_days, per_game,
    count(*) AS matches,
    count(*) FILTER (bet = actual) AS correct,
    avg(list_distance(chances, happened) ** 2) AS brier,
    avg(-ln(greatest(list_dot_product(chances, happened), 1e-6))) AS log_loss
FROM variant_forecasts JOIN finished_matches USING (league, date_key, home, away)
GROUP BY ALL
