-- uses: prediction_backfill, finished_matches
SELECT
    liability_id, outcome, least(floor(round(10 * prob, 8)), 9)::INT AS bin,
    count(*) AS forecasts,
    avg(prob) AS mean_prob,
    count(*) FILTER (outcome = actual) AS hits,
    avg((outcome = actual)::INT) AS hit_rate
FROM (
    SELECT
        *,
        unnest(['home', 'draw', 'away']) AS outcome,
        unnest([home_win, draw, away_win]) AS prob
    FROM prediction_backfill JOIN finished_matches USING (league, date_key, home, away)
)
GROUP BY ALL
