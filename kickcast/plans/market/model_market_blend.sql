-- uses: market_consensus, odds_result_links, finished_matches, prediction_backfill
WITH forecasts AS (
    SELECT
        liability_id, date_key < 20250101 AS trains,
        unnest([home_win, draw, away_win]) AS model,
        unnest([home_prob, draw_prob, away_prob]) AS market,
        unnest(happened) AS truth
    FROM market_consensus AS c (odds_league, odds_home, odds_away)
    JOIN odds_result_links USING (odds_league, odds_home, odds_away, match_date)
    JOIN finished_matches USING (league, date_key, home, away)
    JOIN prediction_backfill USING (league, date_key, home, away)
),
weights AS (
    SELECT liability_id, least(greatest(
        sum((model - market) * (truth - market)) / nullif(sum((model - market) ** 2), 0), 0
    ), 1) AS model_weight
    FROM forecasts
    WHERE trains
    GROUP BY ALL
)
SELECT
    liability_id,
    count(*) FILTER (trains) // 3 AS train_events,
    count(*) FILTER (NOT trains) // 3 AS test_events,
    model_weight,
    3 * avg((model - truth) ** 2) FILTER (NOT trains) AS model_brier,
    3 * avg((market - truth) ** 2) FILTER (NOT trains) AS market_brier,
    3 * avg((model_weight * model + (1 - model_weight) * market - truth) ** 2) FILTER (NOT trains)
        AS blend_brier
FROM forecasts JOIN weights USING (liability_id)
GROUP BY liability_id, model_weight
