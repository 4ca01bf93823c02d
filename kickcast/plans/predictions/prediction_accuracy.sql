-- uses: match_settlement
SELECT
    league, liability_id, bet_id,
    count(*) AS settled,
    sum(prediction_is_correct)::BIGINT AS correct,
    avg(prediction_is_correct) AS accuracy,
    avg(max_prob) AS mean_max_prob,
    count(*) FILTER (actual_result_id = 1) AS home_wins,
    count(*) FILTER (actual_result_id = 2) AS away_wins,
    count(*) FILTER (actual_result_id = 3) AS draws
FROM match_settlement
WHERE prediction_is_correct IS NOT NULL
GROUP BY CUBE (league, liability_id, bet_id)
HAVING count(*) > 0
