-- The isotonic fit at a point: over all starts, the greatest of the lowest pooled rates beyond it.
-- uses: match_settlement
WITH points AS (
    SELECT
        liability_id, floor(round(100 * max_prob, 7))::INT AS prob_percent,
        count(*) AS settled, sum(prediction_is_correct)::BIGINT AS correct
    FROM match_settlement
    WHERE prediction_is_correct IS NOT NULL
    GROUP BY ALL
),
pooled AS (
    SELECT
        p.*, s.prob_percent AS start,
        sum(p.correct) OVER stretch / sum(p.settled) OVER stretch AS rate
    FROM points AS s
    JOIN points AS p ON p.liability_id = s.liability_id AND p.prob_percent >= s.prob_percent
    WINDOW stretch AS (PARTITION BY p.liability_id, s.prob_percent ORDER BY p.prob_percent)
)
SELECT liability_id, prob_percent, settled, correct, max(lowest) AS calibrated_prob
FROM (
    SELECT *, min(rate) OVER (PARTITION BY liability_id, start ORDER BY prob_percent DESC) AS lowest
    FROM pooled
)
GROUP BY ALL
