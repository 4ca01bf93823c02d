-- uses: soccer_payloads, feed_filter
WITH expected AS (
    SELECT unnest((SELECT list(DISTINCT pulled_at) FROM odds_payloads)) AS pulled_at, feed_key
    FROM feed_filter
),
counted AS (
    SELECT
        pulled_at, feed_key,
        count(payload_id) AS payloads,
        count(*) FILTER (status_code <> 200) AS failed,
        count(*) FILTER (status_code = 200 AND p.events IS NULL) AS unreadable,
        coalesce(sum(len(p.events)), 0)::BIGINT AS events,
        count(p.events) AS good
    FROM expected LEFT JOIN soccer_payloads AS p USING (pulled_at, feed_key)
    GROUP BY ALL
)
SELECT * EXCLUDE (good), CASE
    WHEN events > 0 THEN 'ok'
    WHEN good > 0 THEN 'empty'
    WHEN payloads > 0 THEN 'failed'
    ELSE 'missing'
END AS state
FROM counted
