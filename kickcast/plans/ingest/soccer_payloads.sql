-- The payloads of the soccer feeds; events is null unless one is good.
-- uses: feed_filter
SELECT
    payload_id, feed_key, pulled_at, status_code,
    CASE WHEN status_code = 200 AND json_valid(body) THEN
        CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END
    END AS events
FROM odds_payloads SEMI JOIN feed_filter USING (feed_key)
