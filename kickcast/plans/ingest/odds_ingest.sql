-- uses: odds_flatten
SELECT * EXCLUDE (pulled_at, payload_id), pulled_at AS loaded_at
FROM odds_flatten
WHERE pulled_at = (SELECT max(pulled_at) FROM odds_payloads)
