-- uses: soccer_payloads
WITH listed AS (
    SELECT *, unnest(json_extract(event, '$.bookmakers[*]')) AS entry
    FROM (SELECT payload_id, pulled_at, unnest(events) AS event FROM soccer_payloads)
),
offers AS (
    SELECT
        payload_id, pulled_at,
        event ->> 'sport_title' AS league,
        event ->> 'home_team' AS home,
        event ->> 'away_team' AS away,
        left(event ->> 'commence_time', 10) AS match_date,
        coalesce(entry ->> 'title', entry ->> 'key') AS bookmaker,
        from_json(
            [m FOR m IN json_extract(entry, '$.markets[*]') IF (m ->> 'key') = 'h2h'][1]
                -> 'outcomes',
            '[{"name": "VARCHAR", "price": "DOUBLE"}]'
        ) AS outcomes
    FROM listed
)
SELECT
    league, home, away, match_date, bookmaker,
    [o.price FOR o IN outcomes IF o.name = home][1] AS home_odds,
    [o.price FOR o IN outcomes IF o.name = 'Draw'][1] AS draw_odds,
    [o.price FOR o IN outcomes IF o.name = away][1] AS away_odds,
    pulled_at, payload_id
FROM offers
WHERE outcomes IS NOT NULL
