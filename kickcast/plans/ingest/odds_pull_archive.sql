-- uses: odds_flatten, odds_ingest
WITH listed AS (
    SELECT *, true AS is_archived FROM raw_weekly_odds
    WHERE loaded_at NOT IN (SELECT pulled_at FROM odds_payloads)
    UNION ALL SELECT * EXCLUDE (payload_id), true FROM odds_flatten
    UNION ALL SELECT *, false FROM odds_ingest
),
valid AS (
    SELECT DISTINCT ON (is_archived, quote, loaded_at)
        is_archived, loaded_at, [home_odds, draw_odds, away_odds] AS prices,
        {
            league: league, home: home, away: away,
            match_date: try_cast(match_date AS DATE), bookmaker: lower(trim(bookmaker, ' '))
        } AS quote
    FROM listed
    WHERE league || home || away IS NOT NULL AND quote['bookmaker'] <> ''
        AND match_date SIMILAR TO '\d{4}-\d\d-\d\d'
        AND quote['match_date'] >= make_timestamp(epoch_us(loaded_at))::DATE
        AND len([p FOR p IN prices IF p > 1 AND p <= 1000]) = 3
    ORDER BY prices
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY quote ORDER BY loaded_at)
        - row_number() OVER (PARTITION BY quote, prices ORDER BY loaded_at) AS run
    FROM valid WHERE is_archived
),
periods AS (
    SELECT
        quote, prices, min(loaded_at) AS valid_from, count(*) AS loads,
        lead(min(loaded_at)) OVER (PARTITION BY quote ORDER BY min(loaded_at)) AS valid_to
    FROM runs GROUP BY quote, prices, run
)
SELECT
    unnest(p.quote), valid_from, valid_to, loads,
    p.prices[1] AS home_odds, p.prices[2] AS draw_odds, p.prices[3] AS away_odds,
    valid_to IS NULL AND raw.quote IS NOT NULL AS on_offer
FROM periods AS p LEFT JOIN valid AS raw ON raw.quote = p.quote AND NOT raw.is_archived
