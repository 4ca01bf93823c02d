WITH placed AS (
    SELECT
        o AS raw_row,
        nullif(lower(trim(o.bookmaker, ' ')), '') AS bookmaker,
        len([p FOR p IN [home_odds, draw_odds, away_odds] IF p > 1 AND p <= 1000]) < 3 AS is_bad,
        date_trunc('week', make_timestamp(epoch_us(loaded_at)))::DATE - unnest([0, 7]) AS monday
    FROM raw_weekly_odds AS o
)
SELECT
    to_timestamp(epoch(monday)) AS window_start, bookmaker,
    count(*) AS odds_rows,
    count(DISTINCT raw_row) AS distinct_rows,
    count(*) FILTER (is_bad) AS bad_price_rows
FROM placed
GROUP BY ALL
