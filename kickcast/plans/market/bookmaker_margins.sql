-- uses: clean_quotes
SELECT
    bookmaker, date_trunc('month', match_date)::DATE AS month_start,
    count(*) AS quotes, count(DISTINCT league) AS leagues,
    avg(overround) AS mean_overround, median(overround) AS median_overround,
    min(overround) AS min_overround, max(overround) AS max_overround
FROM (SELECT *, 1 / home_odds + 1 / draw_odds + 1 / away_odds AS overround FROM clean_quotes)
GROUP BY ALL
