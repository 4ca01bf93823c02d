-- uses: reread_window
SELECT
    d.page_date,
    (SELECT count(*) FROM raw_results WHERE date_key = strftime(d.page_date, '%Y%m%d')::BIGINT)
        AS stored_matches,
    (SELECT count(html) FROM scoreboard_pages AS p WHERE p.page_date = d.page_date) AS landed_pages
FROM (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS page_date
    FROM reread_window
) AS d
