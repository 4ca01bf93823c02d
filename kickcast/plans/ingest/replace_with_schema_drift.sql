SELECT * FROM raw_results ANTI JOIN scraped_results USING (league, date_key, home, away)
UNION ALL BY NAME
SELECT *
FROM scraped_results
WHERE league IS NOT NULL AND away IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY league, date_key, home, away ORDER BY scraped_at DESC, row_id DESC
) = 1
