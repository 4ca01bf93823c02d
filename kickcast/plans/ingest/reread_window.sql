SELECT
    coalesce(make_timestamp(epoch_us(max(update_date)))::DATE - 2, DATE '2025-03-12' - 15)
        AS first_day,
    DATE '2025-03-12' + 7 AS last_day
FROM raw_results
