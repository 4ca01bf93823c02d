SELECT * FROM raw_results WHERE date_trunc('week', date_time) = DATE '2025-03-10'
