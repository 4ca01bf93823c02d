SELECT * FROM raw_results WHERE DATE '2025-03-10' - date_time::DATE BETWEEN 1 AND 549
