-- uses: results_upsert
SELECT * EXCLUDE (update_date) FROM results_upsert
