WITH debuts AS (
    SELECT DISTINCT trim(bookmaker, ' ') AS bookmaker_name, loaded_at AS first_loaded_at
    FROM raw_weekly_odds
    WHERE bookmaker_name <> ''
    QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY lower(bookmaker_name))
)
SELECT rank() OVER (ORDER BY first_loaded_at, bookmaker_name) AS bookmaker_id, * FROM debuts
