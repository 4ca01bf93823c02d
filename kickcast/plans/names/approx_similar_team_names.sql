WITH spellings AS (
    SELECT lower(trim(unnest([home, away]), ' ')) AS name FROM raw_results
    UNION
    SELECT lower(trim(unnest([home, away]), ' ')) FROM raw_weekly_odds
),
grams AS (
    SELECT name, len(runs) AS size, unnest(runs) AS gram
    FROM (
        SELECT name, list_distinct([substr(name, i, 3) FOR i IN range(1, length(name) - 1)]) AS runs
        FROM spellings
    )
)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams AS a JOIN grams AS b ON a.gram = b.gram AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size
HAVING similarity >= 0.7
