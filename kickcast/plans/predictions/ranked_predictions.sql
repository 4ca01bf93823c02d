-- uses: match_predictions, dim_leagues, dim_countries
WITH ranked AS (
    SELECT *, row_number() OVER (
        ORDER BY -liability_id, -round(max_prob, 9), league, date_key, home, away
    ) AS rank_no
    FROM match_predictions
)
SELECT
    league, date_key, home, away, rank_no,
    row_number() OVER (PARTITION BY league ORDER BY rank_no) AS league_rank_no,
    max_prob,
    ['home', 'away', 'draw', 'draw->home', 'draw->away'][bet_id] AS bet_name,
    ['low', 'mid', 'high'][liability_id] AS liability_name,
    country_name, flag_url
FROM ranked LEFT JOIN dim_leagues USING (league_id) LEFT JOIN dim_countries USING (country_id)
