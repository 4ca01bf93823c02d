-- uses: scoreline_grid
SELECT
    league, date_key, home, away,
    sum(prob) AS grid_mass,
    sum(prob) FILTER (home_goals + away_goals > 2.5) AS over_2_5,
    sum(prob) FILTER (home_goals * away_goals > 0) AS both_score,
    (min([home_goals, away_goals]) FILTER (is_top))[1] AS top_home_goals,
    (min([home_goals, away_goals]) FILTER (is_top))[2] AS top_away_goals,
    max(prob) AS top_prob
FROM (
    SELECT
        *,
        prob >= (1 - 1e-9) * max(prob) OVER (PARTITION BY league, date_key, home, away) AS is_top
    FROM scoreline_grid
)
GROUP BY league, date_key, home, away
