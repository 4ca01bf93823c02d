-- uses: closing_odds
WITH events AS (
    SELECT
        league, home, away, match_date, count(*) AS bookmakers,
        avg(1 / home_odds / closing) AS home_prob,
        avg(1 / draw_odds / closing) AS draw_prob,
        avg(1 / away_odds / closing) AS away_prob,
        avg(1 / open_home_odds / opening) AS open_home_prob,
        avg(1 / open_draw_odds / opening) AS open_draw_prob,
        avg(1 / open_away_odds / opening) AS open_away_prob
    FROM (
        SELECT
            *,
            1 / home_odds + 1 / draw_odds + 1 / away_odds AS closing,
            1 / open_home_odds + 1 / open_draw_odds + 1 / open_away_odds AS opening
        FROM closing_odds
    )
    GROUP BY ALL
)
SELECT *, CASE
    WHEN home_prob >= (1 - 1e-9) * greatest(draw_prob, away_prob) THEN 'home'
    WHEN away_prob >= (1 - 1e-9) * draw_prob THEN 'away'
    ELSE 'draw'
END AS favourite
FROM events
