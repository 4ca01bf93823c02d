-- Every dated match under every variant of the model. Cell 8i + j of the grid is the score i-j.
-- uses: variant_ratings
WITH expected AS (
    SELECT
        m.league, m.date_key, m.home, m.away, m.date_time,
        h.week_start, h.history_days, h.per_game,
        h.attack AS attack_home, h.defense AS defense_home, h.match_days AS home_days,
        a.attack AS attack_away, a.defense AS defense_away, a.match_days AS away_days,
        h.attack * a.defense * h.avg_scored AS phg,
        a.attack * h.defense * a.avg_scored AS pag
    FROM raw_results AS m
    JOIN variant_ratings AS h
        ON h.league = m.league AND h.team = m.home AND h.home_away = 'home'
        AND h.week_start = date_trunc('week', m.date_time)::DATE
    JOIN variant_ratings AS a
        ON a.league = m.league AND a.team = m.away AND a.home_away = 'away'
        AND a.week_start = h.week_start
        AND a.history_days = h.history_days AND a.per_game = h.per_game
),
gridded AS (
    SELECT *, [
        exp(-phg - pag) * phg ** (cell // 8) * pag ** (cell % 8)
            / gamma(cell // 8 + 1) / gamma(cell % 8 + 1)
        FOR cell IN range(64)
    ] AS grid
    FROM expected
),
summed AS (
    SELECT *, [
        if(mass < 1e-200, 0, mass)
        FOR mass IN [
            list_sum([grid[cell + 1] FOR cell IN range(64) IF cell // 8 > cell % 8]),
            list_sum([grid[cell + 1] FOR cell IN range(64) IF cell // 8 = cell % 8]),
            list_sum([grid[cell + 1] FOR cell IN range(64) IF cell // 8 < cell % 8])
        ]
    ] AS chances
    FROM gridded
)
SELECT
    *, chances[1] AS home_win, chances[2] AS draw, chances[3] AS away_win,
    list_max(chances) AS max_prob,
    CASE
        WHEN max_prob - home_win <= 1e-9 * max_prob THEN 'home'
        WHEN max_prob - away_win <= 1e-9 * max_prob THEN 'away'
        ELSE 'draw'
    END AS bet
FROM summed
