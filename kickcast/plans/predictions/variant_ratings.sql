-- The ratings of every week under every variant of the model.
-- uses: history_totals
WITH rates AS (
    SELECT
        *,
        unnest(['truncate', 'exact']) AS per_game,
        unnest([scored // played, scored / played]) AS scoring,
        unnest([received // played, received / played]) AS conceding
    FROM history_totals
)
SELECT
    *,
    avg(scoring) OVER peers AS avg_scored,
    avg(conceding) OVER peers AS avg_received,
    if(scoring = 0, avg_scored, scoring / avg_scored) AS attack,
    if(conceding = 0, avg_received, conceding / avg_received) AS defense
FROM rates
WINDOW peers AS (PARTITION BY history_days, per_game, week_start, league, home_away)
