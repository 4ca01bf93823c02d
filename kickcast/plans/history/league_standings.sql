-- uses: appearances
WITH records AS (
    SELECT
        league, year(key_day - INTERVAL 6 MONTH)::INT AS season, team,
        count(*) AS played,
        count(*) FILTER (a.goals_for > a.goals_against) AS won,
        count(*) FILTER (a.goals_for = a.goals_against) AS drawn,
        count(*) FILTER (a.goals_for < a.goals_against) AS lost,
        sum(a.goals_for)::BIGINT AS goals_for,
        sum(a.goals_against)::BIGINT AS goals_against
    FROM appearances AS a
    WHERE finished
    GROUP BY ALL
)
SELECT *, 3 * won + drawn AS points, rank() OVER (
    PARTITION BY league, season ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC
) AS place
FROM records
