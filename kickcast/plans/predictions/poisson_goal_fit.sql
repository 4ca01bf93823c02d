-- uses: appearances
WITH sides AS (
    SELECT
        league, home_away, list(goals_for) AS tallies, avg(goals_for) AS mean_goals,
        unnest(range(9))::INT AS goals
    FROM appearances
    WHERE finished
    GROUP BY league, home_away
)
SELECT
    league, home_away, goals,
    len([tally FOR tally IN tallies IF least(tally, 8) = goals]) AS observed,
    mean_goals,
    len(tallies) * list_sum([
        exp(-mean_goals) * mean_goals ** k / gamma(k + 1)
        FOR k IN generate_series(goals, if(goals = 8, 150, goals))
    ]) AS expected
FROM sides
