-- uses: team_translations
WITH known AS (
    SELECT league_odds AS league FROM league_names WHERE league_name IS NOT NULL
),
sighted AS (
    SELECT 'league' AS kind, league, league AS odds_name, loaded_at
    FROM raw_weekly_odds ANTI JOIN known USING (league)
    UNION ALL
    SELECT 'team', league, team, loaded_at
    FROM (
        SELECT *, unnest([home, away]) AS team FROM raw_weekly_odds SEMI JOIN known USING (league)
    )
    ANTI JOIN team_translations
        ON league_odds = league AND odds_team_name = team AND team_name IS NOT NULL
)
SELECT
    kind, league, odds_name,
    count(*) AS sightings, min(loaded_at) AS first_seen, max(loaded_at) AS last_seen
FROM sighted
WHERE odds_name IS NOT NULL
GROUP BY ALL
