WITH marked AS (
    SELECT
        *,
        ifnull(trim(team_name, ' ') <> '', false) AS has_team,
        ifnull(trim(odds_team_name, ' ') <> '', false) AS has_odds_name,
        has_team AND has_odds_name AND trim(league_name, ' ') <> '' AS is_complete
    FROM team_names
),
issues AS (
    SELECT team_id, 'pending' AS issue FROM marked WHERE has_odds_name AND NOT has_team
    UNION
    SELECT team_id, 'padded'
    FROM (SELECT team_id, unnest([team_name, league_name, odds_team_name]) AS name FROM marked)
    WHERE trim(name, ' ') NOT IN ('', name)
    UNION
    SELECT team_id, 'unknown_team'
    FROM marked
    ANTI JOIN (SELECT league AS league_name, unnest([home, away]) AS team_name FROM raw_results)
        USING (league_name, team_name)
    WHERE has_team
    UNION
    SELECT m.team_id, CASE WHEN m.team_name = other.team_name THEN 'repeated' ELSE 'ambiguous' END
    FROM marked AS m JOIN marked AS other USING (league_name, odds_team_name)
    WHERE m.is_complete AND other.is_complete
        AND (m.team_name <> other.team_name OR other.team_id < m.team_id)
)
SELECT * FROM issues JOIN team_names USING (team_id)
