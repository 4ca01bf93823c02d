-- The distinct rows of all loads with their canonical names and ids; is_staged marks the latest.
-- uses: league_ids, team_ids, dim_bookmakers
WITH marked AS (
    SELECT *, loaded_at = max(loaded_at) OVER same_quote AS is_staged
    FROM raw_weekly_odds
    WINDOW same_quote AS (PARTITION BY league, home, away, match_date, bookmaker)
),
translated AS (
    SELECT DISTINCT o.*, l.league_name, h.team_name AS home_name, a.team_name AS away_name
    FROM marked AS o
    LEFT JOIN league_names AS l ON l.league_odds = o.league
    LEFT JOIN team_names AS h ON h.league_name = l.league_name AND h.odds_team_name = o.home
    LEFT JOIN team_names AS a ON a.league_name = l.league_name AND a.odds_team_name = o.away
)
SELECT
    * RENAME (
        home AS home_team, away AS away_team, bookmaker AS bookmaker_name, loaded_at AS update_date
    ),
    CASE WHEN match_date SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_cast(match_date AS DATE) END
        AS match_day,
    (SELECT league_id FROM league_ids AS i WHERE i.league = league_name) AS league_id,
    (SELECT team_id FROM team_ids AS i WHERE i.league = league_name AND team = home_name)
        AS home_team_id,
    (SELECT team_id FROM team_ids AS i WHERE i.league = league_name AND team = away_name)
        AS away_team_id,
    (
        SELECT min(bookmaker_id) FROM dim_bookmakers AS b
        WHERE lower(b.bookmaker_name) = lower(trim(t.bookmaker, ' '))
    ) AS bookmaker_id
FROM translated AS t
