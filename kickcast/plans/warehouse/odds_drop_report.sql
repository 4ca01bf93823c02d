-- uses: resolved_odds
SELECT
    league,
    CASE
        WHEN match_day IS NULL THEN 'bad_date'
        WHEN league_name IS NULL THEN 'league_unmapped'
        WHEN home_name IS NULL OR away_name IS NULL THEN 'team_unmapped'
        WHEN league_id + home_team_id + away_team_id IS NULL THEN 'not_in_dimension'
        WHEN ifnull(trim(bookmaker_name, ' '), '') = '' THEN 'no_bookmaker'
        ELSE 'kept'
    END AS reason,
    count(*) AS odds_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY league) AS share
FROM resolved_odds
WHERE is_staged
GROUP BY league, reason
