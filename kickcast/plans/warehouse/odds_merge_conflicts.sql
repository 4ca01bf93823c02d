-- uses: odds_fact_candidates
SELECT
    match_id, bookmaker_id,
    count(*) AS candidates,
    count(DISTINCT [league, home_team, away_team, bookmaker_name]) AS spellings,
    count(DISTINCT [home_odds, draw_odds, away_odds]) AS price_sets,
    max(update_date) AS last_update
FROM odds_fact_candidates
WHERE is_staged
GROUP BY ALL
HAVING count(*) > 1
