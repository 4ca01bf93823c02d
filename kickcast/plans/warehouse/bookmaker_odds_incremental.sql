-- uses: odds_fact_candidates
WITH marks AS (
    SELECT update_date, max(max(match_date)) OVER (
        ORDER BY update_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS mark
    FROM odds_fact_candidates
    GROUP BY update_date
)
SELECT DISTINCT ON (match_id, bookmaker_id)
    c.* EXCLUDE (update_date, is_staged), update_date AS loaded_at
FROM odds_fact_candidates AS c JOIN marks USING (update_date)
WHERE update_date = (SELECT min(o.loaded_at) FROM raw_weekly_odds AS o)
    OR match_date > ifnull(mark, DATE '2000-01-01')
ORDER BY bookmaker_name, league, home_team, away_team, home_odds, draw_odds, away_odds
