-- uses: odds_flatten
SELECT DISTINCT ON (league, home, away, match_date, bookmaker) *
FROM odds_flatten
ORDER BY pulled_at DESC, payload_id DESC, home_odds, draw_odds, away_odds
