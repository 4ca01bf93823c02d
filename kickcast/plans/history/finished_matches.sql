SELECT
    league, date_key, home, away,
    ['away', 'draw', 'home'][sign(goals_home - goals_away) + 2] AS actual,
    [(actual = outcome)::DOUBLE FOR outcome IN ['home', 'draw', 'away']] AS happened
FROM raw_results
WHERE match_status = 'Full Time' AND goals_home IS NOT NULL AND goals_away IS NOT NULL
