SELECT league, home AS team FROM raw_weekly_odds UNION SELECT league, away FROM raw_weekly_odds
