-- uses: match_predictions, results_upsert
SELECT
    league, date_key, home, away, bet_id, goals_home, goals_away, match_status,
    [2, 3, 1][sign(goals_home - goals_away) + 2] AS actual_result_id,
    list_contains([[1, 4], [2, 5], [3, 4, 5]][actual_result_id], bet_id)::INT
        AS prediction_is_correct
FROM match_predictions JOIN results_upsert USING (league, date_key, home, away)
