, by_margin AS (
    SELECT league_id, game_date, team_home, team_away, spread_home, spread_away,
        CASE WHEN score_home - score_away + spread_home > 0 THEN 'Cover'
             WHEN score_home - score_away + spread_home = 0 THEN 'Push'
             WHEN score_home - score_away + spread_home < 0 THEN 'Did Not Cover' END AS home_spread_result,
        CASE WHEN score_away - score_home + spread_away > 0 THEN 'Cover'
             WHEN score_away - score_home + spread_away = 0 THEN 'Push'
             WHEN score_away - score_home + spread_away < 0 THEN 'Did Not Cover' END AS away_spread_result
    FROM settled
)
SELECT *,
    CASE home_spread_result WHEN 'Cover' THEN 1.0 WHEN 'Push' THEN 0.5 ELSE 0.0 END AS home_cover_credit,
    CASE away_spread_result WHEN 'Cover' THEN 1.0 WHEN 'Push' THEN 0.5 ELSE 0.0 END AS away_cover_credit
FROM by_margin
