SELECT league_id, game_date, team_home, team_away, spread_home, spread_away,
    home_spread_result, away_spread_result,
    CASE home_spread_result WHEN 'Cover' THEN 1.0 WHEN 'Push' THEN 0.5 ELSE 0.0 END AS home_cover_credit,
    CASE away_spread_result WHEN 'Cover' THEN 1.0 WHEN 'Push' THEN 0.5 ELSE 0.0 END AS away_cover_credit
FROM settled
