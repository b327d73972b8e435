SELECT
    min(game_date) AS first_game_date,
    max(CASE WHEN score_home IS NOT NULL AND score_away IS NOT NULL THEN season END) AS latest_scored_season,
    count(CASE WHEN score_home IS NOT NULL AND score_away IS NOT NULL THEN 1 END) AS training_rows,
    count(DISTINCT CASE WHEN score_home IS NOT NULL AND score_away IS NOT NULL THEN league_id END) AS leagues
FROM current_games
