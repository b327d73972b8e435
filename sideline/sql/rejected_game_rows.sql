SELECT league_id, schedule_date, schedule_season, schedule_week, schedule_playoff, team_home, score_home,
    score_away, team_away, team_favorite_id, spread_favorite, over_under_line, stadium, stadium_neutral,
    weather_temperature, weather_wind_mph, weather_humidity, weather_detail, source_file, delivered_at,
    'unusable date' AS reason
FROM feed_parsed WHERE parsed_date IS NULL
