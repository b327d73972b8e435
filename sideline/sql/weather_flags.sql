SELECT league_id, game_date, team_home, team_away,
    CAST(coalesce(contains(lower(weather_detail), 'indoor') OR contains(lower(weather_detail), 'dome'), false) AS INTEGER) AS is_indoor,
    CAST(coalesce(contains(lower(weather_detail), 'rain'), false) AS INTEGER) AS is_rain,
    CAST(coalesce(contains(lower(weather_detail), 'snow'), false) AS INTEGER) AS is_snow,
    coalesce(weather_temperature < 36, false) AS weather_cold,
    coalesce(weather_wind_mph > 12, false) AS weather_wind_bad,
    coalesce(contains(lower(weather_detail), 'rain'), false) AS weather_rain,
    coalesce(contains(lower(weather_detail), 'snow'), false) AS weather_snow,
    coalesce(contains(lower(weather_detail), 'fog'), false) AS weather_fog
FROM current_games
