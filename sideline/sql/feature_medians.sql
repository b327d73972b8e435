-- uses: _features
, feature_names(feature, pos) AS (
    VALUES ('schedule_season', 1), ('schedule_week_num', 2), ('is_playoff', 3), ('game_month', 4),
           ('game_dow', 5), ('home_team_id', 6), ('away_team_id', 7), ('favorite_team_id', 8),
           ('spread_favorite', 9), ('abs_spread', 10), ('over_under_line', 11), ('fav_implied_pts', 12),
           ('dog_implied_pts', 13), ('stadium_id', 14), ('stadium_neutral', 15), ('weather_temperature', 16),
           ('weather_wind_mph', 17), ('weather_humidity', 18), ('is_indoor', 19), ('is_rain', 20), ('is_snow', 21)
)
SELECT n.feature, m.median, coalesce(m.non_null, 0) AS non_null
FROM feature_names n LEFT JOIN medians m ON m.feature = n.feature
