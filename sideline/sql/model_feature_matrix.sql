-- uses: _features
, med AS (
    SELECT
        max(CASE WHEN feature = 'schedule_season' THEN median END) AS schedule_season,
        max(CASE WHEN feature = 'schedule_week_num' THEN median END) AS schedule_week_num,
        max(CASE WHEN feature = 'is_playoff' THEN median END) AS is_playoff,
        max(CASE WHEN feature = 'game_month' THEN median END) AS game_month,
        max(CASE WHEN feature = 'game_dow' THEN median END) AS game_dow,
        max(CASE WHEN feature = 'home_team_id' THEN median END) AS home_team_id,
        max(CASE WHEN feature = 'away_team_id' THEN median END) AS away_team_id,
        max(CASE WHEN feature = 'favorite_team_id' THEN median END) AS favorite_team_id,
        max(CASE WHEN feature = 'spread_favorite' THEN median END) AS spread_favorite,
        max(CASE WHEN feature = 'abs_spread' THEN median END) AS abs_spread,
        max(CASE WHEN feature = 'over_under_line' THEN median END) AS over_under_line,
        max(CASE WHEN feature = 'fav_implied_pts' THEN median END) AS fav_implied_pts,
        max(CASE WHEN feature = 'dog_implied_pts' THEN median END) AS dog_implied_pts,
        max(CASE WHEN feature = 'stadium_id' THEN median END) AS stadium_id,
        max(CASE WHEN feature = 'stadium_neutral' THEN median END) AS stadium_neutral,
        max(CASE WHEN feature = 'weather_temperature' THEN median END) AS weather_temperature,
        max(CASE WHEN feature = 'weather_wind_mph' THEN median END) AS weather_wind_mph,
        max(CASE WHEN feature = 'weather_humidity' THEN median END) AS weather_humidity,
        max(CASE WHEN feature = 'is_indoor' THEN median END) AS is_indoor,
        max(CASE WHEN feature = 'is_rain' THEN median END) AS is_rain,
        max(CASE WHEN feature = 'is_snow' THEN median END) AS is_snow
    FROM medians
)
SELECT r.league_id, r.game_date, r.team_home, r.team_away,
    CAST(coalesce(r.schedule_season, med.schedule_season) AS INTEGER) AS schedule_season,
    CAST(coalesce(r.schedule_week_num, med.schedule_week_num) AS INTEGER) AS schedule_week_num,
    CAST(coalesce(r.is_playoff, med.is_playoff) AS INTEGER) AS is_playoff,
    CAST(coalesce(r.game_month, med.game_month) AS INTEGER) AS game_month,
    CAST(coalesce(r.game_dow, med.game_dow) AS INTEGER) AS game_dow,
    CAST(coalesce(r.home_team_id, med.home_team_id) AS INTEGER) AS home_team_id,
    CAST(coalesce(r.away_team_id, med.away_team_id) AS INTEGER) AS away_team_id,
    CAST(coalesce(r.favorite_team_id, med.favorite_team_id) AS INTEGER) AS favorite_team_id,
    coalesce(r.spread_favorite, med.spread_favorite) AS spread_favorite,
    coalesce(r.abs_spread, med.abs_spread) AS abs_spread,
    coalesce(r.over_under_line, med.over_under_line) AS over_under_line,
    coalesce(r.fav_implied_pts, med.fav_implied_pts) AS fav_implied_pts,
    coalesce(r.dog_implied_pts, med.dog_implied_pts) AS dog_implied_pts,
    CAST(coalesce(r.stadium_id, med.stadium_id) AS INTEGER) AS stadium_id,
    CAST(coalesce(r.stadium_neutral, med.stadium_neutral) AS INTEGER) AS stadium_neutral,
    coalesce(r.weather_temperature, med.weather_temperature) AS weather_temperature,
    coalesce(r.weather_wind_mph, med.weather_wind_mph) AS weather_wind_mph,
    coalesce(r.weather_humidity, med.weather_humidity) AS weather_humidity,
    CAST(coalesce(r.is_indoor, med.is_indoor) AS INTEGER) AS is_indoor,
    CAST(coalesce(r.is_rain, med.is_rain) AS INTEGER) AS is_rain,
    CAST(coalesce(r.is_snow, med.is_snow) AS INTEGER) AS is_snow,
    r.home_win
FROM raw_features r CROSS JOIN med
