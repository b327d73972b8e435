, scored AS (
    SELECT * FROM current_games WHERE score_home IS NOT NULL AND score_away IS NOT NULL
),
team_dict AS (
    SELECT team_name, row_number() OVER (ORDER BY team_name) AS num
    FROM (SELECT team_home AS team_name FROM scored UNION SELECT team_away FROM scored)
),
fav_dict AS (
    SELECT favorite_id, row_number() OVER (ORDER BY favorite_id) AS num
    FROM (SELECT DISTINCT team_favorite_id AS favorite_id FROM scored
          WHERE team_favorite_id IS NOT NULL AND team_favorite_id NOT IN ('PICK', 'PK'))
),
stadium_dict AS (
    SELECT stadium_name, row_number() OVER (ORDER BY stadium_name) AS num
    FROM (SELECT DISTINCT stadium AS stadium_name FROM scored WHERE stadium IS NOT NULL)
),
raw_features AS (
    SELECT s.league_id, s.game_date, s.team_home, s.team_away,
        CAST(s.season AS DOUBLE) AS schedule_season,
        CAST(coalesce(CASE WHEN regexp_full_match(s.week, '[0-9]+') THEN TRY_CAST(s.week AS INTEGER)
             WHEN s.week = 'Wildcard' THEN 18 WHEN s.week = 'Division' THEN 19 WHEN s.week = 'Conference' THEN 20
             WHEN s.week IN ('Superbowl', 'Super Bowl', 'SB') THEN 21 END, 0) AS DOUBLE) AS schedule_week_num,
        CAST(CAST(s.playoff AS INTEGER) AS DOUBLE) AS is_playoff,
        CAST(month(s.game_date) AS DOUBLE) AS game_month,
        CAST(isodow(s.game_date) - 1 AS DOUBLE) AS game_dow,
        CAST(coalesce(th.num, 0) AS DOUBLE) AS home_team_id,
        CAST(coalesce(ta.num, 0) AS DOUBLE) AS away_team_id,
        CAST(coalesce(f.num, 0) AS DOUBLE) AS favorite_team_id,
        s.spread_favorite,
        abs(s.spread_favorite) AS abs_spread,
        s.over_under_line,
        s.over_under_line / 2 - s.spread_favorite / 2 AS fav_implied_pts,
        s.over_under_line / 2 + s.spread_favorite / 2 AS dog_implied_pts,
        CAST(coalesce(st.num, 0) AS DOUBLE) AS stadium_id,
        CAST(CAST(s.stadium_neutral AS INTEGER) AS DOUBLE) AS stadium_neutral,
        s.weather_temperature, s.weather_wind_mph, s.weather_humidity,
        CAST(coalesce(contains(lower(s.weather_detail), 'indoor') OR contains(lower(s.weather_detail), 'dome'), false) AS DOUBLE) AS is_indoor,
        CAST(coalesce(contains(lower(s.weather_detail), 'rain'), false) AS DOUBLE) AS is_rain,
        CAST(coalesce(contains(lower(s.weather_detail), 'snow'), false) AS DOUBLE) AS is_snow,
        CAST(s.score_home > s.score_away AS INTEGER) AS home_win
    FROM scored s
    LEFT JOIN team_dict th ON th.team_name = s.team_home
    LEFT JOIN team_dict ta ON ta.team_name = s.team_away
    LEFT JOIN fav_dict f ON f.favorite_id = s.team_favorite_id
    LEFT JOIN stadium_dict st ON st.stadium_name = s.stadium
),
long_features AS (
    UNPIVOT raw_features ON schedule_season, schedule_week_num, is_playoff, game_month, game_dow,
        home_team_id, away_team_id, favorite_team_id, spread_favorite, abs_spread, over_under_line,
        fav_implied_pts, dog_implied_pts, stadium_id, stadium_neutral, weather_temperature,
        weather_wind_mph, weather_humidity, is_indoor, is_rain, is_snow
    INTO NAME feature VALUE value
),
medians AS (
    SELECT feature, median(value) AS median, count(value) AS non_null FROM long_features GROUP BY feature
)
