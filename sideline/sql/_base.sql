feed_parsed AS (
    SELECT *,
        trim(team_home) AS th,
        trim(team_away) AS ta,
        CASE WHEN regexp_full_match(trim(schedule_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN TRY_CAST(
                 regexp_extract(trim(schedule_date), '([0-9]+)/([0-9]+)/([0-9]+)', 3) || '-' ||
                 lpad(regexp_extract(trim(schedule_date), '([0-9]+)/([0-9]+)/([0-9]+)', 1), 2, '0') || '-' ||
                 lpad(regexp_extract(trim(schedule_date), '([0-9]+)/([0-9]+)/([0-9]+)', 2), 2, '0') AS DATE)
        END AS parsed_date
    FROM game_feed
),
latest AS (
    SELECT * FROM feed_parsed
    WHERE parsed_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY league_id, parsed_date, th, ta
        ORDER BY delivered_at DESC, schedule_date DESC, team_home DESC, team_away DESC) = 1
),
current_games AS (
    SELECT
        league_id,
        parsed_date AS game_date,
        schedule_season AS season,
        NULLIF(trim(schedule_week), '') AS week,
        schedule_playoff AS playoff,
        th AS team_home,
        ta AS team_away,
        score_home,
        score_away,
        NULLIF(trim(team_favorite_id), '') AS team_favorite_id,
        CASE WHEN regexp_full_match(trim(spread_favorite), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             THEN CAST(trim(spread_favorite) AS DOUBLE) END AS spread_favorite,
        CASE WHEN regexp_full_match(trim(over_under_line), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             THEN CAST(trim(over_under_line) AS DOUBLE) END AS over_under_line,
        NULLIF(trim(stadium), '') AS stadium,
        stadium_neutral,
        CASE WHEN regexp_full_match(trim(weather_temperature), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             THEN CAST(trim(weather_temperature) AS DOUBLE) END AS weather_temperature,
        CASE WHEN regexp_full_match(trim(weather_wind_mph), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             THEN CAST(trim(weather_wind_mph) AS DOUBLE) END AS weather_wind_mph,
        CASE WHEN regexp_full_match(trim(weather_humidity), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             THEN CAST(trim(weather_humidity) AS DOUBLE) END AS weather_humidity,
        NULLIF(trim(weather_detail), '') AS weather_detail,
        source_file,
        delivered_at
    FROM latest
),
team_lookup AS (
    SELECT league_id, team_name, max(team_id) AS team_id, max(team_division) AS team_division,
           max(team_division_pre2002) AS team_division_pre2002
    FROM team_dim GROUP BY league_id, team_name
),
stadium_lookup AS (
    SELECT stadium_name, max(stadium_type) AS stadium_type FROM stadium_dim GROUP BY stadium_name
),
enriched AS (
    SELECT c.*,
        h.team_id AS team_home_id,
        a.team_id AS team_away_id,
        s.stadium_type,
        replace(strftime(c.game_date, '%Y%m%d') || a.team_id || h.team_id, '-', '') AS game_id
    FROM current_games c
    LEFT JOIN team_lookup h ON h.league_id = c.league_id AND h.team_name = c.team_home
    LEFT JOIN team_lookup a ON a.league_id = c.league_id AND a.team_name = c.team_away
    LEFT JOIN stadium_lookup s ON s.stadium_name = c.stadium
),
played AS (
    SELECT * FROM enriched
    WHERE game_date < DATE '2018-12-31' AND score_home IS NOT NULL AND score_away IS NOT NULL
),
lined AS (
    SELECT *,
        coalesce(team_favorite_id = team_home_id, false) AS home_fav,
        coalesce(team_favorite_id IN ('PICK', 'PK'), false) AS no_fav,
        team_favorite_id IS NOT NULL AND spread_favorite IS NOT NULL AS has_line
    FROM played
),
scored_sides AS (
    SELECT *,
        CASE WHEN no_fav THEN 0 WHEN home_fav THEN score_home ELSE score_away END AS fav_score,
        CASE WHEN no_fav THEN 0 WHEN home_fav THEN score_away ELSE score_home END AS dog_score,
        CASE WHEN has_line THEN (CASE WHEN home_fav THEN spread_favorite ELSE -spread_favorite END) + 0.0 END AS spread_home
    FROM lined
),
sided AS (
    SELECT *,
        CASE WHEN score_away - score_home = spread_favorite THEN 'Push'
             WHEN fav_score + spread_favorite > dog_score THEN 'Cover' ELSE 'Did Not Cover' END AS fav_side_result,
        CASE WHEN score_home - score_away = spread_favorite THEN 'Push'
             WHEN fav_score + spread_favorite > dog_score THEN 'Did Not Cover' ELSE 'Cover' END AS dog_side_result
    FROM scored_sides
),
settled AS (
    SELECT *,
        score_home - score_away AS point_diff,
        CAST(score_home > score_away AS INTEGER) AS home_win,
        score_home = score_away AS tie,
        CASE WHEN score_home >= score_away THEN team_home_id ELSE team_away_id END AS winner_id,
        CASE WHEN score_home >= score_away THEN team_away_id ELSE team_home_id END AS loser_id,
        CASE WHEN score_home > score_away THEN 'Win' WHEN score_home = score_away THEN 'Tie' ELSE 'Loss' END AS home_result,
        CASE WHEN score_away > score_home THEN 'Win' WHEN score_home = score_away THEN 'Tie' ELSE 'Loss' END AS away_result,
        CASE WHEN score_home > score_away THEN 1.0 WHEN score_home = score_away THEN 0.5 ELSE 0.0 END AS home_win_credit,
        CASE WHEN score_away > score_home THEN 1.0 WHEN score_home = score_away THEN 0.5 ELSE 0.0 END AS away_win_credit,
        score_home + score_away AS score_total,
        CASE WHEN over_under_line IS NULL THEN NULL
             WHEN score_home + score_away > over_under_line THEN 'Over'
             WHEN score_home + score_away = over_under_line THEN 'Push' ELSE 'Under' END AS over_under_result,
        CASE WHEN over_under_line IS NULL THEN NULL
             WHEN score_home + score_away > over_under_line THEN 1.0
             WHEN score_home + score_away = over_under_line THEN 0.5 ELSE 0.0 END AS over_credit,
        -spread_home + 0.0 AS spread_away,
        CASE WHEN has_line THEN (CASE WHEN home_fav THEN fav_side_result ELSE dog_side_result END) END AS home_spread_result,
        CASE WHEN has_line THEN (CASE WHEN home_fav THEN dog_side_result ELSE fav_side_result END) END AS away_spread_result
    FROM sided
),
rateable AS (
    SELECT * FROM settled WHERE team_home_id IS NOT NULL AND team_away_id IS NOT NULL
),
known_sides AS (
    SELECT league_id, game_date, team_home, team_away, team_home_id AS team FROM settled WHERE team_home_id IS NOT NULL
    UNION ALL
    SELECT league_id, game_date, team_home, team_away, team_away_id AS team FROM settled WHERE team_away_id IS NOT NULL
),
double_booked AS (
    SELECT league_id, team, game_date FROM known_sides
    GROUP BY league_id, team, game_date
    HAVING count(DISTINCT (team_home, team_away)) > 1
),
kept AS (
    SELECT r.* FROM rateable r
    WHERE NOT EXISTS (
        SELECT 1 FROM double_booked b
        WHERE b.league_id = r.league_id AND b.game_date = r.game_date
          AND (b.team = r.team_home_id OR b.team = r.team_away_id))
),
tg AS (
    SELECT league_id, team_home_id AS team, game_date, season, week, team_away_id AS opponent, 'home' AS venue,
        score_home AS score, score_away AS score_against, score_home - score_away AS score_margin,
        spread_home AS spread, over_under_line AS overunder, home_win_credit AS win_credit,
        CASE home_spread_result WHEN 'Cover' THEN 1.0 WHEN 'Push' THEN 0.5 ELSE 0.0 END AS cover_credit,
        over_credit, team_home, team_away
    FROM kept
    UNION ALL
    SELECT league_id, team_away_id AS team, game_date, season, week, team_home_id AS opponent, 'away' AS venue,
        score_away AS score, score_home AS score_against, score_away - score_home AS score_margin,
        spread_away AS spread, over_under_line AS overunder, away_win_credit AS win_credit,
        CASE away_spread_result WHEN 'Cover' THEN 1.0 WHEN 'Push' THEN 0.5 ELSE 0.0 END AS cover_credit,
        over_credit, team_home, team_away
    FROM kept
)
