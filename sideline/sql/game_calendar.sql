, weeks AS (
    SELECT *,
        coalesce(CASE WHEN regexp_full_match(week, '[0-9]+') THEN TRY_CAST(week AS INTEGER)
             WHEN week = 'Wildcard' THEN 18 WHEN week = 'Division' THEN 19 WHEN week = 'Conference' THEN 20
             WHEN week IN ('Superbowl', 'Super Bowl', 'SB') THEN 21 END, 0) AS week_num
    FROM current_games
)
SELECT league_id, game_date, team_home, team_away,
    CAST(month(game_date) AS INTEGER) AS game_month,
    CAST(isodow(game_date) - 1 AS INTEGER) AS game_dow,
    strftime(game_date, '%a') AS day_label,
    strftime(game_date, '%b') AS month_label,
    isodow(game_date) = 7 AS is_sunday,
    CAST(week_num AS INTEGER) AS week_num,
    week_num = 1 AS first_week,
    week_num = 17 AS last_week
FROM weeks
