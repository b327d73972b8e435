, points AS (
    SELECT league_id, team, game_date,
        CASE WHEN count(*) OVER r = 16 THEN avg(score) OVER r END AS avg_pts_for_last16,
        CASE WHEN count(*) OVER r = 16 THEN avg(score_against) OVER r END AS avg_pts_against_last16
    FROM tg
    WINDOW r AS (PARTITION BY league_id, team ORDER BY game_date ROWS BETWEEN 15 PRECEDING AND CURRENT ROW)
)
SELECT *,
    lag(avg_pts_for_last16) OVER (PARTITION BY league_id, team ORDER BY game_date) AS avg_pts_for_lag16,
    lag(avg_pts_against_last16) OVER (PARTITION BY league_id, team ORDER BY game_date) AS avg_pts_against_lag16
FROM points
