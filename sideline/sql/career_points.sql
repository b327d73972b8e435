SELECT league_id, team, game_date,
    avg(score) OVER c AS avg_pts_for,
    avg(score_against) OVER c AS avg_pts_against
FROM tg
WINDOW c AS (PARTITION BY league_id, team ORDER BY game_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
