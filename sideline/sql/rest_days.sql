, gaps AS (
    SELECT league_id, team, game_date,
        CAST(lead(game_date) OVER t - game_date AS INTEGER) AS days_to_next_game,
        CAST(game_date - lag(game_date) OVER t AS INTEGER) AS days_since_last_game
    FROM tg
    WINDOW t AS (PARTITION BY league_id, team ORDER BY game_date)
)
SELECT *,
    CASE WHEN days_since_last_game IS NULL THEN NULL
         WHEN days_since_last_game BETWEEN 14 AND 20 THEN 'Bye Week'
         WHEN days_since_last_game < 6 THEN 'Short Week' ELSE 'Normal' END AS rest_class
FROM gaps
