SELECT league_id, team, game_date,
    CASE WHEN count(win_credit) OVER r = 16 THEN avg(win_credit) OVER r END AS win_pct_last16,
    CASE WHEN count(cover_credit) OVER r = 16 THEN avg(cover_credit) OVER r END AS cover_pct_last16,
    CASE WHEN count(over_credit) OVER r = 16 THEN avg(over_credit) OVER r END AS over_pct_last16
FROM tg
WINDOW r AS (PARTITION BY league_id, team ORDER BY game_date ROWS BETWEEN 15 PRECEDING AND CURRENT ROW)
