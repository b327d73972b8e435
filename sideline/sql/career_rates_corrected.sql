SELECT league_id, team, game_date,
    avg(win_credit) OVER c AS win_pct,
    avg(cover_credit) OVER c AS cover_pct,
    avg(over_credit) OVER c AS over_pct,
    avg(win_credit) OVER b AS win_pct_prior,
    avg(cover_credit) OVER b AS cover_pct_prior,
    avg(over_credit) OVER b AS over_pct_prior
FROM tg
WINDOW c AS (PARTITION BY league_id, team ORDER BY game_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       b AS (PARTITION BY league_id, team ORDER BY game_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
