SELECT league_id, team, game_date,
    CASE WHEN count(win_credit) OVER c = count(*) OVER c THEN avg(win_credit) OVER c END AS win_pct,
    CASE WHEN count(cover_credit) OVER c = count(*) OVER c THEN avg(cover_credit) OVER c END AS cover_pct,
    CASE WHEN count(over_credit) OVER c = count(*) OVER c THEN avg(over_credit) OVER c END AS over_pct,
    CASE WHEN win_credit IS NOT NULL AND count(*) OVER b > 0 AND count(win_credit) OVER b = count(*) OVER b
         THEN avg(win_credit) OVER b END AS win_pct_prior,
    CASE WHEN cover_credit IS NOT NULL AND count(*) OVER b > 0 AND count(cover_credit) OVER b = count(*) OVER b
         THEN avg(cover_credit) OVER b END AS cover_pct_prior,
    CASE WHEN over_credit IS NOT NULL AND count(*) OVER b > 0 AND count(over_credit) OVER b = count(*) OVER b
         THEN avg(over_credit) OVER b END AS over_pct_prior
FROM tg
WINDOW c AS (PARTITION BY league_id, team ORDER BY game_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       b AS (PARTITION BY league_id, team ORDER BY game_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
