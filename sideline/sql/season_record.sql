SELECT league_id, team, game_date, season,
    CAST(sum(CASE WHEN win_credit = 1 THEN 1 ELSE 0 END) OVER s AS INTEGER) AS wins,
    CAST(sum(CASE WHEN win_credit = 0 THEN 1 ELSE 0 END) OVER s AS INTEGER) AS losses,
    CAST(sum(CASE WHEN win_credit = 0.5 THEN 1 ELSE 0 END) OVER s AS INTEGER) AS ties,
    avg(win_credit) OVER s AS win_pct,
    avg(cover_credit) OVER s AS cover_pct,
    CASE WHEN count(over_credit) OVER s = count(*) OVER s THEN avg(over_credit) OVER s END AS over_pct,
    avg(score) OVER s AS avg_pts_for,
    avg(score_against) OVER s AS avg_pts_against,
    CAST(sum(score) OVER s AS BIGINT) AS total_pts_for,
    CAST(sum(score_against) OVER s AS BIGINT) AS total_pts_against
FROM tg
WINDOW s AS (PARTITION BY league_id, team, season ORDER BY game_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
