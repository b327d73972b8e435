SELECT league_id, team, season,
    CAST(sum(CASE WHEN win_credit = 1 THEN 1 ELSE 0 END) AS INTEGER) AS w,
    CAST(sum(CASE WHEN win_credit = 0 THEN 1 ELSE 0 END) AS INTEGER) AS l,
    CAST(sum(CASE WHEN win_credit = 0.5 THEN 1 ELSE 0 END) AS INTEGER) AS t,
    round_even(100.0 * sum(win_credit) / count(*), 1) AS win_pct,
    round_even(100.0 * sum(cover_credit) / count(*), 1) AS cover_pct,
    CASE WHEN count(over_credit) = count(*) THEN round_even(100.0 * sum(over_credit) / count(over_credit), 1) END AS over_pct,
    round_even(sum(score) / count(*), 1) AS pts_for_per_game,
    round_even(sum(score_against) / count(*), 1) AS pts_against_per_game,
    CAST(sum(score) AS BIGINT) AS total_pts_for,
    CAST(sum(score_against) AS BIGINT) AS total_pts_against
FROM tg
GROUP BY league_id, team, season
