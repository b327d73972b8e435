, points AS (
    SELECT league_id, team, game_date,
        CASE WHEN count(*) OVER r = 16 THEN avg(score) OVER r END AS pf,
        CASE WHEN count(*) OVER r = 16 THEN avg(score_against) OVER r END AS pa
    FROM tg
    WINDOW r AS (PARTITION BY league_id, team ORDER BY game_date ROWS BETWEEN 16 PRECEDING AND 1 PRECEDING)
)
SELECT league_id, team, game_date,
    CASE WHEN pf > 24 THEN 'strong' WHEN pf < 18 THEN 'weak' ELSE 'neutral' END AS offense_type,
    CASE WHEN pa > 24 THEN 'weak' WHEN pa < 18 THEN 'strong' ELSE 'neutral' END AS defense_type
FROM points
