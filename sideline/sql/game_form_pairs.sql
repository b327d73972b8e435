, points AS (
    SELECT league_id, team, game_date, team_home, team_away, venue,
        CASE WHEN count(*) OVER r = 16 THEN avg(score) OVER r END AS pf,
        CASE WHEN count(*) OVER r = 16 THEN avg(score_against) OVER r END AS pa
    FROM tg
    WINDOW r AS (PARTITION BY league_id, team ORDER BY game_date ROWS BETWEEN 16 PRECEDING AND 1 PRECEDING)
),
typed AS (
    SELECT *,
        CASE WHEN pf > 24 THEN 'strong' WHEN pf < 18 THEN 'weak' ELSE 'neutral' END AS off_t,
        CASE WHEN pa > 24 THEN 'weak' WHEN pa < 18 THEN 'strong' ELSE 'neutral' END AS def_t
    FROM points
)
SELECT h.league_id, h.game_date, h.team_home, h.team_away,
    h.pf AS home_avg_pts_for_lag16, h.pa AS home_avg_pts_against_lag16,
    a.pf AS away_avg_pts_for_lag16, a.pa AS away_avg_pts_against_lag16,
    h.off_t AS home_offense_type, h.def_t AS home_defense_type,
    a.off_t AS away_offense_type, a.def_t AS away_defense_type
FROM typed h JOIN typed a
  ON h.league_id = a.league_id AND h.game_date = a.game_date AND h.team_home = a.team_home
 AND h.team_away = a.team_away AND h.venue = 'home' AND a.venue = 'away'
