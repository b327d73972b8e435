, all_sides AS (
    SELECT league_id, game_date, team_home, team_away, team_home_id AS id, team_home AS name FROM played
    UNION ALL
    SELECT league_id, game_date, team_home, team_away, team_away_id AS id, team_away AS name FROM played
),
per_id AS (
    SELECT league_id, id, count(DISTINCT (game_date, team_home, team_away)) AS games, min(game_date) AS first_date
    FROM all_sides WHERE id IS NOT NULL GROUP BY league_id, id
)
SELECT league_id, 'missing_id' AS fault, name AS team, game_date FROM all_sides WHERE id IS NULL
UNION ALL
SELECT league_id, 'self_play', team_home_id, game_date FROM played WHERE team_home_id = team_away_id
UNION ALL
SELECT league_id, 'double_booked', id, game_date FROM all_sides WHERE id IS NOT NULL
    GROUP BY league_id, id, game_date HAVING count(DISTINCT (team_home, team_away)) > 1
UNION ALL
SELECT p.league_id, 'case_variant', p.id, CAST(NULL AS DATE) FROM per_id p
    WHERE EXISTS (SELECT 1 FROM per_id q WHERE q.league_id = p.league_id AND q.id <> p.id AND upper(q.id) = upper(p.id))
UNION ALL
SELECT league_id, 'single_game', id, first_date FROM per_id WHERE games = 1
