, names AS (
    SELECT DISTINCT league_id, team_id, team_name FROM team_dim
),
seen AS (
    SELECT league_id, game_date, team_home AS team_name FROM current_games
    UNION ALL
    SELECT league_id, game_date, team_away FROM current_games
),
latest_used AS (
    SELECT n.league_id, n.team_id, n.team_name AS used_name
    FROM names n JOIN seen s ON s.league_id = n.league_id AND s.team_name = n.team_name
    QUALIFY row_number() OVER (PARTITION BY n.league_id, n.team_id ORDER BY s.game_date DESC, n.team_name DESC) = 1
),
franchises AS (
    SELECT league_id, team_id, max(team_name) AS any_name FROM names GROUP BY league_id, team_id
),
current_name AS (
    SELECT f.league_id, f.team_id, coalesce(u.used_name, f.any_name) AS team_name
    FROM franchises f LEFT JOIN latest_used u ON u.league_id = f.league_id AND u.team_id = f.team_id
),
alias_texts AS (
    SELECT league_id, team_id, lower(trim(team_name)) AS alias FROM names
    UNION
    SELECT league_id, team_id, lower(trim(team_id)) FROM names
),
single_owner AS (
    SELECT alias FROM alias_texts GROUP BY alias HAVING count(*) = 1
)
SELECT t.alias, t.league_id, t.team_id, c.team_name
FROM alias_texts t
JOIN single_owner o ON o.alias = t.alias
JOIN current_name c ON c.league_id = t.league_id AND c.team_id = t.team_id
