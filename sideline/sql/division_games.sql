SELECT c.league_id, c.game_date, c.team_home, c.team_away,
    h.team_division AS home_division,
    a.team_division AS away_division,
    CASE WHEN h.team_name IS NOT NULL AND a.team_name IS NOT NULL
         THEN coalesce(h.team_division, '') = coalesce(a.team_division, '') END AS division_game,
    CASE WHEN h.team_name IS NOT NULL AND a.team_name IS NOT NULL THEN
        coalesce(CASE WHEN c.season < 2002
                      THEN h.team_division_pre2002 = a.team_division_pre2002 AND h.team_division_pre2002 <> ''
                      ELSE h.team_division = a.team_division AND h.team_division <> '' END, false)
    END AS division_game_by_era
FROM current_games c
LEFT JOIN team_lookup h ON h.league_id = c.league_id AND h.team_name = c.team_home
LEFT JOIN team_lookup a ON a.league_id = c.league_id AND a.team_name = c.team_away
