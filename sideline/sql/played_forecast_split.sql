SELECT league_id, game_date, team_home, team_away,
    CASE WHEN game_date < DATE '2018-12-31' THEN 'played'
         WHEN game_date > DATE '2018-12-31' THEN 'forecast' ELSE 'neither' END AS game_set,
    CASE WHEN game_date <= DATE '2018-12-31' THEN 'played' ELSE 'forecast' END AS game_set_corrected
FROM current_games
