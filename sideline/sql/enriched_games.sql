SELECT league_id, game_date, team_home, team_away, team_home_id, team_away_id, stadium_type, game_id
FROM enriched
