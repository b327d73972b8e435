SELECT league_id, game_date, team_home, team_away, over_under_line, score_total, over_under_result, over_credit
FROM settled
