SELECT league_id, game_date, team_home, team_away, point_diff, home_win, tie, winner_id, loser_id,
    home_result, away_result, home_win_credit, away_win_credit
FROM settled
