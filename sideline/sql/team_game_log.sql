SELECT league_id, team, game_date, season, week, opponent, venue, score, score_against, score_margin,
    spread, overunder, win_credit, cover_credit, over_credit
FROM tg
