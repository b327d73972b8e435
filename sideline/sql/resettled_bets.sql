, scored AS (
    SELECT league_id, parsed_date AS game_date, th AS team_home, ta AS team_away, score_home AS first_score_home, score_away AS first_score_away
    FROM feed_parsed
    WHERE parsed_date IS NOT NULL AND score_home IS NOT NULL AND score_away IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY league_id, parsed_date, th, ta ORDER BY delivered_at, schedule_date, team_home, team_away) = 1
),
both_scores AS (
    SELECT s.*, f.first_score_home, f.first_score_away, f.first_score_home AS h, f.first_score_away AS a
    FROM settled s JOIN scored f USING (league_id, game_date, team_home, team_away)
),
bets AS (
    SELECT league_id, game_date, team_home, team_away, first_score_home, first_score_away, score_home, score_away, delivered_at AS corrected_at,
        unnest([
            {'bet': 'winner', 'first_result': CASE WHEN h > a THEN 'Win' WHEN h = a THEN 'Tie' ELSE 'Loss' END, 'result': home_result},
            {'bet': 'spread',
             'first_result': CASE sign(h - a + spread_home) WHEN 1 THEN 'Cover' WHEN 0 THEN 'Push' WHEN -1 THEN 'Did Not Cover' END,
             'result': CASE sign(score_home - score_away + spread_home) WHEN 1 THEN 'Cover' WHEN 0 THEN 'Push' WHEN -1 THEN 'Did Not Cover' END},
            {'bet': 'total',
             'first_result': CASE sign(h + a - over_under_line) WHEN 1 THEN 'Over' WHEN 0 THEN 'Push' WHEN -1 THEN 'Under' END,
             'result': over_under_result}
        ], recursive := true)
    FROM both_scores
)
SELECT * FROM bets WHERE first_result <> result
