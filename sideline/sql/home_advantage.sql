, per_league AS (
    SELECT league_id, count(*) AS games,
        count(CASE WHEN score_home > score_away THEN 1 END) AS home_wins,
        count(CASE WHEN score_home = score_away THEN 1 END) AS ties
    FROM played WHERE NOT coalesce(stadium_neutral, false)
    GROUP BY league_id
),
shares AS (
    SELECT *, (home_wins + 0.5 * ties) / games AS home_win_share FROM per_league
),
z AS (
    SELECT *,
        CASE WHEN home_win_share <= 0 OR home_win_share >= 1 THEN NULL
             WHEN home_win_share < 0.02425 THEN
                (((((-7.784894002430293e-03 * sqrt(-2 * ln(home_win_share)) - 3.223964580411365e-01) * sqrt(-2 * ln(home_win_share))
                    - 2.400758277161838e00) * sqrt(-2 * ln(home_win_share)) - 2.549732539343734e00) * sqrt(-2 * ln(home_win_share))
                    + 4.374664141464968e00) * sqrt(-2 * ln(home_win_share)) + 2.938163982698783e00)
                / ((((7.784695709041462e-03 * sqrt(-2 * ln(home_win_share)) + 3.224671290700398e-01) * sqrt(-2 * ln(home_win_share))
                    + 2.445134137142996e00) * sqrt(-2 * ln(home_win_share)) + 3.754408661907416e00) * sqrt(-2 * ln(home_win_share)) + 1)
             WHEN home_win_share > 1 - 0.02425 THEN
                -(((((-7.784894002430293e-03 * sqrt(-2 * ln(1 - home_win_share)) - 3.223964580411365e-01) * sqrt(-2 * ln(1 - home_win_share))
                    - 2.400758277161838e00) * sqrt(-2 * ln(1 - home_win_share)) - 2.549732539343734e00) * sqrt(-2 * ln(1 - home_win_share))
                    + 4.374664141464968e00) * sqrt(-2 * ln(1 - home_win_share)) + 2.938163982698783e00)
                / ((((7.784695709041462e-03 * sqrt(-2 * ln(1 - home_win_share)) + 3.224671290700398e-01) * sqrt(-2 * ln(1 - home_win_share))
                    + 2.445134137142996e00) * sqrt(-2 * ln(1 - home_win_share)) + 3.754408661907416e00) * sqrt(-2 * ln(1 - home_win_share)) + 1)
             ELSE
                (((((-3.969683028665376e01 * (home_win_share - 0.5) ^ 2 + 2.209460984245205e02) * (home_win_share - 0.5) ^ 2
                    - 2.759285104469687e02) * (home_win_share - 0.5) ^ 2 + 1.383577518672690e02) * (home_win_share - 0.5) ^ 2
                    - 3.066479806614716e01) * (home_win_share - 0.5) ^ 2 + 2.506628277459239e00) * (home_win_share - 0.5)
                / (((((-5.447609879822406e01 * (home_win_share - 0.5) ^ 2 + 1.615858368580409e02) * (home_win_share - 0.5) ^ 2
                    - 1.556989798598866e02) * (home_win_share - 0.5) ^ 2 + 6.680131188771972e01) * (home_win_share - 0.5) ^ 2
                    - 1.328068155288572e01) * (home_win_share - 0.5) ^ 2 + 1)
        END AS z
    FROM shares
)
SELECT league_id, games, home_wins, ties, home_win_share, 200 * sqrt(2) * z AS elo_points FROM z
