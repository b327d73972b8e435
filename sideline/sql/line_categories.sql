, spreads AS (
    SELECT *,
        CASE WHEN team_favorite_id IS NOT NULL AND spread_favorite IS NOT NULL THEN
            (CASE WHEN coalesce(team_favorite_id = team_home_id, false) THEN spread_favorite ELSE -spread_favorite END) + 0.0
        END AS spread_home
    FROM enriched
)
SELECT league_id, game_date, team_home, team_away, spread_home,
    CASE WHEN spread_home = 0 THEN 'Pick' WHEN spread_home > 0 THEN 'Home Underdog'
         WHEN spread_home < 0 THEN 'Home Favorite' END AS spread_type,
    CASE WHEN spread_favorite IS NULL THEN NULL
         WHEN abs(spread_favorite) > 14.1 THEN '2TD+'
         WHEN abs(spread_favorite) > 10.1 THEN '1TD1FG+'
         WHEN abs(spread_favorite) > 7.1 THEN '1TD+' ELSE 'No Outlier' END AS spread_outlier,
    CASE WHEN over_under_line IS NULL THEN NULL
         WHEN over_under_line < 33 THEN 'Under 2sd'
         WHEN over_under_line < 37 THEN 'Under 1sd'
         WHEN over_under_line > 50 THEN 'Over 2sd'
         WHEN over_under_line > 46 THEN 'Over 1sd' ELSE 'No Outlier' END AS total_outlier,
    over_under_line / 2 - spread_favorite / 2 AS fav_implied_pts,
    over_under_line / 2 + spread_favorite / 2 AS dog_implied_pts,
    abs(spread_favorite) AS abs_spread
FROM spreads
