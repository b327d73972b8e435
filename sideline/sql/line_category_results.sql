, by_category AS (
    SELECT league_id, 'spread_type' AS category,
        CASE WHEN spread_home = 0 THEN 'Pick' WHEN spread_home > 0 THEN 'Home Underdog'
             WHEN spread_home < 0 THEN 'Home Favorite' END AS value,
        score_home - score_away + spread_home AS edge, over_under_result
    FROM settled
    UNION ALL
    SELECT league_id, 'spread_outlier',
        CASE WHEN spread_favorite IS NULL THEN NULL
             WHEN abs(spread_favorite) > 14.1 THEN '2TD+'
             WHEN abs(spread_favorite) > 10.1 THEN '1TD1FG+'
             WHEN abs(spread_favorite) > 7.1 THEN '1TD+' ELSE 'No Outlier' END,
        score_home - score_away + spread_home, over_under_result
    FROM settled
    UNION ALL
    SELECT league_id, 'total_outlier',
        CASE WHEN over_under_line IS NULL THEN NULL
             WHEN over_under_line < 33 THEN 'Under 2sd'
             WHEN over_under_line < 37 THEN 'Under 1sd'
             WHEN over_under_line > 50 THEN 'Over 2sd'
             WHEN over_under_line > 46 THEN 'Over 1sd' ELSE 'No Outlier' END,
        score_home - score_away + spread_home, over_under_result
    FROM settled
)
SELECT league_id, category, value,
    count(*) AS games,
    count(*) FILTER (edge > 0) AS home_covers,
    count(*) FILTER (edge < 0) AS home_misses,
    count(*) FILTER (edge = 0) AS spread_pushes,
    count(*) FILTER (over_under_result = 'Over') AS overs,
    count(*) FILTER (over_under_result = 'Under') AS unders,
    count(*) FILTER (over_under_result = 'Push') AS total_pushes,
    count(*) FILTER (edge > 0) / nullif(count(*) FILTER (edge <> 0), 0) AS home_cover_rate,
    count(*) FILTER (over_under_result = 'Over') / nullif(count(*) FILTER (over_under_result <> 'Push'), 0) AS over_rate
FROM by_category
WHERE value IS NOT NULL
GROUP BY ALL
