, versions AS (
    SELECT f.league_id, f.parsed_date AS game_date, f.th AS team_home, f.ta AS team_away,
        row_number() OVER (
            PARTITION BY f.league_id, f.parsed_date, f.th, f.ta
            ORDER BY f.delivered_at, f.schedule_date, f.team_home, f.team_away) AS version,
        NULLIF(trim(f.team_favorite_id), '') AS favorite,
        t.team_id AS home_id,
        CASE WHEN regexp_full_match(trim(f.spread_favorite), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             THEN CAST(trim(f.spread_favorite) AS DOUBLE) END AS spread,
        CASE WHEN regexp_full_match(trim(f.over_under_line), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             THEN CAST(trim(f.over_under_line) AS DOUBLE) END AS total
    FROM feed_parsed f
    LEFT JOIN team_lookup t ON t.league_id = f.league_id AND t.team_name = f.th
    WHERE f.parsed_date IS NOT NULL
),
stated AS (
    SELECT *, CASE WHEN favorite IS NOT NULL THEN CASE WHEN coalesce(favorite = home_id, false) THEN spread ELSE -spread END END AS home_spread
    FROM versions
),
ends AS (
    SELECT league_id, game_date, team_home, team_away,
        arg_min(home_spread, version) FILTER (home_spread IS NOT NULL) AS spread_open,
        arg_max(home_spread, version) FILTER (home_spread IS NOT NULL) AS spread_close,
        arg_min(total, version) FILTER (total IS NOT NULL) AS total_open,
        arg_max(total, version) FILTER (total IS NOT NULL) AS total_close
    FROM stated GROUP BY ALL
)
SELECT *, spread_close - spread_open AS spread_move, total_close - total_open AS total_move FROM ends
