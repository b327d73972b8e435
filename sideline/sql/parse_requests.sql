-- The sixteen request fields typed as the strict rules read them.
, request_docs AS (
    SELECT request_id, received_at,
        CASE WHEN coalesce(json_valid(body), false) AND trim(body) <> '' THEN body END AS doc
    FROM predict_requests
),
request_kinds AS (
    SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS is_object FROM request_docs
),
request_typed AS (
    SELECT request_id, received_at, is_object,
        CASE WHEN is_object THEN CASE WHEN json_type(doc, '$.homeTeam') = 'VARCHAR' THEN json_extract_string(doc, '$.homeTeam') END END AS home_team,
        coalesce(json_type(doc, '$.homeTeam') <> 'NULL', false) AS p_home_team,
        CASE WHEN is_object THEN CASE WHEN json_type(doc, '$.awayTeam') = 'VARCHAR' THEN json_extract_string(doc, '$.awayTeam') END END AS away_team,
        coalesce(json_type(doc, '$.awayTeam') <> 'NULL', false) AS p_away_team,
        CASE WHEN is_object THEN CASE WHEN json_type(doc, '$.favoriteTeam') = 'VARCHAR' THEN json_extract_string(doc, '$.favoriteTeam') END END AS favorite_team,
        coalesce(json_type(doc, '$.favoriteTeam') <> 'NULL', false) AS p_favorite_team,
        CASE WHEN is_object THEN CASE WHEN (CASE WHEN json_type(doc, '$.season') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.season') AS DOUBLE) WHEN json_type(doc, '$.season') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(doc, '$.season')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(json_extract_string(doc, '$.season')) AS DOUBLE) END) = floor(CASE WHEN json_type(doc, '$.season') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.season') AS DOUBLE) WHEN json_type(doc, '$.season') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(doc, '$.season')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(json_extract_string(doc, '$.season')) AS DOUBLE) END) THEN TRY_CAST(CASE WHEN json_type(doc, '$.season') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.season') AS DOUBLE) WHEN json_type(doc, '$.season') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(doc, '$.season')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(json_extract_string(doc, '$.season')) AS DOUBLE) END AS INTEGER) END END AS season,
        coalesce(json_type(doc, '$.season') <> 'NULL', false) AS p_season,
        CASE WHEN is_object THEN CASE WHEN (CASE WHEN json_type(doc, '$.week') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.week') AS DOUBLE) WHEN json_type(doc, '$.week') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(doc, '$.week')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(json_extract_string(doc, '$.week')) AS DOUBLE) END) = floor(CASE WHEN json_type(doc, '$.week') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.week') AS DOUBLE) WHEN json_type(doc, '$.week') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(doc, '$.week')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(json_extract_string(doc, '$.week')) AS DOUBLE) END) THEN TRY_CAST(CASE WHEN json_type(doc, '$.week') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.week') AS DOUBLE) WHEN json_type(doc, '$.week') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(doc, '$.week')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(json_extract_string(doc, '$.week')) AS DOUBLE) END AS INTEGER) END END AS week,
        coalesce(json_type(doc, '$.week') <> 'NULL', false) AS p_week,
        CASE WHEN is_object THEN CASE WHEN (CASE WHEN json_type(doc, '$.month') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.month') AS DOUBLE) WHEN json_type(doc, '$.month') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(doc, '$.month')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(json_extract_string(doc, '$.month')) AS DOUBLE) END) = floor(CASE WHEN json_type(doc, '$.month') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.month') AS DOUBLE) WHEN json_type(doc, '$.month') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(doc, '$.month')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(json_extract_string(doc, '$.month')) AS DOUBLE) END) THEN TRY_CAST(CASE WHEN json_type(doc, '$.month') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.month') AS DOUBLE) WHEN json_type(doc, '$.month') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(doc, '$.month')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(json_extract_string(doc, '$.month')) AS DOUBLE) END AS INTEGER) END END AS month,
        coalesce(json_type(doc, '$.month') <> 'NULL', false) AS p_month,
        CASE WHEN is_object THEN CASE WHEN (CASE WHEN json_type(doc, '$.dayOfWeek') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.dayOfWeek') AS DOUBLE) WHEN json_type(doc, '$.dayOfWeek') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(doc, '$.dayOfWeek')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(json_extract_string(doc, '$.dayOfWeek')) AS DOUBLE) END) = floor(CASE WHEN json_type(doc, '$.dayOfWeek') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.dayOfWeek') AS DOUBLE) WHEN json_type(doc, '$.dayOfWeek') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(doc, '$.dayOfWeek')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(json_extract_string(doc, '$.dayOfWeek')) AS DOUBLE) END) THEN TRY_CAST(CASE WHEN json_type(doc, '$.dayOfWeek') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.dayOfWeek') AS DOUBLE) WHEN json_type(doc, '$.dayOfWeek') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(doc, '$.dayOfWeek')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(json_extract_string(doc, '$.dayOfWeek')) AS DOUBLE) END AS INTEGER) END END AS day_of_week,
        coalesce(json_type(doc, '$.dayOfWeek') <> 'NULL', false) AS p_day_of_week,
        CASE WHEN is_object THEN CASE WHEN json_type(doc, '$.spread') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.spread') AS DOUBLE) WHEN json_type(doc, '$.spread') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(doc, '$.spread')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(json_extract_string(doc, '$.spread')) AS DOUBLE) END END AS spread,
        coalesce(json_type(doc, '$.spread') <> 'NULL', false) AS p_spread,
        CASE WHEN is_object THEN CASE WHEN json_type(doc, '$.overUnder') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.overUnder') AS DOUBLE) WHEN json_type(doc, '$.overUnder') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(doc, '$.overUnder')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(json_extract_string(doc, '$.overUnder')) AS DOUBLE) END END AS over_under,
        coalesce(json_type(doc, '$.overUnder') <> 'NULL', false) AS p_over_under,
        CASE WHEN is_object THEN CASE WHEN json_type(doc, '$.temperature') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.temperature') AS DOUBLE) WHEN json_type(doc, '$.temperature') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(doc, '$.temperature')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(json_extract_string(doc, '$.temperature')) AS DOUBLE) END END AS temperature,
        coalesce(json_type(doc, '$.temperature') <> 'NULL', false) AS p_temperature,
        CASE WHEN is_object THEN CASE WHEN json_type(doc, '$.windSpeed') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.windSpeed') AS DOUBLE) WHEN json_type(doc, '$.windSpeed') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(doc, '$.windSpeed')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(json_extract_string(doc, '$.windSpeed')) AS DOUBLE) END END AS wind_speed,
        coalesce(json_type(doc, '$.windSpeed') <> 'NULL', false) AS p_wind_speed,
        CASE WHEN is_object THEN CASE WHEN json_type(doc, '$.humidity') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.humidity') AS DOUBLE) WHEN json_type(doc, '$.humidity') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(doc, '$.humidity')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(json_extract_string(doc, '$.humidity')) AS DOUBLE) END END AS humidity,
        coalesce(json_type(doc, '$.humidity') <> 'NULL', false) AS p_humidity,
        CASE WHEN is_object THEN CASE WHEN json_type(doc, '$.isPlayoff') = 'BOOLEAN' THEN CAST(json_extract(doc, '$.isPlayoff') AS BOOLEAN) WHEN json_type(doc, '$.isPlayoff') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(json_extract(doc, '$.isPlayoff') AS DOUBLE) = 1 THEN true WHEN json_type(doc, '$.isPlayoff') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(json_extract(doc, '$.isPlayoff') AS DOUBLE) = 0 THEN false END END AS is_playoff,
        coalesce(json_type(doc, '$.isPlayoff') <> 'NULL', false) AS p_is_playoff,
        CASE WHEN is_object THEN CASE WHEN json_type(doc, '$.isIndoor') = 'BOOLEAN' THEN CAST(json_extract(doc, '$.isIndoor') AS BOOLEAN) WHEN json_type(doc, '$.isIndoor') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(json_extract(doc, '$.isIndoor') AS DOUBLE) = 1 THEN true WHEN json_type(doc, '$.isIndoor') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(json_extract(doc, '$.isIndoor') AS DOUBLE) = 0 THEN false END END AS is_indoor,
        coalesce(json_type(doc, '$.isIndoor') <> 'NULL', false) AS p_is_indoor,
        CASE WHEN is_object THEN CASE WHEN json_type(doc, '$.isRain') = 'BOOLEAN' THEN CAST(json_extract(doc, '$.isRain') AS BOOLEAN) WHEN json_type(doc, '$.isRain') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(json_extract(doc, '$.isRain') AS DOUBLE) = 1 THEN true WHEN json_type(doc, '$.isRain') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(json_extract(doc, '$.isRain') AS DOUBLE) = 0 THEN false END END AS is_rain,
        coalesce(json_type(doc, '$.isRain') <> 'NULL', false) AS p_is_rain,
        CASE WHEN is_object THEN CASE WHEN json_type(doc, '$.isSnow') = 'BOOLEAN' THEN CAST(json_extract(doc, '$.isSnow') AS BOOLEAN) WHEN json_type(doc, '$.isSnow') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(json_extract(doc, '$.isSnow') AS DOUBLE) = 1 THEN true WHEN json_type(doc, '$.isSnow') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(json_extract(doc, '$.isSnow') AS DOUBLE) = 0 THEN false END END AS is_snow,
        coalesce(json_type(doc, '$.isSnow') <> 'NULL', false) AS p_is_snow
    FROM request_kinds
),
request_checked AS (
    SELECT *,
        concat_ws(',',
            CASE WHEN ((p_home_team AND home_team IS NULL) OR NOT p_home_team) THEN 'homeTeam' END,
            CASE WHEN ((p_away_team AND away_team IS NULL) OR NOT p_away_team) THEN 'awayTeam' END,
            CASE WHEN (p_favorite_team AND favorite_team IS NULL) THEN 'favoriteTeam' END,
            CASE WHEN ((p_season AND season IS NULL) OR NOT p_season) THEN 'season' END,
            CASE WHEN ((p_week AND week IS NULL) OR NOT p_week) THEN 'week' END,
            CASE WHEN ((p_month AND month IS NULL) OR NOT p_month) THEN 'month' END,
            CASE WHEN ((p_day_of_week AND day_of_week IS NULL) OR NOT p_day_of_week) THEN 'dayOfWeek' END,
            CASE WHEN ((p_spread AND spread IS NULL) OR NOT p_spread) THEN 'spread' END,
            CASE WHEN ((p_over_under AND over_under IS NULL) OR NOT p_over_under) THEN 'overUnder' END,
            CASE WHEN ((p_temperature AND temperature IS NULL) OR NOT p_temperature) THEN 'temperature' END,
            CASE WHEN ((p_wind_speed AND wind_speed IS NULL) OR NOT p_wind_speed) THEN 'windSpeed' END,
            CASE WHEN ((p_humidity AND humidity IS NULL) OR NOT p_humidity) THEN 'humidity' END,
            CASE WHEN ((p_is_playoff AND is_playoff IS NULL) OR NOT p_is_playoff) THEN 'isPlayoff' END,
            CASE WHEN ((p_is_indoor AND is_indoor IS NULL) OR NOT p_is_indoor) THEN 'isIndoor' END,
            CASE WHEN ((p_is_rain AND is_rain IS NULL) OR NOT p_is_rain) THEN 'isRain' END,
            CASE WHEN ((p_is_snow AND is_snow IS NULL) OR NOT p_is_snow) THEN 'isSnow' END
        ) AS listed
    FROM request_typed
)
SELECT request_id, received_at, home_team, away_team, favorite_team, season, week, month, day_of_week, spread, over_under, temperature, wind_speed, humidity, is_playoff, is_indoor, is_rain, is_snow,
    CASE WHEN NOT is_object THEN 'bad json' WHEN listed <> '' THEN listed END AS error
FROM request_checked
