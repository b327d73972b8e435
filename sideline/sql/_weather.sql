, weather_docs AS (
    SELECT payload_id, city, observed_at,
        CASE WHEN coalesce(json_valid(payload), false) AND trim(payload) <> '' THEN payload END AS doc
    FROM weather_payloads
),
weather_parsed AS (
    SELECT *,
        doc IS NOT NULL AS valid,
        coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
        coalesce(json_type(doc, '$.error') = 'OBJECT', false) AS has_error,
        coalesce(json_type(doc, '$.current') = 'OBJECT', false) AS has_current
    FROM weather_docs
),
weather_fields AS (
    SELECT *,
        CASE WHEN NOT valid THEN 'bad payload'
             WHEN is_object AND has_error THEN 'error ' || coalesce(json_extract_string(doc, '$.error.code'), '')
                  || ': ' || coalesce(json_extract_string(doc, '$.error.message'), '')
             WHEN is_object AND has_current THEN NULL
             ELSE 'no current weather' END AS error,
        valid AND is_object AND NOT has_error AND has_current AS ok
    FROM weather_parsed
),
weather_decoded AS (
    SELECT payload_id, city, observed_at,
        CASE WHEN ok THEN CASE
            WHEN json_type(doc, '$.current.temp_f') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.current.temp_f') AS DOUBLE)
            WHEN json_type(doc, '$.current.temp_f') = 'VARCHAR'
                 AND regexp_full_match(trim(json_extract_string(doc, '$.current.temp_f')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                 THEN CAST(trim(json_extract_string(doc, '$.current.temp_f')) AS DOUBLE) END END AS temp_f,
        CASE WHEN ok THEN CASE
            WHEN json_type(doc, '$.current.wind_mph') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.current.wind_mph') AS DOUBLE)
            WHEN json_type(doc, '$.current.wind_mph') = 'VARCHAR'
                 AND regexp_full_match(trim(json_extract_string(doc, '$.current.wind_mph')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                 THEN CAST(trim(json_extract_string(doc, '$.current.wind_mph')) AS DOUBLE) END END AS wind_mph,
        CASE WHEN ok THEN CASE
            WHEN json_type(doc, '$.current.humidity') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.current.humidity') AS DOUBLE)
            WHEN json_type(doc, '$.current.humidity') = 'VARCHAR'
                 AND regexp_full_match(trim(json_extract_string(doc, '$.current.humidity')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                 THEN CAST(trim(json_extract_string(doc, '$.current.humidity')) AS DOUBLE) END END AS humidity,
        CASE WHEN ok THEN coalesce(json_extract_string(doc, '$.current.condition.text'), '') END AS condition,
        error
    FROM weather_fields
),
city_latest AS (
    SELECT * FROM weather_decoded WHERE error IS NULL
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY observed_at DESC, payload_id DESC) = 1
)
