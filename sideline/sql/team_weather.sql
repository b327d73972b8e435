-- uses: _weather
SELECT s.abbr, s.city,
    o.temp_f AS temperature, o.wind_mph AS wind_speed, o.humidity, o.condition,
    CASE WHEN o.city IS NOT NULL THEN CAST(
        contains(lower(o.condition), 'rain') OR contains(lower(o.condition), 'drizzle')
        OR contains(lower(o.condition), 'shower') OR contains(lower(o.condition), 'thunderstorm') AS INTEGER) END AS is_rain,
    CASE WHEN o.city IS NOT NULL THEN CAST(
        contains(lower(o.condition), 'snow') OR contains(lower(o.condition), 'sleet')
        OR contains(lower(o.condition), 'blizzard') OR contains(lower(o.condition), 'flurries') AS INTEGER) END AS is_snow,
    CAST(s.is_dome AS INTEGER) AS is_indoor,
    CASE WHEN o.city IS NULL THEN 'no observation' END AS error
FROM team_sites s LEFT JOIN city_latest o ON o.city = s.city
