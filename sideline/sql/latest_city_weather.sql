-- uses: _weather
SELECT city, payload_id, observed_at, temp_f, wind_mph, humidity, condition FROM city_latest
