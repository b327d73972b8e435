"""Decoding of stored weather responses and prediction requests."""

from sideline.sources.payloads import parse_requests, parse_weather_payloads


def test_weather_payload_forms(spark):
    # Made-up service responses for the test, including broken ones.
    payloads = [
        (1, '{"current": {"temp_f": 41.5, "wind_mph": "7.2", "humidity": null, "condition": {"text": "Light rain"}}}'),
        (2, '{"error": {"code": 1006, "message": "No matching location found."}, "current": {"temp_f": 1}}'),
        (3, '{"location": {"name": "X"}}'),
        (4, '{"current": {"temp_f": 41.5'),
        (5, ""),
        (6, '{"current": {"temp_f": "warm", "wind_mph": true}}'),
        (7, "[1, 2]"),
    ]
    df = spark.createDataFrame([(i, "City,RG", None, p) for i, p in payloads],
                               "payload_id long, city string, observed_at timestamp, payload string")
    got = {r["payload_id"]: r for r in parse_weather_payloads(df).collect()}
    assert (got[1]["temp_f"], got[1]["wind_mph"], got[1]["humidity"], got[1]["condition"], got[1]["error"]) == (
        41.5, 7.2, None, "Light rain", None)
    assert got[2]["error"] == "error 1006: No matching location found." and got[2]["temp_f"] is None
    assert got[3]["error"] == "no current weather"
    assert got[4]["error"] == "bad payload" and got[5]["error"] == "bad payload"
    assert (got[6]["temp_f"], got[6]["wind_mph"], got[6]["condition"], got[6]["error"]) == (None, None, "", None)
    assert got[7]["error"] == "no current weather"


def test_request_fields_and_errors(spark):
    # Made-up request bodies for the test.
    full = ('"homeTeam": "A", "awayTeam": "B", "favoriteTeam": "A", "season": 2018, "week": "8", "month": 11, '
            '"dayOfWeek": 6, "spread": "-3.5", "overUnder": 44, "temperature": 50.5, "windSpeed": 5, '
            '"humidity": 60, "isPlayoff": false, "isIndoor": 1, "isRain": 0, "isSnow": true')
    bodies = [
        (1, "{" + full + "}"),
        (2, '{"homeTeam": "A", "awayTeam": 7, "season": 2018.5, "week": 8, "month": 11, "dayOfWeek": 6, '
            '"spread": "minus three", "overUnder": 44, "temperature": 50, "windSpeed": 5, "humidity": null, '
            '"isPlayoff": "yes", "isIndoor": 2, "isRain": 0, "isSnow": false}'),
        (3, '{"homeTeam": "A"'),
    ]
    df = spark.createDataFrame([(i, None, b) for i, b in bodies], "request_id long, received_at timestamp, body string")
    got = {r["request_id"]: r for r in parse_requests(df).collect()}
    r = got[1]
    assert (r["week"], r["spread"], r["is_indoor"], r["is_rain"], r["is_snow"], r["error"]) == (8, -3.5, True, False, True, None)
    assert got[2]["error"] == "awayTeam,season,spread,humidity,isPlayoff,isIndoor"
    assert got[2]["favorite_team"] is None and got[2]["season"] is None
    assert got[3]["error"] == "bad json" and got[3]["home_team"] is None
