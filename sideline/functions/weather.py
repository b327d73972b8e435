"""Weather flags from recorded detail text and observed conditions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Observed-condition keywords that count as rain and as snow.
RAIN_CONDITIONS = ["rain", "drizzle", "shower", "thunderstorm"]
SNOW_CONDITIONS = ["snow", "sleet", "blizzard", "flurries"]

# Thresholds of the adverse-weather flags: cold below 36 F, bad wind above 12 mph.
COLD_BELOW_F = 36
BAD_WIND_ABOVE_MPH = 12


def _contains_any(text: Column, words: list[str]) -> Column:
    lowered = F.lower(text)
    test = F.lit(False)
    for word in words:
        test = test | lowered.contains(word)
    return F.coalesce(test, F.lit(False))


def detail_flag(detail: Column, *words: str) -> Column:
    """1 when the lower-cased detail holds any of the words, else 0 (null is 0)."""
    return _contains_any(detail, list(words)).cast("int")


def detail_test(detail: Column, word: str) -> Column:
    """Case-blind substring test; null is false."""
    return _contains_any(detail, [word])


def condition_rain(condition: Column) -> Column:
    return _contains_any(condition, RAIN_CONDITIONS).cast("int")


def condition_snow(condition: Column) -> Column:
    return _contains_any(condition, SNOW_CONDITIONS).cast("int")


def is_cold(temperature: Column) -> Column:
    return F.coalesce(temperature < COLD_BELOW_F, F.lit(False))


def is_bad_wind(wind_mph: Column) -> Column:
    return F.coalesce(wind_mph > BAD_WIND_ABOVE_MPH, F.lit(False))
