"""Calendar and schedule-week features of a game date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Playoff round names and the week numbers the model uses for them.
PLAYOFF_WEEKS = {
    "Wildcard": 18,
    "Division": 19,
    "Conference": 20,
    "Superbowl": 21,
    "Super Bowl": 21,
    "SB": 21,
}

# The week every regular season ends in, as the report counts it.
LAST_REGULAR_WEEK = 17
# Seasons whose regular schedule ended in another week.
LAST_WEEK_OF_SEASON = {1987: 16, 1993: 18, 1999: 18}


def week_number(week: Column) -> Column:
    """Digits-only week text is its number; a playoff round name (exact case) its
    number; anything else, null included, 0."""
    rounds = F.create_map(*[x for name, num in PLAYOFF_WEEKS.items() for x in (F.lit(name), F.lit(num))])
    digits = F.when(week.rlike(r"^[0-9]+$"), week.try_cast("int"))
    return F.coalesce(digits, rounds[week], F.lit(0)).cast("int")


def numbered_week(week: Column) -> Column:
    """The number of a digits-only week; null for playoff rounds and anything else."""
    return F.when(week.rlike(r"\A[0-9]+\z"), week.try_cast("int"))


def last_week_of_season(season: Column) -> Column:
    """The number of the week in which the season's regular schedule ended."""
    last = F.lit(LAST_REGULAR_WEEK)
    for year, week in LAST_WEEK_OF_SEASON.items():
        last = F.when(season == year, week).otherwise(last)
    return last


def game_month(date: Column) -> Column:
    return F.month(date)


def game_dow(date: Column) -> Column:
    """Day of week counting Monday 0 to Sunday 6."""
    return F.weekday(date)


def day_label(date: Column) -> Column:
    return F.date_format(date, "EEE")


def month_label(date: Column) -> Column:
    return F.date_format(date, "MMM")


def is_sunday(date: Column) -> Column:
    return F.dayofweek(date) == 1
