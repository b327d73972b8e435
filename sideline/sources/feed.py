"""Ingestion of game deliveries: one typed current row per game.

A game arrives in versions (schedule, result, late backfill, correction) and
sometimes as exact repeats. The current version of a game key is the usable
row delivered last. Picking it is one aggregation with partial aggregation
before the shuffle, so a game's versions in one partition collapse to one row first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.functions.calendar import last_week_of_season, numbered_week
from sideline.functions.text import blank_to_null, decimal_number, is_usable_date, parse_game_date
from sideline.sources.tables import read_csv_table

GAME_KEY = ["league_id", "game_date", "team_home", "team_away"]

CURRENT_GAME_COLUMNS = [
    "league_id", "game_date", "season", "week", "playoff", "team_home", "team_away",
    "score_home", "score_away", "team_favorite_id", "spread_favorite", "over_under_line",
    "stadium", "stadium_neutral", "weather_temperature", "weather_wind_mph",
    "weather_humidity", "weather_detail", "source_file", "delivered_at",
]

# Raw columns carried from the winning version into the typed row.
_PAYLOAD = [
    "schedule_season", "schedule_week", "schedule_playoff", "score_home", "score_away",
    "team_favorite_id", "spread_favorite", "over_under_line", "stadium", "stadium_neutral",
    "weather_temperature", "weather_wind_mph", "weather_humidity", "weather_detail",
    "source_file", "delivered_at",
]


def rejected_game_rows(feed: DataFrame) -> DataFrame:
    """Delivered rows whose date is unusable, unchanged, with the reason."""
    return feed.filter(~is_usable_date(F.col("schedule_date"))).withColumn(
        "reason", F.lit("unusable date")
    )


def usable_game_rows(feed: DataFrame) -> DataFrame:
    """Delivered rows with a usable date, keyed by the game key."""
    return (
        feed.withColumn("game_date", parse_game_date(F.col("schedule_date")))
        .filter(F.col("game_date").isNotNull())
        .withColumn("_order", F.struct("delivered_at", "schedule_date", "team_home", "team_away"))
        .withColumn("team_home", F.trim("team_home"))
        .withColumn("team_away", F.trim("team_away"))
    )


def latest_versions(rows: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """One raw row per game key: the latest delivery, ties to the greatest raw
    date, home and away text. ``rows`` comes from usable_game_rows."""
    payload = F.struct(*_PAYLOAD, *carried)
    return rows.groupBy(*GAME_KEY).agg(F.max_by(payload, F.col("_order")).alias("v"))


def type_current_rows(latest: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Typed current-game columns from the winning raw version."""
    def v(name: str):
        return F.col(f"v.{name}")

    return latest.select(
        "league_id",
        "game_date",
        v("schedule_season").alias("season"),
        blank_to_null(v("schedule_week")).alias("week"),
        v("schedule_playoff").alias("playoff"),
        "team_home",
        "team_away",
        v("score_home").alias("score_home"),
        v("score_away").alias("score_away"),
        blank_to_null(v("team_favorite_id")).alias("team_favorite_id"),
        decimal_number(v("spread_favorite")).alias("spread_favorite"),
        decimal_number(v("over_under_line")).alias("over_under_line"),
        blank_to_null(v("stadium")).alias("stadium"),
        v("stadium_neutral").alias("stadium_neutral"),
        decimal_number(v("weather_temperature")).alias("weather_temperature"),
        decimal_number(v("weather_wind_mph")).alias("weather_wind_mph"),
        decimal_number(v("weather_humidity")).alias("weather_humidity"),
        blank_to_null(v("weather_detail")).alias("weather_detail"),
        v("source_file").alias("source_file"),
        v("delivered_at").alias("delivered_at"),
        *[v(name).alias(name) for name in carried],
    )


def current_games(feed: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per game key from raw deliveries; unusable dates are left out
    (see rejected_game_rows). ``carried`` names further columns to take along from the
    current version."""
    return type_current_rows(latest_versions(usable_game_rows(feed), carried), carried)


def current_games_once(rows: DataFrame) -> DataFrame:
    """``current_games`` of rows that hold a single version of each game key, which need not
    be brought together again."""
    return type_current_rows(usable_game_rows(rows).select(*GAME_KEY, F.struct(*_PAYLOAD).alias("v")))


def game_history(archive: DataFrame, feed: DataFrame) -> DataFrame:
    """Current games of the archived and the later deliveries together, with flags for
    the first and last numbered week of the season.

    The row delivered last wins, whichever table holds it; between rows delivered at
    the same moment, that of ``feed``. Playoff rounds are never a first or last week.
    """
    rows = usable_game_rows(archive).withColumn("_later", F.lit(False)).unionByName(
        usable_game_rows(feed).withColumn("_later", F.lit(True))
    )
    rows = rows.withColumn("_order", F.struct("_order.delivered_at", "_later", "_order"))
    week = numbered_week(F.col("week"))
    return type_current_rows(latest_versions(rows)).select(
        *CURRENT_GAME_COLUMNS,
        F.coalesce(week == 1, F.lit(False)).alias("first_week"),
        F.coalesce(week == last_week_of_season(F.col("season")), F.lit(False)).alias("last_week"),
    )


def line_versions(feed: DataFrame) -> DataFrame:
    """Per game key, the first and last delivered line: favorite and spread together
    (``spread_first``, ``spread_last``) and total (``total_first``, ``total_last``).

    Every delivered version counts, not only the current one. Versions are ordered as
    for the current game; those without a spread or total are passed over for it.
    """
    favorite, spread = blank_to_null(F.col("team_favorite_id")), decimal_number(F.col("spread_favorite"))
    rows = usable_game_rows(feed).select(
        *GAME_KEY, "_order",
        F.when(favorite.isNotNull() & spread.isNotNull(), F.struct(favorite.alias("favorite"), spread.alias("spread"))).alias("spread"),
        decimal_number(F.col("over_under_line")).alias("total"),
    )
    picked = []
    for line in ("spread", "total"):
        order = F.when(F.col(line).isNotNull(), F.col("_order"))
        picked += [F.min_by(line, order).alias(f"{line}_first"), F.max_by(line, order).alias(f"{line}_last")]
    return rows.groupBy(*GAME_KEY).agg(*picked)


def first_scores(feed: DataFrame) -> DataFrame:
    """Per game key with a result, the score of the earliest delivered version that has
    both, in the order used for the current game."""
    rows = usable_game_rows(feed).filter(F.col("score_home").isNotNull() & F.col("score_away").isNotNull())
    first = rows.groupBy(*GAME_KEY).agg(F.min_by(F.struct("score_home", "score_away"), F.col("_order")).alias("s"))
    return first.select(*GAME_KEY, F.col("s.score_home").alias("first_score_home"), F.col("s.score_away").alias("first_score_away"))


def read_csv_feed(spark: SparkSession, path: str) -> DataFrame:
    """Raw deliveries from a headered CSV file or a landing folder of them.

    Every text is content, 'NA' too. An empty value is empty text in the columns that
    every delivered row fills.
    """
    feed = read_csv_table(spark, path, "game_feed", null_text="")
    return feed.fillna("", ["schedule_date", "schedule_week", "team_home", "team_away", "source_file"])


def current_games_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Current games from a landing folder of headered CSV deliveries."""
    return current_games(read_csv_feed(spark, folder))
