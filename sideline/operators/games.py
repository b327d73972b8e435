"""Game-level operators: enrichment, results, bet settlement, line bands,
divisions, calendar and weather features, and the played/forecast split.

All are narrow projections over the current games, so they fuse into the
stage that produced the games; only the dimension lookups join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.functions import calendar as cal
from sideline.functions import lines
from sideline.functions import weather as wx
from sideline.functions.normal import RATING_SCALE, normal_quantile
from sideline.operators.dimensions import attach_team_columns, stadium_lookup, team_lookup

KEY = ["league_id", "game_date", "team_home", "team_away"]

# The date that splits history from the forecast slate.
FORECAST_CUTOFF = dt.date(2018, 12, 31)


def _cutoff(cutoff: dt.date | str | None) -> Column:
    return F.lit(cutoff or FORECAST_CUTOFF).cast("date")


def game_id(date: Column, away_id: Column, home_id: Column) -> Column:
    """yyyyMMdd, away id, home id, with every '-' removed; null when an id is null."""
    return F.replace(F.concat(F.date_format(date, "yyyyMMdd"), away_id, home_id), F.lit("-"), F.lit(""))


def identify_games(current: DataFrame, team_dim: DataFrame) -> DataFrame:
    """Current games plus franchise ids and the text game id."""
    games = attach_team_columns(current, team_lookup(team_dim), {"team_id": "team_id"})
    games = games.withColumnRenamed("home_team_id", "team_home_id").withColumnRenamed(
        "away_team_id", "team_away_id"
    )
    games = games.drop("_home_matched", "_away_matched")
    return games.withColumn("game_id", game_id(F.col("game_date"), F.col("team_away_id"), F.col("team_home_id")))


def with_stadium_type(games: DataFrame, stadium_dim: DataFrame) -> DataFrame:
    """Games plus the type of their stadium."""
    stadiums = stadium_lookup(stadium_dim).withColumnRenamed("stadium_name", "_st_name")
    return games.join(stadiums, games["stadium"] == stadiums["_st_name"], "left").drop("_st_name")


def played_games(enriched: DataFrame, cutoff: dt.date | str | None = None) -> DataFrame:
    """Games dated before the cutoff with both scores present."""
    return enriched.filter(
        (F.col("game_date") < _cutoff(cutoff)) & F.col("score_home").isNotNull() & F.col("score_away").isNotNull()
    )


def forecast_games(enriched: DataFrame, cutoff: dt.date | str | None = None) -> DataFrame:
    """Games dated after the cutoff, scores or not."""
    return enriched.filter(F.col("game_date") > _cutoff(cutoff))


def scored_games(current: DataFrame) -> DataFrame:
    """Games of any date with both scores present: the model's training games."""
    return current.filter(F.col("score_home").isNotNull() & F.col("score_away").isNotNull())


def played_forecast_split(current: DataFrame, cutoff: dt.date | str | None = None) -> DataFrame:
    """'played' before the cutoff, 'forecast' after it, 'neither' on it; the
    corrected set counts the cutoff date as played."""
    c = _cutoff(cutoff)
    d = F.col("game_date")
    game_set = F.when(d < c, "played").when(d > c, "forecast").otherwise("neither")
    corrected = F.when(d <= c, "played").otherwise("forecast")
    return current.select(*KEY, game_set.alias("game_set"), corrected.alias("game_set_corrected"))


def _side_result(own: Column, other: Column) -> Column:
    return F.when(own > other, "Win").when(own == other, "Tie").otherwise("Loss")


def with_results(played: DataFrame) -> DataFrame:
    """Point difference, label, tie flag, winner and loser ids, results and credits."""
    h, a = F.col("score_home"), F.col("score_away")
    home_ahead = h >= a
    return played.select(
        "*",
        (h - a).alias("point_diff"),
        (h > a).cast("int").alias("home_win"),
        (h == a).alias("tie"),
        F.when(home_ahead, F.col("team_home_id")).otherwise(F.col("team_away_id")).alias("winner_id"),
        F.when(home_ahead, F.col("team_away_id")).otherwise(F.col("team_home_id")).alias("loser_id"),
        _side_result(h, a).alias("home_result"),
        _side_result(a, h).alias("away_result"),
        lines.win_credit(h, a).alias("home_win_credit"),
        lines.win_credit(a, h).alias("away_win_credit"),
    )


def with_totals(played: DataFrame) -> DataFrame:
    """Over/under settlement: total points against the line."""
    total = F.col("score_home") + F.col("score_away")
    result = lines.total_result(total, F.col("over_under_line"))
    return played.select(
        "*",
        total.alias("score_total"),
        result.alias("over_under_result"),
        lines.over_credit(result).alias("over_credit"),
    )


def with_spreads(games: DataFrame) -> DataFrame:
    """Home and away spreads from the favorite id and spread."""
    home = lines.spread_home(F.col("team_favorite_id"), F.col("spread_favorite"), F.col("team_home_id"))
    return games.withColumn("spread_home", home).withColumn("spread_away", lines.spread_away(F.col("spread_home")))


def with_spread_settlement(played: DataFrame) -> DataFrame:
    """Spread results and cover credits of both sides by the original push rules."""
    games = with_spreads(played)
    home, away = lines.side_results_as_listed(
        F.col("team_favorite_id"), F.col("spread_favorite"), F.col("team_home_id"),
        F.col("score_home"), F.col("score_away"),
    )
    return games.select(
        "*",
        home.alias("home_spread_result"),
        away.alias("away_spread_result"),
        lines.cover_credit(home).alias("home_cover_credit"),
        lines.cover_credit(away).alias("away_cover_credit"),
    )


def with_spread_settlement_corrected(played: DataFrame) -> DataFrame:
    """Spread results of both sides, each by its own margin plus its own spread."""
    games = with_spreads(played)
    h, a = F.col("score_home"), F.col("score_away")
    home = lines.side_result_by_margin(h, a, F.col("spread_home"))
    away = lines.side_result_by_margin(a, h, F.col("spread_away"))
    return games.select(
        "*",
        home.alias("home_spread_result"),
        away.alias("away_spread_result"),
        lines.cover_credit(home).alias("home_cover_credit"),
        lines.cover_credit(away).alias("away_cover_credit"),
    )


def with_line_categories(games: DataFrame) -> DataFrame:
    """Spread type, spread and total bands, implied points and absolute spread."""
    games = with_spreads(games)
    s, line = F.col("spread_favorite"), F.col("over_under_line")
    return games.select(
        "*",
        lines.spread_type(F.col("spread_home")).alias("spread_type"),
        lines.spread_outlier(s).alias("spread_outlier"),
        lines.total_outlier(line).alias("total_outlier"),
        lines.favorite_implied_points(line, s).alias("fav_implied_pts"),
        lines.underdog_implied_points(line, s).alias("dog_implied_pts"),
        F.abs(s).alias("abs_spread"),
    )


def with_divisions(current: DataFrame, team_dim: DataFrame, era_split_season: int = 2002) -> DataFrame:
    """Division rivalry flags: as listed (only current divisions count; blank
    and null both read as '') and by the division of the game's era."""
    games = attach_team_columns(
        current,
        team_lookup(team_dim),
        {"team_division": "division", "team_division_pre2002": "division_pre2002"},
    )
    matched = F.col("_home_matched").isNotNull() & F.col("_away_matched").isNotNull()
    hd, ad = F.col("home_division"), F.col("away_division")
    listed = F.coalesce(hd, F.lit("")) == F.coalesce(ad, F.lit(""))
    early = F.col("season") < era_split_season
    era_h = F.when(early, F.col("home_division_pre2002")).otherwise(hd)
    era_a = F.when(early, F.col("away_division_pre2002")).otherwise(ad)
    by_era = F.coalesce((era_h == era_a) & (era_h != ""), F.lit(False))
    return games.select(
        *current.columns,
        "home_division",
        "away_division",
        F.when(matched, listed).alias("division_game"),
        F.when(matched, by_era).alias("division_game_by_era"),
    )


def with_calendar(current: DataFrame) -> DataFrame:
    d = F.col("game_date")
    week_num = cal.week_number(F.col("week"))
    return current.select(
        "*",
        cal.game_month(d).alias("game_month"),
        cal.game_dow(d).alias("game_dow"),
        cal.day_label(d).alias("day_label"),
        cal.month_label(d).alias("month_label"),
        cal.is_sunday(d).alias("is_sunday"),
        week_num.alias("week_num"),
        (week_num == 1).alias("first_week"),
        (week_num == cal.LAST_REGULAR_WEEK).alias("last_week"),
    )


def with_weather_flags(current: DataFrame) -> DataFrame:
    detail = F.col("weather_detail")
    return current.select(
        "*",
        wx.detail_flag(detail, "indoor", "dome").alias("is_indoor"),
        wx.detail_flag(detail, "rain").alias("is_rain"),
        wx.detail_flag(detail, "snow").alias("is_snow"),
        wx.is_cold(F.col("weather_temperature")).alias("weather_cold"),
        wx.is_bad_wind(F.col("weather_wind_mph")).alias("weather_wind_bad"),
        wx.detail_test(detail, "rain").alias("weather_rain"),
        wx.detail_test(detail, "snow").alias("weather_snow"),
        wx.detail_test(detail, "fog").alias("weather_fog"),
    )


def home_advantage(played: DataFrame, by: tuple[str, ...] = ("league_id",)) -> DataFrame:
    """Home-win share per league (or per ``by`` columns) at non-neutral sites
    and the rating gap that gives the same expected score."""
    games = played.filter(~F.coalesce(F.col("stadium_neutral"), F.lit(False)))
    per_league = games.groupBy(*by).agg(
        F.count("*").alias("games"),
        F.count(F.when(F.col("score_home") > F.col("score_away"), 1)).alias("home_wins"),
        F.count(F.when(F.col("score_home") == F.col("score_away"), 1)).alias("ties"),
    )
    share = (F.col("home_wins") + 0.5 * F.col("ties")) / F.col("games")
    return per_league.select(
        *by, "games", "home_wins", "ties",
        share.alias("home_win_share"),
        (F.lit(RATING_SCALE) * normal_quantile(share)).alias("elo_points"),
    )


def dataset_summary(current: DataFrame) -> DataFrame:
    """First game date, latest scored season, scored-game count and league count."""
    scored = F.col("score_home").isNotNull() & F.col("score_away").isNotNull()
    return current.agg(
        F.min("game_date").alias("first_game_date"),
        F.max(F.when(scored, F.col("season"))).alias("latest_scored_season"),
        F.count(F.when(scored, 1)).alias("training_rows"),
        F.count_distinct(F.when(scored, F.col("league_id"))).alias("leagues"),
    )
