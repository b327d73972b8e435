"""Team aliases, request team resolution and per-team stored weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.functions.text import fold_case
from sideline.functions.weather import condition_rain, condition_snow


def team_aliases(team_dim: DataFrame, current: DataFrame) -> DataFrame:
    """Lower-cased names and ids -> franchise (league_id, team_id) and its
    current name: the name seen in its latest game, else its greatest name.
    An alias shared by two franchises is left out."""
    names = team_dim.select("league_id", "team_id", "team_name").distinct()
    seen = current.select(
        "league_id", "game_date", F.explode(F.array("team_home", "team_away")).alias("team_name")
    )
    used = names.join(seen, ["league_id", "team_name"], "inner")
    latest_used = used.groupBy("league_id", "team_id").agg(
        F.max_by(F.col("team_name"), F.struct("game_date", "team_name")).alias("used_name")
    )
    franchises = names.groupBy("league_id", "team_id").agg(F.max("team_name").alias("any_name"))
    current_name = franchises.join(latest_used, ["league_id", "team_id"], "left").select(
        "league_id", "team_id", F.coalesce("used_name", "any_name").alias("team_name")
    )
    texts = names.select("league_id", "team_id", fold_case(F.col("team_name")).alias("alias")).unionByName(
        names.select("league_id", "team_id", fold_case(F.col("team_id")).alias("alias"))
    ).distinct()
    unique = texts.groupBy("alias").agg(
        F.count("*").alias("owners"),
        F.first("league_id").alias("league_id"),
        F.first("team_id").alias("team_id"),
    ).filter(F.col("owners") == 1).drop("owners")
    return unique.join(current_name, ["league_id", "team_id"], "inner").select(
        "alias", "league_id", "team_id", "team_name"
    )


def resolve_request_teams(parsed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each request's home, away and favorite text resolved to a franchise."""
    out = parsed
    for side, col in (("home", "home_team"), ("away", "away_team"), ("favorite", "favorite_team")):
        a = aliases.select(
            F.col("alias").alias(f"_{side}_alias"),
            F.col("league_id").alias(f"{side}_league_id"),
            F.col("team_id").alias(f"{side}_team_id"),
            F.col("team_name").alias(f"{side}_team_name"),
        )
        out = out.join(a, fold_case(out[col]) == a[f"_{side}_alias"], "left").drop(f"_{side}_alias")
    same = (F.col("home_league_id") == F.col("away_league_id")) & (F.col("home_team_id") == F.col("away_team_id"))
    resolved = F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull() & ~same
    return out.withColumn("resolved", F.coalesce(resolved, F.lit(False)))


def latest_city_weather(parsed: DataFrame) -> DataFrame:
    """Per city, the usable observation with the latest observed_at, ties to the
    highest payload_id."""
    usable = parsed.filter(F.col("error").isNull())
    fields = ["payload_id", "observed_at", "temp_f", "wind_mph", "humidity", "condition"]
    latest = usable.groupBy("city").agg(
        F.max_by(F.struct(*fields), F.struct("observed_at", "payload_id")).alias("o")
    )
    return latest.select("city", *[F.col(f"o.{f}").alias(f) for f in fields])


def team_weather(sites: DataFrame, latest: DataFrame) -> DataFrame:
    """Each team site's latest observation with rain, snow and dome flags."""
    obs = latest.select(
        F.col("city").alias("_obs_city"),
        F.col("temp_f").alias("temperature"),
        F.col("wind_mph").alias("wind_speed"),
        "humidity",
        "condition",
    )
    joined = sites.join(obs, sites["city"] == obs["_obs_city"], "left")
    has = F.col("_obs_city").isNotNull()
    return joined.select(
        "abbr",
        "city",
        "temperature",
        "wind_speed",
        "humidity",
        "condition",
        F.when(has, condition_rain(F.col("condition"))).alias("is_rain"),
        F.when(has, condition_snow(F.col("condition"))).alias("is_snow"),
        F.col("is_dome").cast("int").alias("is_indoor"),
        F.when(~has, F.lit("no observation")).alias("error"),
    )


# Defaults for request fields left empty: week, month, weekday (Sunday = 6),
# spread, total line, then temperature (F), wind (mph) and humidity (%).
REQUEST_DEFAULTS = {
    "week": 8,
    "month": 11,
    "day_of_week": 6,
    "spread": -4.5,
    "over_under": 42.0,
    "temperature": 62.0,
    "wind_speed": 8.0,
    "humidity": 69.0,
}


def request_features(
    resolved: DataFrame,
    weather: DataFrame,
    teams: DataFrame,
    favorites: DataFrame,
    latest_season: DataFrame,
) -> DataFrame:
    """Model feature rows of requests whose body is a JSON object, gaps filled
    with defaults and the home team's stored weather.

    ``resolved`` comes from resolve_request_teams, ``weather`` from
    team_weather, ``teams`` and ``favorites`` are the model dictionaries and
    ``latest_season`` is a one-row frame holding latest_scored_season.
    """
    d = REQUEST_DEFAULTS
    rows = resolved.filter(F.coalesce(F.col("error") != "bad json", F.lit(True)))
    w = weather.select(
        F.col("abbr").alias("_w_abbr"),
        F.col("temperature").alias("_w_temp"),
        F.col("wind_speed").alias("_w_wind"),
        F.col("humidity").alias("_w_hum"),
        F.col("is_indoor").alias("_w_indoor"),
        F.col("is_rain").alias("_w_rain"),
        F.col("is_snow").alias("_w_snow"),
    )
    rows = rows.join(w, F.upper(rows["home_team_id"]) == w["_w_abbr"], "left")
    rows = rows.crossJoin(F.broadcast(latest_season.select(F.col("latest_scored_season").alias("_season"))))
    fav_id = F.when(F.col("favorite_team").isNull(), F.col("home_team_id")).otherwise(F.col("favorite_team_id"))
    rows = rows.withColumn("_fav", fav_id)
    for key, name_col, out in (("h", "home_team_name", "home_team_id_num"), ("a", "away_team_name", "away_team_id_num")):
        t = teams.select(F.col("team_name").alias(f"_{key}_name"), F.col("team_num").alias(out))
        rows = rows.join(t, rows[name_col] == t[f"_{key}_name"], "left")
    fv = favorites.select(F.col("favorite_id").alias("_fav_key"), F.col("favorite_num").alias("_fav_num"))
    rows = rows.join(fv, rows["_fav"] == fv["_fav_key"], "left")
    spread = F.coalesce("spread", F.lit(d["spread"]))
    line = F.coalesce("over_under", F.lit(d["over_under"]))

    def flag(requested: str, stored: str):
        return F.coalesce(F.col(requested).cast("int"), F.col(stored), F.lit(0)).cast("int")

    return rows.select(
        "request_id",
        F.coalesce("season", "_season").cast("int").alias("schedule_season"),
        F.coalesce("week", F.lit(d["week"])).cast("int").alias("schedule_week_num"),
        F.coalesce(F.col("is_playoff").cast("int"), F.lit(0)).alias("is_playoff"),
        F.coalesce("month", F.lit(d["month"])).cast("int").alias("game_month"),
        F.coalesce("day_of_week", F.lit(d["day_of_week"])).cast("int").alias("game_dow"),
        F.coalesce("home_team_id_num", F.lit(0)).cast("int").alias("home_team_id"),
        F.coalesce("away_team_id_num", F.lit(0)).cast("int").alias("away_team_id"),
        F.coalesce("_fav_num", F.lit(0)).cast("int").alias("favorite_team_id"),
        spread.alias("spread_favorite"),
        F.abs(spread).alias("abs_spread"),
        line.alias("over_under_line"),
        (line / 2 - spread / 2).alias("fav_implied_pts"),
        (line / 2 + spread / 2).alias("dog_implied_pts"),
        F.lit(0).alias("stadium_id"),
        F.lit(0).alias("stadium_neutral"),
        F.coalesce("temperature", "_w_temp", F.lit(d["temperature"])).alias("weather_temperature"),
        F.coalesce("wind_speed", "_w_wind", F.lit(d["wind_speed"])).alias("weather_wind_mph"),
        F.coalesce("humidity", "_w_hum", F.lit(d["humidity"])).alias("weather_humidity"),
        flag("is_indoor", "_w_indoor").alias("is_indoor"),
        flag("is_rain", "_w_rain").alias("is_rain"),
        flag("is_snow", "_w_snow").alias("is_snow"),
    )
