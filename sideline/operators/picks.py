"""Ratings-based picks: win probabilities, latest team state, forecast state,
winner, spread and total picks, and their scoring against results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.functions.normal import win_probability
from sideline.functions.text import format_half_points, signed_half_points
from sideline.functions.weather import is_bad_wind
from sideline.operators.form import ROLLING_GAMES, defense_type, offense_type

# Home-field advantage in rating points (a 58 % home win rate).
HOME_ADVANTAGE = 55
# Fixed home-spread model on pre-game ratings, and its fallback without ratings.
SPREAD_INTERCEPT, SPREAD_HOME_ELO, SPREAD_AWAY_ELO = -0.343262, -0.023827, 0.021341
SPREAD_FALLBACK = -2.5
# Fixed total-points model: intercept, rating terms and unit-type terms (strong, weak).
TOTAL_INTERCEPT, TOTAL_HOME_ELO, TOTAL_AWAY_ELO = 34.7, 0.001934, 0.004540
TOTAL_UNIT_TERMS = {
    "home_offense_type": (3.495672, -1.387331),
    "away_defense_type": (-1.880359, 1.888973),
    "away_offense_type": (2.691029, -1.176916),
    "home_defense_type": (-1.867485, 2.280479),
}

GAME_KEY = ["league_id", "game_date", "team_home", "team_away"]
LAGGED_POINTS = ["avg_pts_for_lag16", "avg_pts_against_lag16"]


def elo_by_side(rated: DataFrame, advantage: int = HOME_ADVANTAGE) -> DataFrame:
    """Rating difference and win probabilities, with home advantage unless neutral."""
    h, a = F.col("home_elo_pre"), F.col("away_elo_pre")
    adv = F.when(F.coalesce(F.col("stadium_neutral"), F.lit(False)), 0).otherwise(advantage)
    p = win_probability(h, a, adv)
    return rated.select(
        "*",
        (h - a).alias("elo_diff_home"),
        (a - h).alias("elo_diff_away"),
        p.alias("home_win_prob"),
        (1 - p).alias("away_win_prob"),
        (p - (1 - p)).alias("prob_diff"),
    )


def latest_team_state(form: DataFrame) -> DataFrame:
    """Each team's row with the greatest game_date: pre- and post-game rating,
    lagged and current rolling points and unit types."""
    k = ROLLING_GAMES
    fields = ["game_date", "elo", "elo_post", f"avg_pts_for_lag{k}", f"avg_pts_against_lag{k}",
              "offense_type", "defense_type", f"avg_pts_for_last{k}", f"avg_pts_against_last{k}"]
    latest = form.groupBy("league_id", "team").agg(
        F.max_by(F.struct(*fields), F.col("game_date")).alias("s")
    )
    return latest.select(
        "league_id", "team",
        F.col("s.game_date").alias("last_game_date"),
        *[F.col(f"s.{c}").alias(c) for c in fields[1:]],
    )


def _side_state(state: DataFrame, side: str, corrected: bool) -> DataFrame:
    k = ROLLING_GAMES
    if corrected:
        pf, pa = F.col(f"avg_pts_for_last{k}"), F.col(f"avg_pts_against_last{k}")
        cols = [
            F.col("elo_post").alias(f"{side}_elo"),
            pf.alias(f"{side}_avg_pts_for"),
            pa.alias(f"{side}_avg_pts_against"),
            offense_type(pf).alias(f"{side}_offense_type"),
            defense_type(pa).alias(f"{side}_defense_type"),
        ]
    else:
        cols = [
            F.col("elo").alias(f"{side}_elo"),
            F.col(f"avg_pts_for_lag{k}").alias(f"{side}_avg_pts_for_lag{k}"),
            F.col(f"avg_pts_against_lag{k}").alias(f"{side}_avg_pts_against_lag{k}"),
            F.col("offense_type").alias(f"{side}_offense_type"),
            F.col("defense_type").alias(f"{side}_defense_type"),
        ]
    return state.select(
        F.col("league_id").alias(f"_{side}_league"), F.col("team").alias(f"_{side}_team"), *cols
    )


def forecast_state(forecast: DataFrame, state: DataFrame, corrected: bool = False) -> DataFrame:
    """Each forecast game with both sides' latest rating and form (see
    latest_team_state); a side with a null id or no game gets nulls."""
    out = forecast
    for side, id_col in (("home", "team_home_id"), ("away", "team_away_id")):
        s = _side_state(state, side, corrected)
        out = out.join(
            s,
            (out["league_id"] == s[f"_{side}_league"]) & (out[id_col] == s[f"_{side}_team"]),
            "left",
        ).drop(f"_{side}_league", f"_{side}_team")
    return out


def game_form_pairs(form: DataFrame) -> DataFrame:
    """Both sides' lagged points and unit types beside each kept game, from
    the two team-game rows of the game (one aggregation by game key). The types follow
    from the points, so only numbers are aggregated."""
    aggs, types = [], {}
    for side in ("home", "away"):
        for f in LAGGED_POINTS:
            aggs.append(F.max(F.when(F.col("venue") == side, F.col(f))).alias(f"{side}_{f}"))
        types[f"{side}_offense_type"] = offense_type(F.col(f"{side}_avg_pts_for_lag16"))
        types[f"{side}_defense_type"] = defense_type(F.col(f"{side}_avg_pts_against_lag16"))
    return form.groupBy(*GAME_KEY).agg(*aggs).withColumns(types)


def _percent_label(team: Column, prob: Column) -> Column:
    pct = F.bround(prob * 100, 0).cast("long").cast("string")
    return F.concat(team, F.lit(" ("), pct, F.lit("%)"))


def winner_pick(games: DataFrame) -> DataFrame:
    """Pick id and label of the more likely side; PICK when equally likely."""
    hp, ap = F.col("home_win_prob"), F.col("away_win_prob")
    pick_id = F.when(hp == ap, "PICK").when(hp > ap, F.col("team_home_id")).when(hp < ap, F.col("team_away_id"))
    label = (
        F.when(hp == ap, "PICK")
        .when(hp > ap, _percent_label(F.col("team_home_id"), hp))
        .when(hp < ap, _percent_label(F.col("team_away_id"), ap))
    )
    return games.select("*", pick_id.alias("winner_pick_id"), label.alias("winner_pick"))


def predicted_home_spread(home_rating: Column, away_rating: Column) -> Column:
    raw = F.lit(SPREAD_INTERCEPT) + F.lit(SPREAD_HOME_ELO) * home_rating + F.lit(SPREAD_AWAY_ELO) * away_rating
    half_points = F.bround(raw * 2, 0) / 2
    value = F.coalesce(half_points, F.lit(SPREAD_FALLBACK))
    return F.when(value == 0, F.lit(0.0)).otherwise(value)


def spread_pick(games: DataFrame) -> DataFrame:
    """Predicted home spread and the side to cover, with a market-line label."""
    sh, sa = F.col("spread_home"), F.col("spread_away")
    pred = predicted_home_spread(F.col("home_rating"), F.col("away_rating"))
    games = games.withColumn("spread_home_predicted", pred)
    pred = F.col("spread_home_predicted")
    pick_id = (
        F.when(sh.isNull(), F.lit(None).cast("string"))
        .when(sh == pred, "PICK")
        .when(pred < sh, F.col("team_home_id"))
        .otherwise(F.col("team_away_id"))
    )
    label = (
        F.when(sh.isNull(), F.lit(None).cast("string"))
        .when(sh == pred, F.concat(F.col("team_favorite_id"), F.lit(" ("), format_half_points(F.col("spread_favorite")), F.lit(")")))
        .when(pred < sh, F.concat(F.col("team_home_id"), F.lit(" ("), signed_half_points(sh), F.lit(")")))
        .otherwise(F.concat(F.col("team_away_id"), F.lit(" ("), signed_half_points(sa), F.lit(")")))
    )
    return games.select("*", pick_id.alias("spread_pick_id"), label.alias("spread_pick"))


def _unit_term(col: str, strong: float, weak: float) -> Column:
    c = F.col(col)
    return F.when(c == "strong", strong).when(c == "weak", weak).when(c.isNotNull(), 0.0)


def predicted_total() -> Column:
    raw = F.lit(TOTAL_INTERCEPT) + F.lit(TOTAL_HOME_ELO) * F.col("home_rating") + F.lit(TOTAL_AWAY_ELO) * F.col("away_rating")
    for col, (strong, weak) in TOTAL_UNIT_TERMS.items():
        raw = raw + _unit_term(col, strong, weak)
    return raw


def total_pick(games: DataFrame) -> DataFrame:
    """Predicted total (one decimal for played games, whole for forecasts) and
    the over/under pick; bad wind always picks Under."""
    raw = predicted_total()
    rounded = F.when(F.col("game_set") == "played", F.bround(raw, 1)).otherwise(F.bround(raw, 0))
    games = games.withColumn("total_predicted", rounded)
    tp, line = F.col("total_predicted"), F.col("over_under_line")
    pick = (
        F.when(is_bad_wind(F.col("weather_wind_mph")), "Under")
        .when(line.isNull() | tp.isNull(), F.lit(None).cast("string"))
        .when(tp > line, "Over")
        .otherwise("Under")
    )
    games = games.withColumn("total_pick", pick)
    label = F.concat(F.col("total_pick"), F.lit(" ("), format_half_points(line), F.lit(")"))
    return games.withColumn("total_pick_label", label)


def form_total(games: DataFrame) -> DataFrame:
    """Predicted total from both sides' lagged points alone."""
    k = ROLLING_GAMES
    s = (F.col(f"home_avg_pts_for_lag{k}") + F.col(f"away_avg_pts_for_lag{k}")
         + F.col(f"home_avg_pts_against_lag{k}") + F.col(f"away_avg_pts_against_lag{k}")) / 2
    return games.withColumn("score_predicted", F.bround(s, 1))


def total_pick_crosstab(picks: DataFrame) -> DataFrame:
    """Actual over/under results against picks of played games, per league, with
    every (actual, predicted) pair present and zero-filled."""
    counted = picks.filter(F.col("over_under_result").isNotNull() & F.col("total_pick").isNotNull())
    per_league = counted.groupBy("league_id").agg(
        *[
            F.count(F.when((F.col("over_under_result") == act) & (F.col("total_pick") == pred), 1)).alias(f"{act}|{pred}")
            for act in ("Over", "Push", "Under")
            for pred in ("Over", "Under")
        ]
    )
    pairs = [F.struct(F.lit(act).alias("actual"), F.lit(pred).alias("predicted"), F.col(f"`{act}|{pred}`").alias("games"))
             for act in ("Over", "Push", "Under") for pred in ("Over", "Under")]
    return per_league.select("league_id", F.inline(F.array(*pairs)))


def _rate(hits: str, games: str) -> Column:
    return F.when(F.col(games) > 0, F.col(hits) / F.col(games))


def pick_backtest(picks: DataFrame) -> DataFrame:
    """Hit rates of the winner, spread and total picks per league and season.

    ``picks`` holds played pick games with winner_id, tie, winner_pick_id,
    spread_pick_id, the corrected home and away spread results,
    over_under_result and total_pick."""
    wp, tie = F.col("winner_pick_id"), F.col("tie")
    winner_counted = (~tie) & wp.isNotNull() & (wp != "PICK")
    sp = F.col("spread_pick_id")
    side_result = F.when(sp == F.col("team_home_id"), F.col("home_spread_result")).when(
        sp == F.col("team_away_id"), F.col("away_spread_result")
    )
    spread_counted = sp.isNotNull() & (sp != "PICK") & side_result.isNotNull() & (side_result != "Push")
    res, tp = F.col("over_under_result"), F.col("total_pick")
    total_counted = tp.isNotNull() & res.isNotNull() & (res != "Push")
    agg = picks.groupBy("league_id", "season").agg(
        F.count(F.when(winner_counted, 1)).alias("winner_games"),
        F.count(F.when(winner_counted & (wp == F.col("winner_id")), 1)).alias("winner_hits"),
        F.count(F.when(spread_counted, 1)).alias("spread_games"),
        F.count(F.when(spread_counted & (side_result == "Cover"), 1)).alias("spread_hits"),
        F.count(F.when(total_counted, 1)).alias("total_games"),
        F.count(F.when(total_counted & (tp == res), 1)).alias("total_hits"),
    )
    return agg.select(
        "league_id", "season",
        "winner_games", "winner_hits", _rate("winner_hits", "winner_games").alias("winner_rate"),
        "spread_games", "spread_hits", _rate("spread_hits", "spread_games").alias("spread_rate"),
        "total_games", "total_hits", _rate("total_hits", "total_games").alias("total_rate"),
    )
