"""Team form: running, rolling and in-season windows over team-games.

Every window is partitioned by (league_id, team) and ordered by game_date
(unique per team once double bookings are removed). Window expressions that
share a partitioning and order run in one Window operator, and the in-season
windows (partitioned by league, team and season) reuse the same exchange,
because hash partitioning on (league_id, team) already clusters every
season of a team together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Games in the rolling window.
ROLLING_GAMES = 16
# Unit-strength thresholds on lagged points: above 24 and below 18.
STRONG_ABOVE, WEAK_BELOW = 24, 18
# Rest classes from days since the previous game.
BYE_WEEK_DAYS = (14, 20)
SHORT_WEEK_BELOW = 6

TEAM = ["league_id", "team"]
RATES = [("win_credit", "win_pct"), ("cover_credit", "cover_pct"), ("over_credit", "over_pct")]


def _team_window() -> Window:
    return Window.partitionBy(*TEAM).orderBy("game_date")


def _career() -> Window:
    return _team_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before() -> Window:
    return _team_window().rowsBetween(Window.unboundedPreceding, -1)


def _last(k: int) -> Window:
    return _team_window().rowsBetween(-(k - 1), Window.currentRow)


def _last_before(k: int) -> Window:
    return _team_window().rowsBetween(-k, -1)


def _season() -> Window:
    return Window.partitionBy(*TEAM, "season").orderBy("game_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _mean_all_present(x: Column, w: Window) -> Column:
    """Mean over the frame, null when any value in it is null or it is empty."""
    return F.when((F.count(x).over(w) == F.count(F.lit(1)).over(w)) & (F.count(x).over(w) > 0), F.avg(x).over(w))


def career_rates(tg: DataFrame) -> DataFrame:
    """Career rates up to and including each game, and before it. A rate whose
    frame holds a null credit is null; prior rates also need this row's credit."""
    cols = []
    for credit, name in RATES:
        x = F.col(credit)
        cols.append(_mean_all_present(x, _career()).alias(name))
    for credit, name in RATES:
        x = F.col(credit)
        cols.append(F.when(x.isNotNull(), _mean_all_present(x, _before())).alias(f"{name}_prior"))
    return tg.select("*", *cols)


def career_rates_corrected(tg: DataFrame) -> DataFrame:
    """Career rates over the non-null credits of each frame."""
    cols = [F.avg(credit).over(_career()).alias(name) for credit, name in RATES]
    cols += [F.avg(credit).over(_before()).alias(f"{name}_prior") for credit, name in RATES]
    return tg.select("*", *cols)


def _full(w: Window, k: int) -> Column:
    return F.count(F.lit(1)).over(w) == k


def rolling_rates(tg: DataFrame, k: int = ROLLING_GAMES) -> DataFrame:
    """Rates over the last k games; null until k games and when any credit is null."""
    w = _last(k)
    cols = [
        F.when(_full(w, k) & (F.count(credit).over(w) == k), F.avg(credit).over(w)).alias(f"{name}_last{k}")
        for credit, name in RATES
    ]
    return tg.select("*", *cols)


def rolling_rates_corrected(tg: DataFrame, k: int = ROLLING_GAMES) -> DataFrame:
    """Rates over the non-null credits of the last k games; null until k games."""
    w = _last(k)
    cols = [F.when(_full(w, k), F.avg(credit).over(w)).alias(f"{name}_last{k}") for credit, name in RATES]
    return tg.select("*", *cols)


def career_points(tg: DataFrame) -> DataFrame:
    w = _career()
    return tg.select(
        "*",
        F.avg("score").over(w).alias("avg_pts_for"),
        F.avg("score_against").over(w).alias("avg_pts_against"),
    )


def rolling_points(tg: DataFrame, k: int = ROLLING_GAMES) -> DataFrame:
    """Mean points over the last k games, and the same as of the previous game."""
    w, lag_w = _last(k), _last_before(k)
    return tg.select(
        "*",
        F.when(_full(w, k), F.avg("score").over(w)).alias(f"avg_pts_for_last{k}"),
        F.when(_full(w, k), F.avg("score_against").over(w)).alias(f"avg_pts_against_last{k}"),
        F.when(_full(lag_w, k), F.avg("score").over(lag_w)).alias(f"avg_pts_for_lag{k}"),
        F.when(_full(lag_w, k), F.avg("score_against").over(lag_w)).alias(f"avg_pts_against_lag{k}"),
    )


def season_record(tg: DataFrame, prefix: str = "") -> DataFrame:
    """Running record, rates and points within each team's season."""
    w = _season()
    credit = F.col("win_credit")
    return tg.select(
        "*",
        F.sum(F.when(credit == 1, 1).otherwise(0)).over(w).cast("int").alias(f"{prefix}wins"),
        F.sum(F.when(credit == 0, 1).otherwise(0)).over(w).cast("int").alias(f"{prefix}losses"),
        F.sum(F.when(credit == 0.5, 1).otherwise(0)).over(w).cast("int").alias(f"{prefix}ties"),
        F.avg("win_credit").over(w).alias(f"{prefix}win_pct"),
        F.avg("cover_credit").over(w).alias(f"{prefix}cover_pct"),
        _mean_all_present(F.col("over_credit"), w).alias(f"{prefix}over_pct"),
        F.avg("score").over(w).alias(f"{prefix}avg_pts_for"),
        F.avg("score_against").over(w).alias(f"{prefix}avg_pts_against"),
        F.sum(F.col("score").cast("long")).over(w).alias(f"{prefix}total_pts_for"),
        F.sum(F.col("score_against").cast("long")).over(w).alias(f"{prefix}total_pts_against"),
    )


def rest_class(days_since: Column) -> Column:
    lo, hi = BYE_WEEK_DAYS
    return (
        F.when(days_since.isNull(), F.lit(None).cast("string"))
        .when(days_since.between(lo, hi), "Bye Week")
        .when(days_since < SHORT_WEEK_BELOW, "Short Week")
        .otherwise("Normal")
    )


def rest_days(tg: DataFrame) -> DataFrame:
    w = _team_window()
    d = F.col("game_date")
    since = F.datediff(d, F.lag(d).over(w))
    return tg.select(
        "*",
        F.datediff(F.lead(d).over(w), d).alias("days_to_next_game"),
        since.alias("days_since_last_game"),
        rest_class(since).alias("rest_class"),
    )


def offense_type(points_for: Column) -> Column:
    return F.when(points_for > STRONG_ABOVE, "strong").when(points_for < WEAK_BELOW, "weak").otherwise("neutral")


def defense_type(points_against: Column) -> Column:
    return F.when(points_against > STRONG_ABOVE, "weak").when(points_against < WEAK_BELOW, "strong").otherwise("neutral")


def unit_strength(points: DataFrame, k: int = ROLLING_GAMES) -> DataFrame:
    """Offense and defense type from the lagged k-game points (see rolling_points)."""
    return points.select(
        "*",
        offense_type(F.col(f"avg_pts_for_lag{k}")).alias("offense_type"),
        defense_type(F.col(f"avg_pts_against_lag{k}")).alias("defense_type"),
    )


def team_form(tg: DataFrame, k: int = ROLLING_GAMES) -> DataFrame:
    """Every team window at once: career, rolling and in-season rates, points,
    rest and unit types. One shuffle by team feeds all of them."""
    out = career_rates(tg)
    out = rolling_rates(out, k)
    out = career_points(out)
    out = rolling_points(out, k)
    out = rest_days(out)
    out = unit_strength(out, k)
    return season_record(out, prefix="season_")
