"""Cases worked by hand from the rules, on rows the tests build."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sideline.functions import calendar, lines, text
from sideline.operators import encoding, form, games, picks, team_games
from sideline.operators.elo import fold_sorted

D = dt.date


def test_spread_settlement_original_and_corrected(spark):
    # favorite id, spread, home score, away score, then expected results
    # (original home, original away, corrected home, corrected away).
    cases = [
        ("HOM", -3.0, 27, 20, "Cover", "Did Not Cover", "Cover", "Did Not Cover"),
        ("HOM", -3.0, 21, 20, "Did Not Cover", "Cover", "Did Not Cover", "Cover"),
        ("HOM", -3.0, 23, 20, "Push", "Cover", "Push", "Push"),
        ("AWY", -3.0, 20, 23, "Push", "Did Not Cover", "Push", "Push"),
        ("HOM", -3.0, 20, 23, "Did Not Cover", "Push", "Did Not Cover", "Cover"),
        ("AWY", -3.0, 23, 20, "Cover", "Push", "Cover", "Did Not Cover"),
        ("PICK", 0.0, 10, 30, "Cover", "Did Not Cover", "Did Not Cover", "Cover"),
        ("PICK", 0.0, 17, 17, "Push", "Push", "Push", "Push"),
        (None, None, 17, 10, None, None, None, None),
    ]
    rows = [(i, c[0], c[1], "HOM", "AWY", c[2], c[3]) for i, c in enumerate(cases)]
    df = spark.createDataFrame(
        rows, "i int, team_favorite_id string, spread_favorite double, team_home_id string, team_away_id string, "
        "score_home int, score_away int",
    )
    listed = {r["i"]: r for r in games.with_spread_settlement(df).collect()}
    fixed = {r["i"]: r for r in games.with_spread_settlement_corrected(df).collect()}
    for i, c in enumerate(cases):
        assert (listed[i]["home_spread_result"], listed[i]["away_spread_result"]) == (c[4], c[5]), c
        assert (fixed[i]["home_spread_result"], fixed[i]["away_spread_result"]) == (c[6], c[7]), c
    assert listed[8]["home_cover_credit"] == 0.0 and listed[8]["away_cover_credit"] == 0.0


def test_elo_fold_worked_example():
    import pandas as pd

    games = pd.DataFrame({
        "league_id": [1, 1, 1, 2],
        "game_date": [D(2000, 9, 1), D(2000, 9, 8), D(2000, 9, 15), D(2000, 9, 1)],
        "team_home": "A", "team_away": "B", "home": "A", "away": "B",
        "outcome": [1.0, 0.0, 0.5, 1.0], "team": None, "rating": None,
    })
    # Batch borders fall within and between leagues.
    out = pd.concat(fold_sorted([games[:2], games[2:3], games[3:]]))
    played = out[out["team"].isna()]
    assert list(played["home_elo_post"]) == [1050, 986, 990, 1050]
    assert list(played["away_elo_post"]) == [950, 1014, 1010, 950]
    assert list(played["home_elo_pre"]) == [1000, 1050, 986, 1000]
    state = out[out["team"].notna()]
    assert list(zip(state["league_id"], state["team"], state["rating"])) == [
        (1, "A", 990), (1, "B", 1010), (2, "A", 1050), (2, "B", 950)]


def test_win_probability_with_home_advantage(spark):
    row = spark.range(1).select(
        picks.win_probability(F.lit(1000), F.lit(1000), 55).alias("p"),
        picks.win_probability(F.lit(1000), F.lit(1000), 0).alias("even"),
        picks.win_probability(F.lit(1050), F.lit(950), 0).alias("p2"),
    ).first()
    assert row["p"] == pytest.approx(0.577090, abs=1e-6)
    assert row["even"] == 0.5
    assert row["p2"] == pytest.approx(0.638163, abs=1e-6)


def test_week_numbers_and_calendar(spark):
    weeks = ["7", "18", "Wildcard", "SB", "WildCard", "3.0", None, "Super Bowl"]
    df = spark.createDataFrame([(w,) for w in weeks], "week string")
    assert [r[0] for r in df.select(calendar.week_number(F.col("week"))).collect()] == [7, 18, 18, 21, 0, 0, 0, 21]
    r = spark.range(1).select(
        calendar.game_month(F.lit(D(2018, 12, 30))).alias("m"),
        calendar.game_dow(F.lit(D(2018, 12, 30))).alias("d"),
        calendar.day_label(F.lit(D(2018, 12, 30))).alias("dl"),
    ).first()
    assert (r["m"], r["d"], r["dl"]) == (12, 6, "Sun")


def test_line_bands_and_implied_points(spark):
    df = spark.createDataFrame([(-7.0,), (-7.5,), (-10.5,), (-14.5,), (None,)], "s double")
    assert [r[0] for r in df.select(lines.spread_outlier(F.col("s"))).collect()] == [
        "No Outlier", "1TD+", "1TD1FG+", "2TD+", None]
    df = spark.createDataFrame([(x,) for x in (32.5, 33.0, 37.0, 46.0, 50.0, 50.5)], "l double")
    assert [r[0] for r in df.select(lines.total_outlier(F.col("l"))).collect()] == [
        "Under 2sd", "Under 1sd", "No Outlier", "No Outlier", "Over 1sd", "Over 2sd"]
    r = spark.range(1).select(
        lines.favorite_implied_points(F.lit(42.0), F.lit(-4.5)).alias("f"),
        lines.underdog_implied_points(F.lit(42.0), F.lit(-4.5)).alias("d"),
    ).first()
    assert (r["f"], r["d"]) == (23.25, 18.75)


def test_date_and_number_cleaning(spark):
    dates = ["9/7/2003", "09/07/2003", " 9/7/2003 ", "2/30/2011", "13/1/2009", "2011-09-11", "", "TBD", None]
    df = spark.createDataFrame([(d,) for d in dates], "d string")
    got = [r[0] for r in df.select(text.parse_game_date(F.col("d"))).collect()]
    assert got == [D(2003, 9, 7)] * 3 + [None] * 6
    nums = ["-3.5", "44.5 ", "pk", "-3,5", "EVEN", " ", "n/a", "45%", "o/u", None, "0"]
    df = spark.createDataFrame([(n,) for n in nums], "n string")
    got = [r[0] for r in df.select(text.decimal_number(F.col("n"))).collect()]
    assert got == [-3.5, 44.5, None, None, None, None, None, None, None, None, 0.0]


def _team_games(spark, scores, credits=None):
    rows = []
    for i, s in enumerate(scores):
        c = None if credits is None else credits[i]
        rows.append((1, "T", D(2000, 9, 1) + dt.timedelta(days=7 * i), 2000, s, 0, 1.0, 0.0, c))
    return spark.createDataFrame(
        rows, "league_id long, team string, game_date date, season int, score int, score_against int, "
        "win_credit double, cover_credit double, over_credit double",
    )


def test_over_rates_as_listed_and_corrected(spark):
    tg = _team_games(spark, [10, 20, 30], [1.0, None, 0.0])
    ref = [r["over_pct"] for r in form.career_rates(tg).orderBy("game_date").collect()]
    fixed = [r["over_pct"] for r in form.career_rates_corrected(tg).orderBy("game_date").collect()]
    assert ref == [1.0, None, None]
    assert fixed == [1.0, 1.0, 0.5]


def test_rolling_and_lagged_points_window_of_two(spark):
    tg = _team_games(spark, [10, 20, 30])
    got = form.rolling_points(tg, k=2).orderBy("game_date").collect()
    assert [r["avg_pts_for_last2"] for r in got] == [None, 15.0, 25.0]
    assert [r["avg_pts_for_lag2"] for r in got] == [None, None, 15.0]


def test_rest_classes(spark):
    gaps = [5, 6, 13, 14, 20, 21]
    day, rows = D(2000, 9, 1), []
    for i, gap in enumerate([0] + gaps):
        day = day + dt.timedelta(days=gap)
        rows.append((1, "T", day))
    tg = spark.createDataFrame(rows, "league_id long, team string, game_date date")
    got = [r["rest_class"] for r in form.rest_days(tg).orderBy("game_date").collect()]
    assert got == [None, "Short Week", "Normal", "Normal", "Bye Week", "Bye Week", "Normal"]


def test_exact_median_fills_two_and_a_half(spark):
    rows = [(float(x) if x is not None else None,) for x in (1, 2, 3, 4, None)]
    df = spark.createDataFrame(rows, "spread_favorite double")
    for f in encoding.FEATURES:
        if f != "spread_favorite":
            df = df.withColumn(f, F.lit(None).cast("double"))
    med = {r["feature"]: r for r in encoding.feature_medians(df).collect()}
    assert med["spread_favorite"]["median"] == 2.5 and med["spread_favorite"]["non_null"] == 4
    assert med["schedule_season"]["median"] is None and med["schedule_season"]["non_null"] == 0


def test_spread_and_total_models(spark):
    r = spark.range(1).select(
        picks.predicted_home_spread(F.lit(1000.0), F.lit(1000.0)).alias("s"),
        picks.predicted_home_spread(F.lit(None).cast("double"), F.lit(1000.0)).alias("fallback"),
    ).first()
    assert (r["s"], r["fallback"]) == (-3.0, -2.5)
    df = spark.createDataFrame(
        [(1000, 1000, "neutral", "neutral", "neutral", "neutral", "played", None, 40.0),
         (1000, 1000, "neutral", "neutral", "neutral", "neutral", "forecast", 13.0, 40.0)],
        "home_rating int, away_rating int, home_offense_type string, away_defense_type string, "
        "away_offense_type string, home_defense_type string, game_set string, weather_wind_mph double, "
        "over_under_line double",
    )
    got = picks.total_pick(df).collect()
    assert [x["total_predicted"] for x in got] == [41.2, 41.0]
    assert [x["total_pick_label"] for x in got] == ["Over (40)", "Under (40)"]


def test_home_share_to_rating_points(spark):
    from sideline.functions.normal import RATING_SCALE, normal_quantile

    r = spark.range(1).select(
        (F.lit(RATING_SCALE) * normal_quantile(F.lit(0.577090))).alias("pts"),
        normal_quantile(F.lit(0.5)).alias("zero"),
        normal_quantile(F.lit(1.0)).alias("edge"),
        normal_quantile(F.lit(0.01)).alias("low"),
    ).first()
    assert r["pts"] == pytest.approx(55.0, abs=0.01)
    assert r["zero"] == 0.0 and r["edge"] is None
    assert r["low"] == pytest.approx(-2.326348, abs=1e-6)


def test_scores_of_both_sides_need_no_bets(spark):
    schema = "league_id long, game_date date, season int, team_home string, team_away string, team_home_id string, team_away_id string, score_home int, score_away int, home_elo int, away_elo int"
    played = spark.createDataFrame([(1, D(2018, 9, 9), 2018, "Homes", "Aways", "HOM", "AWY", 20, 17, 1010, 990)], schema)
    found = team_games.score_sides(played, {"elo": ("home_elo", "away_elo")}, ("season",))
    assert sorted(found.select("venue", "team", "season", "score", "score_against", "elo").collect()) == [
        ("away", "AWY", 2018, 17, 20, 990), ("home", "HOM", 2018, 20, 17, 1010)]
