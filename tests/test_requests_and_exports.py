"""Requests, picks, exports and model comparison, worked by hand on made-up rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from sideline.models import betting
from sideline.operators import picks, requests
from sideline.operators.encoding import FEATURES

DAY = dt.date(2018, 9, 9)


def one_row(df):
    (row,) = df.collect()
    return row.asDict()


@pytest.fixture(scope="module")
def aliases(spark):
    rows = [("ants", 1, "ANT", "New Ants"), ("ant", 1, "ANT", "New Ants"), ("new ants", 1, "ANT", "New Ants"), ("bee", 1, "BEE", "Bees"), ("cat", 2, "CAT", "Cats")]
    return spark.createDataFrame(rows, "alias string, league_id long, team_id string, team_name string")


REQUEST = "request_id long, home_team string, away_team string, favorite_team string, season int, week int, month int, day_of_week int, spread double, over_under double, " \
    "temperature double, wind_speed double, humidity double, is_playoff boolean, is_indoor boolean, is_rain boolean, is_snow boolean, error string"


def requested(spark, *rows):
    names = [part.split()[0] for part in REQUEST.split(", ")]
    return spark.createDataFrame([tuple({"request_id": i, **row}.get(n) for n in names) for i, row in enumerate(rows)], REQUEST)


def test_teams_are_found_in_any_case(spark, aliases):
    asked = requested(
        spark, {"home_team": " ANTS\t", "away_team": "bee", "favorite_team": "Cat"}, {"home_team": "ant", "away_team": "New ants"},
        {"home_team": "dogs", "away_team": "bee", "error": "homeTeam"},
    )
    found = {r.request_id: r for r in requests.resolve_request_teams(asked, aliases).collect()}
    assert [found[i].resolved for i in range(3)] == [True, False, False]
    assert (found[0].home_league_id, found[0].home_team_id, found[0].home_team_name, found[0].favorite_team_id) == (1, "ANT", "New Ants", "CAT")
    assert found[2].home_team_id is None and found[2].away_team_name == "Bees"


def test_request_gaps_are_filled(spark, aliases):
    asked = requested(
        spark, {"home_team": "ant", "away_team": "bee"},
        {"home_team": "bee", "away_team": "dogs", "favorite_team": "ant", "season": 2001, "week": 3, "month": 9, "day_of_week": 0, "spread": 2.0, "over_under": 50.0,
         "temperature": 1.0, "wind_speed": 2.0, "humidity": 3.0, "is_playoff": True, "is_indoor": False, "is_rain": True, "is_snow": False},
        {"error": "bad json"}, {"home_team": "bee", "away_team": "ant", "favorite_team": "dogs"},
    )
    weather = spark.createDataFrame([("ANT", 40.0, None, 55.0, 1, 1, 0)], "abbr string, temperature double, wind_speed double, humidity double, is_indoor int, is_rain int, is_snow int")
    teams = spark.createDataFrame([("New Ants", 7), ("Bees", 9)], "team_name string, team_num int")
    favorites = spark.createDataFrame([("ANT", 4), ("BEE", 5)], "favorite_id string, favorite_num int")
    season = spark.createDataFrame([(2018,)], "latest_scored_season int")
    rows = requests.request_features(requests.resolve_request_teams(asked, aliases), weather, teams, favorites, season).collect()
    found = {r.request_id: tuple(r)[1:] for r in rows}
    assert rows[0].__fields__ == ["request_id", *FEATURES]
    assert found == {
        0: (2018, 8, 0, 11, 6, 7, 9, 4, -4.5, 4.5, 42.0, 23.25, 18.75, 0, 0, 40.0, 8.0, 55.0, 1, 1, 0),
        1: (2001, 3, 1, 9, 0, 9, 0, 4, 2.0, 2.0, 50.0, 24.0, 26.0, 0, 0, 1.0, 2.0, 3.0, 0, 1, 0),
        3: (2018, 8, 0, 11, 6, 9, 7, 0, -4.5, 4.5, 42.0, 23.25, 18.75, 0, 0, 62.0, 8.0, 69.0, 0, 0, 0),
    }


def test_spread_and_winner_picks(spark):
    # The predicted home spread of equal ratings is -3.
    cases = [(-3.5, 3.5, "HOM", -3.5, "AWY", "AWY (+3.5)"), (2.0, -2.0, "AWY", -2.0, "HOM", "HOM (+2)"), (-3.0, 3.0, "HOM", -3.0, "PICK", "HOM (-3)"), (None, None, None, None, None, None)]
    rows = [(i, 1000, 1000, "HOM", "AWY", *case[:4], 0.7, 0.3) for i, case in enumerate(cases)]
    games = spark.createDataFrame(rows, "i int, home_rating int, away_rating int, team_home_id string, team_away_id string, spread_home double, spread_away double, "
                                        "team_favorite_id string, spread_favorite double, home_win_prob double, away_win_prob double")
    found = picks.winner_pick(picks.spread_pick(games)).orderBy("i").collect()
    assert [(r.spread_pick_id, r.spread_pick) for r in found] == [case[4:] for case in cases]
    assert {(r.winner_pick_id, r.winner_pick) for r in found} == {("HOM", "HOM (70%)")}
    even = picks.winner_pick(games.withColumns({"home_win_prob": F.lit(0.345), "away_win_prob": F.lit(0.655)})).first()
    assert even.winner_pick == "AWY (66%)"


def test_form_total_and_crosstab(spark):
    points = spark.createDataFrame([(20.0, 21.0, 22.0, 20.1), (20.0, None, 22.0, 20.0)], ", ".join(f"{side}_avg_pts_{way}_lag16 double" for side in ("home", "away") for way in ("for", "against")))
    assert [r.score_predicted for r in picks.form_total(points).collect()] == [41.6, None]
    made = [(1, "Over", "Over"), (1, "Over", "Over"), (1, "Push", "Under"), (1, None, "Over"), (2, "Over", None)]
    counts = picks.total_pick_crosstab(spark.createDataFrame(made, "league_id long, over_under_result string, total_pick string")).collect()
    assert {tuple(r)[:3]: r.games for r in counts if r.games} == {(1, "Over", "Over"): 2, (1, "Push", "Under"): 1}
    assert len(counts) == 6


def test_betting_rows_are_split_by_season(spark):
    rows = [(season, result) for season in (1979, 1980, 2012, 2013) for result in ("Over", "Under", "Push", None)]
    found = betting.model_rows(spark.createDataFrame(rows, "season int, over_under_result string")).collect()
    assert sorted(map(tuple, found)) == sorted((s, r, "train" if s < 2013 else "test") for s in (1980, 2012, 2013) for r in ("Over", "Under"))
