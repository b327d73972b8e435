"""Merged history, and reviews of ratings and lines."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sideline import jobs
from sideline.models.betting import confusion_counts
from sideline.operators import reviews
from sideline.operators.games import with_results
from sideline.operators.picks import elo_by_side
from sideline.operators.reviews import head_to_head
from sideline.plans.game_data import GameData, GameHistoryData
from sideline.sources.feed import current_games, current_games_from_csv, game_history
from sideline.sources.tables import GAME_FEED, read_table

KEY = ["league_id", "game_date", "team_home", "team_away"]


def delivered(spark, *games):
    """Delivered rows from (date, season, week, home score, hour of delivery)."""
    made = [
        {"league_id": 1, "schedule_date": date, "schedule_season": season, "schedule_week": week, "team_home": "Ants",
         "team_away": "Bees", "score_home": score, "delivered_at": dt.datetime(2001, 1, 1, hour)}
        for date, season, week, score, hour in games
    ]
    return spark.createDataFrame([tuple(m.get(c) for c in GAME_FEED.fieldNames()) for m in made], GAME_FEED)


def test_history_takes_the_latest_row_of_either_table(spark):
    archive = delivered(
        spark, ("12/20/1987", 1987, "16", 1, 1), ("12/27/1987", 1987, "17", 2, 1), ("1/2/1994", 1993, "18", 3, 5),
        ("9/5/1999", 1999, "1", 4, 2), ("1/9/1999", 1998, "Wildcard", 5, 1), ("TBD", 1990, "2", 6, 1),
    )
    feed = delivered(spark, ("1/2/1994", 1993, "18", 30, 4), ("9/5/1999", 1999, "1", 40, 2), ("12/31/2000", 2000, "17", 7, 1))
    got = {(r["season"], r["week"]): (r["score_home"], r["first_week"], r["last_week"]) for r in game_history(archive, feed).collect()}
    assert got == {
        (1987, "16"): (1, False, True), (1987, "17"): (2, False, False), (1993, "18"): (3, False, True),
        (1999, "1"): (40, True, False), (1998, "Wildcard"): (5, False, False), (2000, "17"): (7, False, True),
    }


def test_history_keeps_what_each_table_alone_gives(spark, small_tables):
    archive, feed = read_table(spark, small_tables, "game_archive"), read_table(spark, small_tables, "game_feed")
    old, new = current_games(archive), current_games(feed)
    expected = old.join(new, KEY, "left_anti").unionByName(new.join(old, KEY, "left_anti"))
    both = old.join(new, KEY, "left_semi").select(*KEY)
    got = jobs.game_history(spark, small_tables).drop("first_week", "last_week").join(both, KEY, "left_anti")
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected.select(*got.columns)).isEmpty()


def test_csv_text_comes_back_unchanged(spark, tmp_path):
    # Made-up awkward text: quotes, separators, line breaks, outer spaces and null-like words.
    (tmp_path / "a b.csv").write_text(
        'league_id,schedule_date,team_home,team_away,stadium,weather_detail,delivered_at\n'
        '1,9/7/2003,Ants,Bees,NA,"a ""b"", c\\ \r\nd",2003-09-08T01:02:03.000004+02:00\n', newline="")
    (tmp_path / "c.csv").write_text("team_away,team_home,schedule_date,league_id\nAnts,,9/7/2003,2\n")
    (tmp_path / "notes.txt").write_text("not a delivery")
    first, second = current_games_from_csv(spark, str(tmp_path)).orderBy("league_id").collect()
    assert (first["team_home"], first["stadium"], first["weather_detail"]) == ("Ants", "NA", 'a "b", c\\ \r\nd')
    assert second["team_home"] == "" and second["team_away"] == "Ants" and second["stadium"] is None
    instant = current_games_from_csv(spark, str(tmp_path)).filter("league_id = 1").select(F.unix_micros("delivered_at")).first()[0]
    assert instant == int(dt.datetime(2003, 9, 7, 23, 2, 3, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 + 4


def test_folder_without_csv_fails(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not a delivery")
    with pytest.raises(FileNotFoundError):
        current_games_from_csv(spark, str(tmp_path))


def test_calibration_bands(spark):
    rows = [(1, 0.5, 1.0), (1, 0.59, 0.5), (1, math.nextafter(0.3, 0), 0.0), (1, 0.3, 1.0), (2, 0.95, 1.0), (2, 0.0, 0.0)]
    got = reviews.elo_calibration(spark.createDataFrame(rows, "league_id long, home_win_prob double, home_win_credit double"))
    assert sorted((r["league_id"], r["band"], r["games"], round(r["observed_rate"], 6)) for r in got.collect()) == [
        (1, 2, 1, 0.0), (1, 3, 1, 1.0), (1, 5, 2, 0.75), (2, 0, 1, 0.0), (2, 9, 1, 1.0)]


def test_rating_drift_counts_each_team_once(spark, small_tables):
    season = {tuple(r[c] for c in KEY): r for r in jobs.current_games(spark, small_tables).collect()}
    ids = {tuple(r[c] for c in KEY): r for r in jobs.enriched_games(spark, small_tables).collect()}
    ends = defaultdict(dict)
    for r in sorted(jobs.elo_ratings(spark, small_tables).collect(), key=lambda r: tuple(r[c] for c in KEY)):
        key = tuple(r[c] for c in KEY)
        teams = ends[r["league_id"], season[key]["season"]]
        teams[ids[key]["team_home_id"]], teams[ids[key]["team_away_id"]] = r["home_elo_post"], r["away_elo_post"]
    got = {(r["league_id"], r["season"]): r for r in jobs.rating_drift(spark, small_tables).collect()}
    assert got.keys() == ends.keys()
    for key, teams in ends.items():
        mean = sum(teams.values()) / len(teams)
        sd = math.sqrt(sum((x - mean) ** 2 for x in teams.values()) / len(teams))
        assert got[key]["teams"] == len(teams)
        assert got[key]["mean_elo"] == pytest.approx(mean) and got[key]["sd_elo"] == pytest.approx(sd)


def test_projected_standings(spark):
    upcoming = spark.createDataFrame(
        [(1, 2018, "A", "B", False), (1, 2018, "B", "A", True), (1, 2018, "C", "C", False), (1, 2018, "A", None, False)],
        "league_id long, season int, team_home_id string, team_away_id string, stadium_neutral boolean")
    state = spark.createDataFrame([(1, "A", 1000)], "league_id long, team string, elo_post int")
    played = spark.createDataFrame([(1, "A", 2018, 1.0), (1, "A", 2018, 0.5), (1, "A", 2017, 1.0)],
                                   "league_id long, team string, season int, win_credit double")
    got = {r["team"]: r for r in reviews.projected_standings(upcoming, state, played).collect()}
    assert got.keys() == {"A", "B"}
    assert got["A"]["wins_so_far"] == 1.5 and got["B"]["wins_so_far"] == 0.0
    assert got["A"]["expected_wins"] == pytest.approx(1.077090, abs=1e-6)
    assert got["B"]["projected_wins"] == pytest.approx(0.922910, abs=1e-6)
    assert got["A"]["games_left"] == 2


def test_confusion_counts_include_zeros(spark):
    rows = spark.createDataFrame([("Over", "Over"), ("Over", "Under"), ("Over", "Over"), (None, "Over")], "label string, predicted string")
    got = {(r["actual"], r["predicted"]): (r["games"], r["accuracy"]) for r in confusion_counts(rows, "label", ["Over", "Under"]).collect()}
    assert got == {("Over", "Over"): (2, 2 / 3), ("Over", "Under"): (1, 2 / 3), ("Under", "Over"): (0, 2 / 3), ("Under", "Under"): (0, 2 / 3)}
    assert {r["accuracy"] for r in confusion_counts(rows.limit(0), "label", ["Over", "Under"]).collect()} == {None}


def test_series_between_two_teams(spark):
    # Results made up for the test: (day, home, home score, away score, away).
    series = [(1, "B", 10, 20, "A"), (2, "A", 7, 7, "B"), (3, "B", 1, 3, "A"), (3, "A", 9, 0, "B"), (1, "a", 3, 0, "Z"), (2, "Z", 5, 5, "a"), (4, "C", 1, 0, "C")]
    rows = [(1, dt.date(2000, 1, day), home, away, home, away, a, b) for day, home, a, b, away in series]
    games = spark.createDataFrame(rows, "league_id long, game_date date, team_home string, team_away string, team_home_id string, team_away_id string, score_home int, score_away int")
    found = {tuple(r)[1:3]: tuple(r)[3:] for r in head_to_head(games).collect()}
    assert found == {
        ("A", "B"): (4, 3, 0, 1, 39, 18, dt.date(2000, 1, 3), "A", 2),
        ("Z", "a"): (2, 0, 1, 1, 5, 8, dt.date(2000, 1, 2), None, 0),
    }


def test_series_hold_every_game(spark, small_tables):
    series = jobs.head_to_head(spark, small_tables)
    sums = series.agg(F.sum("games"), F.sum(F.col("wins_a") + F.col("wins_b") + F.col("ties"))).first()
    played = GameHistoryData(spark, small_tables, keep=False).played.filter("team_home_id != team_away_id").count()
    assert tuple(sums) == (played, played) and played > 0


def test_tuning_agrees_with_the_published_ratings(spark, small_tables):
    found = jobs.elo_tuning(spark, small_tables)
    credit = F.col("home_win_credit")
    games = elo_by_side(with_results(GameData(spark, small_tables).rated_played))
    wanted = {r.league_id: (r.n, r.e) for r in games.groupBy("league_id").agg(F.count("*").alias("n"), F.avg((F.col("home_win_prob") - credit) ** 2).alias("e")).collect()}
    published = {r.league_id: (r.games, r.squared_error) for r in found.filter("k = 100 and advantage = 55").collect()}
    assert published.keys() == wanted.keys() and all(published[key] == pytest.approx(wanted[key], abs=1e-6) for key in wanted)
    leagues = found.groupBy("league_id").agg(F.count("*"), F.sum(F.col("best").cast("int")), F.min("squared_error"), F.max(F.when(F.col("best"), F.col("squared_error"))))
    assert all(row[1:3] == (525, 1) and row[3] == row[4] for row in map(tuple, leagues.collect()))
