"""Elo ratings against a plain sequential fold, and resuming a stopped run."""

import math
import uuid

import pytest
from pyspark.sql import functions as F

from sideline.operators import elo
from sideline.operators.team_games import rateable_games
from sideline.plans.game_data import GameData
from sideline.session import checkpoint_root, path_exists


def brute_force(games):
    ratings, out = {}, {}
    for g in sorted(games, key=lambda r: (r["league_id"], r["game_date"], r["team_home"], r["team_away"])):
        key = (g["league_id"],)
        h, a = key + (g["team_home_id"],), key + (g["team_away_id"],)
        rh, ra = ratings.get(h, 1000), ratings.get(a, 1000)
        p = 0.5 * math.erfc(-(rh - ra) / (200 * math.sqrt(2)) / math.sqrt(2))
        s = 1.0 if g["score_home"] > g["score_away"] else 0.5 if g["score_home"] == g["score_away"] else 0.0
        nh, na = round(rh + 100 * (s - p)), round(ra - 100 * (s - p))
        ratings[h], ratings[a] = nh, na
        out[(g["league_id"], g["game_date"], g["team_home"], g["team_away"])] = (rh, ra, nh, na)
    return out


def test_matches_sequential_fold_and_resumes(spark, small_tables):
    data = GameData(spark, small_tables)
    rateable = rateable_games(data.played)
    expected = brute_force([r.asDict() for r in rateable.collect()])
    run = f"{checkpoint_root(spark)}/elo-test-{uuid.uuid4().hex[:8]}"
    got = elo.elo_ratings(rateable, run_dir=run, years_per_range=3)
    rows = {(r["league_id"], r["game_date"], r["team_home"], r["team_away"]):
            (r["home_elo_pre"], r["away_elo_pre"], r["home_elo_post"], r["away_elo_post"]) for r in got.collect()}
    assert rows == expected
    again = elo.elo_ratings(rateable, run_dir=run, years_per_range=3)
    assert again.count() == len(expected)
    zero_sum = got.agg(F.sum(F.col("home_elo_post") + F.col("away_elo_post") - F.col("home_elo_pre") - F.col("away_elo_pre"))).first()[0]
    assert abs(zero_sum) <= got.count()


def test_resume_after_partial_run(spark, small_tables, monkeypatch):
    """A run stopped after some ranges folds only the rest, with the same ratings."""
    rateable = rateable_games(GameData(spark, small_tables).played)
    full = {tuple(r) for r in elo.elo_ratings(rateable, years_per_range=4).collect()}
    run = f"{checkpoint_root(spark)}/elo-partial-{uuid.uuid4().hex[:8]}"

    def stop_at_third_range(session, path):
        if len({p.split("date_range=")[1] for p in asked + [path] if "date_range=" in p}) > 2:
            raise RuntimeError("stopped")
        asked.append(path)
        return path_exists(session, path)

    asked = []
    with monkeypatch.context() as stopping:
        stopping.setattr(elo, "path_exists", stop_at_third_range)
        with pytest.raises(RuntimeError, match="stopped"):
            elo.elo_ratings(rateable, run_dir=run, years_per_range=4)

    finished = set(spark.read.parquet(f"{run}/ratings").inputFiles())
    resumed = elo.elo_ratings(rateable, run_dir=run, years_per_range=4)
    assert {tuple(r) for r in resumed.collect()} == full
    assert finished < set(spark.read.parquet(f"{run}/ratings").inputFiles())
