"""Elo ratings folded over each league's games in date order.

A rating depends on both teams' earlier games, so no window or per-team
grouping computes it: each league is one sequential fold. Leagues are folded
in parallel. Spark sorts each league's games, and the fold reads them in
batches, so it holds a league's ratings but never its games. A league's history
is cut into date ranges folded in turn. After each range the ratings table is
written to the run folder; a stopped run resumes from the last finished
range and gives the same result.

Rating rule: P(home) = Phi((Rh - Ra) / (200 sqrt 2)); S = 1, 0.5 or 0 as the
home side wins, ties or loses; the home side moves to round(Rh + K (S - P))
and the away side to round(Ra - K (S - P)), halves to even. No home
advantage, margin or season reset.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sideline.session import new_run_dir, path_exists

# The fold runs in Python workers; ship this module's code with it so workers
# need only pandas, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ELO_START = 1000
ELO_K = 100
# Calendar years of games folded per step, after which a stopped run can resume.
YEARS_PER_RANGE = 5
# Step sizes and home advantages that elo_tuning compares.
TRIED_STEPS = range(4, 101, 4)
TRIED_ADVANTAGES = range(0, 101, 5)

RATED_COLUMNS = [
    "league_id", "game_date", "team_home", "team_away",
    "home_elo_pre", "away_elo_pre", "home_elo_post", "away_elo_post",
]
_INPUT_COLUMNS = ["league_id", "game_date", "team_home", "team_away", "home", "away", "outcome", "team", "rating"]

_FOLD_SCHEMA = (
    "league_id long, game_date date, team_home string, team_away string, "
    "home_elo_pre int, away_elo_pre int, home_elo_post int, away_elo_post int, team string, rating int"
)


def expected_score(rating: float, opponent: float) -> float:
    """Phi((rating - opponent) / (200 sqrt 2)), exact."""
    return 0.5 * math.erfc(-(rating - opponent) / (200.0 * math.sqrt(2.0)) / math.sqrt(2.0))


def fold_sorted(batches: Iterable[pd.DataFrame], start: int = ELO_START, k: float = ELO_K) -> Iterator[pd.DataFrame]:
    """Fold games over the ratings of their leagues, batch by batch.

    Rows come league by league: first the league's ratings so far (team, rating; no
    game date), then its games in order, with team ids home and away and outcome (1,
    0.5 or 0 for the home side). Gives the rated games and, where a league ends, its
    new ratings. Only one batch and one league's ratings are held at a time.
    """
    league, ratings = None, {}

    def state_rows():
        return [(league, None, None, None, None, None, None, None, team, rating) for team, rating in ratings.items()]

    for batch in batches:
        rows = []
        for of, date, home_name, away_name, h, a, s, team, rating in zip(*(batch[c] for c in _INPUT_COLUMNS)):
            if of != league:
                rows += state_rows()
                league, ratings = of, {}
            if isinstance(team, str):
                ratings[team] = int(rating)
                continue
            rh, ra = ratings.get(h, start), ratings.get(a, start)
            shift = k * (s - expected_score(rh, ra))
            ratings[h], ratings[a] = int(round(rh + shift)), int(round(ra - shift))
            rows.append((of, date, home_name, away_name, rh, ra, ratings[h], ratings[a], None, None))
        yield _frame(rows)
    yield _frame(state_rows())


def _frame(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame.from_records(rows, columns=[*RATED_COLUMNS, "team", "rating"])
    return out.astype({"league_id": "Int64"} | dict.fromkeys([*RATED_COLUMNS[4:], "rating"], "Int32"))


def elo_inputs(rateable: DataFrame, years_per_range: int = YEARS_PER_RANGE, carried: Iterable[Column] = ()) -> DataFrame:
    """The fold's inputs: game key, team ids, home outcome and date range."""
    h, a = F.col("score_home"), F.col("score_away")
    return rateable.select(
        "league_id", "game_date", "team_home", "team_away",
        F.col("team_home_id").alias("home"),
        F.col("team_away_id").alias("away"),
        F.when(h > a, 1.0).when(h == a, 0.5).otherwise(0.0).alias("outcome"),
        F.floor(F.year("game_date") / years_per_range).cast("int").alias("date_range"),
        *carried,
    )


def elo_ratings(
    rateable: DataFrame,
    run_dir: str | None = None,
    years_per_range: int = YEARS_PER_RANGE,
    start: int = ELO_START,
    k: float = ELO_K,
) -> DataFrame:
    """Pre- and post-game ratings of every game with both team ids known.

    Runs the fold eagerly, writing inputs and per-range results under
    ``run_dir`` (a fresh folder below spark.checkpoint.dir by default).
    Passing the folder of an earlier, stopped run resumes it; ranges already
    finished are not folded again. The folder must belong to the same input.
    """
    spark = rateable.sparkSession
    run = run_dir or new_run_dir(spark, "elo")
    inputs_path = f"{run}/inputs"
    if not path_exists(spark, f"{inputs_path}/_SUCCESS"):
        elo_inputs(rateable, years_per_range).write.mode("overwrite").partitionBy("date_range").parquet(inputs_path)
    inputs = spark.read.parquet(inputs_path)
    ranges = sorted(r["date_range"] for r in inputs.select("date_range").distinct().collect())

    def fold(batches):
        return fold_sorted(batches, start, k)

    previous = None
    for step in ranges:
        out_path = f"{run}/ratings/date_range={step}"
        if not path_exists(spark, f"{out_path}/_SUCCESS"):
            rows = inputs.filter(F.col("date_range") == step).drop("date_range")
            if previous is None:
                rows = rows.withColumns({"team": F.lit(None).cast("string"), "rating": F.lit(None).cast("int")})
            else:
                state = spark.read.parquet(previous).filter(F.col("team").isNotNull())
                rows = rows.unionByName(state.select("league_id", "team", "rating"), allowMissingColumns=True)
            # Ratings have no date, so they sort before their league's games.
            ordered = rows.select(*_INPUT_COLUMNS).repartition("league_id").sortWithinPartitions(
                "league_id", "game_date", "team_home", "team_away"
            )
            folded = ordered.mapInPandas(fold, _FOLD_SCHEMA)
            folded.write.mode("overwrite").parquet(out_path)
        previous = out_path
    if previous is None:
        return spark.createDataFrame([], ", ".join(
            ["league_id long", "game_date date", "team_home string", "team_away string"]
            + [f"{c} int" for c in RATED_COLUMNS[4:]]
        ))
    return spark.read.parquet(f"{run}/ratings").filter(F.col("team").isNull()).select(*RATED_COLUMNS)


def _expected_scores(most: int) -> np.ndarray:
    """``expected_score`` of every whole rating difference from -``most`` to ``most``."""
    return np.array([expected_score(d, 0) for d in range(-most, most + 1)])


def tune_sorted(batches: Iterable[pd.DataFrame], steps: range = TRIED_STEPS, advantages: range = TRIED_ADVANTAGES, start: int = ELO_START) -> Iterator[pd.DataFrame]:
    """Fold games, league by league and in order, once for all ``steps``, and sum each
    pair's squared errors. Only the current league's ratings and sums are held."""
    k, extra, most = np.array(steps), np.array(advantages), 8192
    scores = _expected_scores(most)

    def chance(difference: np.ndarray) -> np.ndarray:
        return scores[np.clip(difference, -most, most) + most]

    league, games, errors, ratings = None, 0, 0.0, {}

    def finished() -> pd.DataFrame:
        tried = pd.MultiIndex.from_product([steps, advantages], names=["k", "advantage"]).to_frame(index=False)
        return tried.assign(league_id=league, games=games, squared_error=np.ravel(errors / games))[["league_id", "k", "advantage", "games", "squared_error"]]

    for batch in batches:
        for of, h, a, s, neutral in zip(*(batch[c] for c in ("league_id", "home", "away", "outcome", "neutral")), strict=True):
            if of != league:
                if games:
                    yield finished()
                league, games, errors, ratings = of, 0, 0.0, {}
            rh, ra = (ratings.get(team, np.full(len(k), start)) for team in (h, a))
            shift = k * (s - chance(rh - ra))
            ratings[h], ratings[a] = np.rint(rh + shift).astype(int), np.rint(ra - shift).astype(int)
            errors = errors + (chance((rh - ra)[:, None] + (0 if neutral else extra)) - s) ** 2
            games += 1
    if games:
        yield finished()


def elo_tuning(rateable: DataFrame) -> DataFrame:
    """Mean squared error of the home-win probability per league, step size ``k`` and home
    ``advantage`` (none at neutral sites), with the ``best`` pair of each league.

    The advantage changes the prediction, never the ratings."""
    rows = elo_inputs(rateable, carried=[F.coalesce("stadium_neutral", F.lit(False)).alias("neutral")])
    ordered = rows.repartition("league_id").sortWithinPartitions("league_id", "game_date", "team_home", "team_away")
    found = ordered.mapInPandas(lambda batches: tune_sorted(batches), "league_id long, k int, advantage int, games long, squared_error double")
    rank = F.row_number().over(Window.partitionBy("league_id").orderBy("squared_error", "k", "advantage"))
    return found.withColumn("best", rank == 1)
