"""Betting models fitted on history and checked on later seasons: the
over/under tree, the three-class cover tree for the favorite, and the
least-squares model of the away-minus-home margin, with their summaries."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sideline.models.trees import Tree, fit_tree

# Seasons: train is after FIRST and up to LAST, test is after LAST.
TRAIN_AFTER, TRAIN_LAST = 1979, 2012
UNIT_LEVELS = ["strong", "weak"]
KEY = ["league_id", "game_date", "team_home", "team_away"]
LAGGED = ["home_avg_pts_for_lag16", "home_avg_pts_against_lag16", "away_avg_pts_for_lag16", "away_avg_pts_against_lag16"]
UNIT_TYPES = ["home_offense_type", "home_defense_type", "away_offense_type", "away_defense_type"]
WEATHER = ["weather_cold", "weather_wind_bad", "weather_rain", "weather_snow", "weather_fog"]


def model_rows(games: DataFrame) -> DataFrame:
    """Games with a decided total, tagged train or test by season."""
    rows = games.filter(F.col("over_under_result").isin("Over", "Under"))
    s = F.col("season")
    part = F.when((s > TRAIN_AFTER) & (s <= TRAIN_LAST), "train").when(s > TRAIN_LAST, "test")
    return rows.withColumn("part", part).filter(F.col("part").isNotNull())


def _fit_predict(rows: DataFrame, label: str, numeric: list[str], categorical: list[str]) -> tuple[Tree, DataFrame]:
    tree = fit_tree(rows.filter(F.col("part") == "train"), label, numeric, categorical)
    return tree, rows.filter(F.col("part") == "test").select(*KEY, label, tree.predicted.alias("predicted"))


def total_tree(rows: DataFrame) -> tuple[Tree, DataFrame]:
    """Over/under classification tree, and its predictions of the test games."""
    return _fit_predict(rows, "over_under_result", TOTAL_NUMERIC, UNIT_TYPES)


def favorite_result(games: DataFrame) -> Column:
    """The favorite side's spread result under the original push rules."""
    home_fav = F.coalesce(F.col("team_favorite_id") == F.col("team_home_id"), F.lit(False))
    return F.when(home_fav, F.col("home_spread_result")).otherwise(F.col("away_spread_result"))


def cover_tree(rows: DataFrame) -> tuple[Tree, DataFrame]:
    """Three-class tree for the favorite's spread result, and its predictions of the test games."""
    rows = rows.withColumn("favorite_result", favorite_result(rows)).filter(F.col("favorite_result").isNotNull())
    rows = rows.withColumn("home_favorite", F.coalesce(F.col("team_favorite_id") == F.col("team_home_id"), F.lit(False)))
    return _fit_predict(rows, "favorite_result", COVER_NUMERIC, [])


MARGIN_NUMERIC = ["last_week", "division_game", "home_elo_pre", "away_elo_pre", "home_favorite",
                  "weather_wind_bad", "weather_cold", "weather_rain"]
MARGIN_UNITS = ["home_offense_type", "away_defense_type", "away_offense_type", "home_defense_type"]


def margin_design(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Predictors of the margin model with unit types as strong/weak dummies
    against neutral; rows with a null predictor are left out."""
    rows = rows.withColumn("home_favorite", F.coalesce(F.col("team_favorite_id") == F.col("team_home_id"), F.lit(False)))
    cols = [F.col(c).cast("double").alias(c) for c in MARGIN_NUMERIC]
    names = list(MARGIN_NUMERIC)
    for u in MARGIN_UNITS:
        for level in UNIT_LEVELS:
            cols.append(F.when(F.col(u).isNull(), None).otherwise((F.col(u) == level).cast("double")).alias(f"{u}_{level}"))
            names.append(f"{u}_{level}")
    design = rows.select(*KEY, "part", (F.col("score_away") - F.col("score_home")).alias("margin"), *cols)
    return design.dropna(subset=names), names


def independent_columns(rows: DataFrame, names: list[str], tolerance: float = 1e-10) -> list[str]:
    """The ``names`` that add something to those before them.

    All sums of products meet in one matrix, whatever the number of rows. Taking a
    column's part out of the others leaves next to nothing of one that depends on it;
    a constant has nothing from the start."""
    means = rows.agg(*[F.avg(c).alias(c) for c in names]).first()
    centred = [F.col(c) - F.lit(means[c]) for c in names]
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    sums = rows.agg(*[F.sum(centred[i] * centred[j]) for i, j in pairs]).first()
    left = np.zeros((len(names), len(names)))
    for (i, j), total in zip(pairs, sums, strict=True):
        left[i, j] = left[j, i] = total or 0.0
    whole, kept = left.diagonal().copy(), []
    for j, name in enumerate(names):
        if left[j, j] > tolerance * whole[j]:
            kept.append(name)
            left -= np.outer(left[:, j], left[j]) / left[j, j]
    return kept


def margin_regression(rows: DataFrame):
    """Least squares of the away-minus-home margin; returns (model, names, test predictions).

    Predictors that are constant over the train rows or follow from those before them
    would make the normal equations singular. They get no coefficient, which changes no
    prediction; ``names`` are the others."""
    design, names = margin_design(rows)
    train = design.filter(F.col("part") == "train").withColumn("margin", F.col("margin").cast("double"))
    names = independent_columns(train, names)
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="margin", solver="normal", regParam=0.0, fitIntercept=True)
    model = lr.fit(assembler.transform(train))
    test = model.transform(assembler.transform(design.filter(F.col("part") == "test")))
    return model, names, test.select(*KEY, F.col("margin").cast("int").alias("margin"), F.col("prediction").alias("predicted_margin"))


TOTAL_NUMERIC = ["home_elo_pre", "away_elo_pre", *LAGGED, *WEATHER]
COVER_NUMERIC = ["division_game", "home_favorite", "first_week", "is_sunday", "game_month",
                 "home_elo_pre", "away_elo_pre", *LAGGED, *WEATHER]


# Everything that the three models read.
MODEL_COLUMNS = list(dict.fromkeys([
    *KEY, "part", "over_under_result", "home_spread_result", "away_spread_result", "team_favorite_id", "team_home_id",
    "score_home", "score_away", *TOTAL_NUMERIC, *UNIT_TYPES, *(c for c in COVER_NUMERIC + MARGIN_NUMERIC if c != "home_favorite"),
]))


def tree_summary(name: str, tree: Tree) -> list[tuple]:
    """Depth, node count, a rule for each node and the importances of a fitted tree."""
    depth = max((node.number.bit_length() - 1 for node in tree.nodes), default=0)
    rows = [(name, "depth", None, float(depth), None), (name, "nodes", None, float(len(tree.nodes)), None)]
    rows += [(name, "rule", str(node.number), float(node.games), f"{node.rule or 'all games'}: {node.predicted}") for node in tree.nodes]
    return rows + [(name, "importance", predictor, share, None) for predictor, share in tree.importances().items()]


def tree_nodes(tree: Tree) -> list[tuple]:
    """Number, rule, games, predicted class, errors and whether it is a leaf, for each node."""
    return [(node.number, node.rule, node.games, node.predicted, node.errors, node.split_on is None) for node in tree.nodes]


def regression_summary(model, names: list[str]) -> list[tuple]:
    """R² and, for each predictor, its coefficient with standard error, t and p value:
    null for predictors that depend on others."""
    s = model.summary
    terms = [*names, "(intercept)"]
    found = zip([*model.coefficients.toArray(), model.intercept], s.coefficientStandardErrors, s.tValues, s.pValues, strict=True)
    by_term = dict(zip(terms, found, strict=True))
    every = MARGIN_NUMERIC + [f"{unit}_{level}" for unit in MARGIN_UNITS for level in UNIT_LEVELS]
    m = "margin_regression"
    rows = [(m, "r2", None, float(s.r2), None), (m, "r2_adjusted", None, float(s.r2adj), None)]
    for term in [*every, "(intercept)"]:
        for statistic, value in zip(("coefficient", "std_error", "t_value", "p_value"), by_term.get(term, (None,) * 4), strict=True):
            rows.append((m, statistic, term, None if value is None else float(value), None))
    return rows


def confusion_counts(predictions: DataFrame, label: str, classes: list[str]) -> DataFrame:
    """Games per actual and predicted class, zero counts included, and the share of
    games predicted right (null without any). Games without an actual class don't count."""
    every = predictions.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, classes))).alias("actual"), F.lit(0).alias("n")
    ).select("actual", F.explode(F.array(*map(F.lit, classes))).alias("predicted"), "n")
    found = predictions.filter(F.col(label).isNotNull()).select(F.col(label).alias("actual"), "predicted", F.lit(1).alias("n"))
    counts = found.unionByName(every).groupBy("actual", "predicted").agg(F.sum("n").alias("games"))
    # One row per pair of classes, so the window holds a handful of rows.
    whole = Window.partitionBy()
    right = F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("games"))).over(whole)
    return counts.select("*", F.try_divide(right, F.sum("games").over(whole)).alias("accuracy"))


def class_statistics(counts: DataFrame) -> DataFrame:
    """How well a model tells each class from the others, from its ``confusion_counts``.

    Per ``model`` and ``label``: games of the class and games predicted as it, sensitivity
    and specificity; per model the largest class's share of all games and kappa, the
    agreement beyond chance. A value that would divide by zero is null."""
    games = F.col("games")
    sides = counts.select("model", "games", F.inline(F.array(
        F.struct(F.col("actual").alias("label"), games.alias("of_class"), F.lit(0).alias("named"), F.when(F.col("actual") == F.col("predicted"), games).otherwise(0).alias("right")),
        F.struct(F.col("predicted").alias("label"), F.lit(0).alias("of_class"), games.alias("named"), F.lit(0).alias("right")),
    )))
    found = sides.groupBy("model", "label").agg(*(F.sum(c).alias(c) for c in ("of_class", "named", "right")))
    # One row for each class of a model.
    model = Window.partitionBy("model")
    total = F.sum("of_class").over(model)
    found = found.withColumns({
        "total": total,
        "accuracy": F.try_divide(F.sum("right").over(model), total),
        "chance": F.try_divide(F.sum(F.col("of_class") * F.col("named")).over(model), total * total),
        "no_information_rate": F.try_divide(F.max("of_class").over(model), total),
    })
    others = F.col("total") - F.col("of_class")
    return found.select(
        "model", "label", F.col("of_class").alias("games"), F.col("named").alias("predicted_games"),
        F.try_divide("right", "of_class").alias("sensitivity"),
        F.try_divide(others - F.col("named") + F.col("right"), others).alias("specificity"),
        "no_information_rate",
        F.try_divide(F.col("accuracy") - F.col("chance"), 1 - F.col("chance")).alias("kappa"),
    )
