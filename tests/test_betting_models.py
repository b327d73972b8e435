"""Pruned trees and the margin regression on rows with a planted signal."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sideline.models import betting as bet
from sideline.models import trees
from sideline.models.trees import fit_tree


@pytest.fixture(scope="module")
def signal(spark):
    """Games made up for the test: high ratings at dry weak-defense games go over."""
    rng = random.Random(8)
    rows = []
    for i in range(3000):
        rating, rain, defense = rng.randrange(800, 1200), rng.random() < 0.3, rng.choice(["strong", "weak", "neutral", None])
        over = rating > 1000 and not rain and defense in ("weak", None)
        label = ("Over" if over else "Under") if rng.random() < 0.9 else rng.choice(["Over", "Under"])
        rows.append((i, float(rating) if i % 50 else None, rain, defense, rng.random(), label if i % 100 else None))
    return spark.createDataFrame(rows, "id int, rating double, rain boolean, defense string, noise double, label string").cache()


def test_a_planted_signal_is_found_and_noise_pruned(signal):
    tree = fit_tree(signal, "label", ["rating", "rain", "noise"], ["defense"])
    assert {node.split_on for node in tree.nodes if node.split_on} == {"rating", "rain", "defense"}
    assert set(tree.importances()) == {"rating", "rain", "defense"} and sum(tree.importances().values()) == pytest.approx(1)
    rules = " ".join(node.rule or "" for node in tree.nodes)
    assert "defense in (weak, missing)" in rules and "rain = true" in rules and "or missing" in rules
    expected = F.expr("case when rating > 1000 and not rain and coalesce(defense, 'weak') = 'weak' then 'Over' else 'Under' end")
    agreed = signal.where("rating is not null and abs(rating - 1000) > 5").select(F.avg((tree.predicted == expected).cast("int"))).first()[0]
    assert agreed > 0.99


def test_only_the_smaller_of_two_children_is_counted(signal, monkeypatch):
    asked, count = [], trees._class_counts

    def watched(rows, grown, counted, *sizes):
        found = count(rows, grown, counted, *sizes)
        parents = {child: node for node in grown if node.split for child in node.children}
        for at, table in zip(counted, found, strict=True):
            assert (table.sum(1) == grown[at].counts).all()
            assert at == 0 or 2 * grown[at].counts.sum() <= parents[at].counts.sum()
        asked.append(len(counted))
        return found

    monkeypatch.setattr(trees, "_class_counts", watched)
    tree = fit_tree(signal, "label", ["rating", "rain", "noise"], ["defense"])
    check_laws(tree, signal, "label")
    assert len(asked) > 2


def check_laws(tree, rows, label, complexity=0.01):
    nodes = {node.number: node for node in tree.nodes}
    root = nodes[1]
    assert root.games == rows.where(F.col(label).isNotNull()).count() and root.rule is None

    def below(number):
        node = nodes[number]
        if node.split_on is None:
            assert number == 1 or node.games >= 7
            return node.errors, 1
        assert node.games >= 20 and node.games == nodes[2 * number].games + nodes[2 * number + 1].games
        (a, n), (b, m) = below(2 * number), below(2 * number + 1)
        assert node.errors - a - b >= complexity * root.errors * (n + m - 1) - 1e-9
        return a + b, n + m

    errors, leaves = below(1)
    assert len(nodes) == 2 * leaves - 1
    # Counted again from the predictions, the errors are those of the leaves.
    assert rows.where(F.col(label) != tree.predicted).count() == errors


@pytest.mark.parametrize("complexity", [0.001, 0.01, 0.1])
def test_every_kept_leaf_pays(signal, complexity):
    tree = fit_tree(signal, "label", ["rating", "rain", "noise"], ["defense"], complexity=complexity)
    check_laws(tree, signal, "label", complexity)


def test_rows_without_signal_classes_or_labels(signal):
    noise = signal.withColumn("label", F.when(F.xxhash64("id") % 3 == 0, "Over").otherwise("Under"))
    tree = fit_tree(noise, "label", ["rating", "rain", "noise"], ["defense"])
    check_laws(tree, noise, "label")
    assert [(n.predicted, n.split_on) for n in tree.nodes] == [("Under", None)]
    one = fit_tree(signal.where("label = 'Over'"), "label", ["rating"], [])
    assert [(n.predicted, n.errors) for n in one.nodes] == [("Over", 0)]
    assert fit_tree(signal.where("label is null"), "label", ["rating"], []).nodes == []


def test_only_nodes_that_may_pay_are_grown(spark, monkeypatch):
    levels, count = [], trees._class_counts
    monkeypatch.setattr(trees, "_class_counts", lambda rows, grown, level, *sizes: levels.append(len(level)) or count(rows, grown, level, *sizes))
    noise = spark.range(20000).selectExpr("rand(1) as a", "rand(2) as b", "if(rand(3) < 0.5, 'Over', 'Under') as label").localCheckpoint()
    check_laws(fit_tree(noise, "label", ["a", "b"], [], complexity=0.05), noise, "label", 0.05)
    assert levels[0] == 1 and max(levels) <= 1 / 0.05


def test_class_statistics_by_hand(spark):
    counts = [("m", "a", "a", 30), ("m", "a", "b", 10), ("m", "b", "a", 20), ("m", "b", "b", 40), ("flat", "a", "a", 6), ("flat", "a", "b", 0), ("flat", "b", "a", 4), ("flat", "b", "b", 0)]
    rows = spark.createDataFrame(counts, "model string, actual string, predicted string, games long")
    found = {(r.model, r.label): tuple(r)[2:] for r in bet.class_statistics(rows).collect()}
    # accuracy 0.7, by chance 0.4 * 0.5 + 0.6 * 0.5
    assert found["m", "a"] == pytest.approx((40, 50, 0.75, 40 / 60, 0.6, 0.4))
    assert found["m", "b"] == pytest.approx((60, 50, 40 / 60, 0.75, 0.6, 0.4))
    assert found["flat", "a"] == pytest.approx((6, 10, 1, 0, 0.6, 0))
    assert found["flat", "b"] == pytest.approx((4, 0, 0, 1, 0.6, 0))


def test_dependent_predictors_get_no_coefficient(spark):
    rng = np.random.default_rng(4)
    n = 400
    ratings, flags = rng.integers(800, 1200, (n, 2)), rng.random((n, 5)) < 0.4
    units = rng.choice(["strong", "weak", "neutral"], (n, 4))
    margin = np.rint((ratings[:, 1] - ratings[:, 0]) / 20 + 5 * flags[:, 0] + rng.normal(size=n) * 3).astype(int)
    # Cold and windy are the same here, and it never rains.
    rows = [
        (1, i, "h", "a", "train" if i % 4 else "test", 100, int(100 + margin[i]), bool(flags[i, 0]), bool(flags[i, 1]), *map(int, ratings[i]),
         "H" if flags[i, 2] else "A", "H", bool(flags[i, 3]), bool(flags[i, 3]), False, *map(str, units[i]))
        for i in range(n)
    ]
    columns = "league_id long, game_date int, team_home string, team_away string, part string, score_home int, score_away int, last_week boolean, division_game boolean, " \
        "home_elo_pre int, away_elo_pre int, team_favorite_id string, team_home_id string, weather_wind_bad boolean, weather_cold boolean, weather_rain boolean, " \
        "home_offense_type string, away_defense_type string, away_offense_type string, home_defense_type string"
    model, names, predicted = bet.margin_regression(spark.createDataFrame(rows, columns))
    assert "weather_wind_bad" in names and not {"weather_cold", "weather_rain"} & set(names)
    summary = {(r[1], r[2]): r[3] for r in bet.regression_summary(model, names)}
    assert summary["coefficient", "weather_cold"] is None and summary["std_error", "weather_wind_bad"] > 0

    dummies = [(units[:, k] == level) for k in range(4) for level in bet.UNIT_LEVELS]
    design = np.column_stack([np.ones(n), flags[:, 0], flags[:, 1], ratings, flags[:, 2], flags[:, 3], *dummies]).astype(float)
    train = np.arange(n) % 4 > 0
    fit, *_ = np.linalg.lstsq(design[train], margin[train], rcond=None)
    assert summary["coefficient", "last_week"] == pytest.approx(fit[1])
    found = {r.game_date: r.predicted_margin for r in predicted.collect()}
    assert found == pytest.approx({i: design[i] @ fit for i in range(n) if not train[i]})
