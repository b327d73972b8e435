"""Classification trees that are pruned by cost and complexity and read as rules.

Pruning weighs each subtree against a single leaf: a leaf more must save at least
``complexity`` times the errors made without any split. A node with no more errors than
that can't save enough, whatever lies below it, so it is never split. The others are at
most 1 / ``complexity`` on each level, however large the table. A level is grown in one
pass over the rows, which only counts the classes by node, predictor and value range.
The pruned tree is a short list of nodes, and predicting with it is one column expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.session import materialize

# The classic defaults of classification trees.
COMPLEXITY = 0.01
LEAST_SPLIT, LEAST_LEAF = 20, 7
MOST_DEPTH = 30
# Candidate thresholds of a numeric predictor.
BINS = 128


class Node(NamedTuple):
    """A node of a pruned tree. The root is number 1, node n's children are 2n and
    2n + 1. ``rule`` says which rows come here from the parent, ``errors`` how many of
    ``games`` have another class than ``predicted``, and ``gain`` by how much the split
    below lowers the Gini impurity (None at a leaf)."""

    number: int
    rule: str | None
    games: int
    predicted: str
    errors: int
    gain: float | None
    split_on: str | None


class Tree(NamedTuple):
    """``nodes`` in order of their numbers, and the ``predicted`` class as an expression
    over the predictors' columns."""

    nodes: list[Node]
    predicted: Column

    def importances(self) -> dict[str, float]:
        """Each split predictor's share of the whole drop in impurity."""
        total: dict[str, float] = {}
        for node in self.nodes:
            if node.split_on:
                total[node.split_on] = total.get(node.split_on, 0.0) + node.gain * node.games
        whole = sum(total.values())
        return {name: drop / whole for name, drop in total.items() if whole}


class _Side(NamedTuple):
    test: Column
    left: str
    right: str


class _Split(NamedTuple):
    """``left`` holds the value ranges or categories that go left, by number."""

    feature: int
    left: list[int]
    gain: float


class _Grown:
    """A node while the tree grows: games by class, and its split and children if any."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.split: _Split | None = None
        self.children = (-1, -1)


class _Predictors:
    """How rows are turned into numbers of value ranges, and splits back into rules. A
    missing number counts as the mean, a missing or new category as one of its own."""

    def __init__(self, train: DataFrame, numeric: list[str], categorical: list[str], bins: int):
        self.names, self._numeric = numeric + categorical, numeric
        self._flags = {name for name, kind in train.dtypes if kind == "boolean"}
        values = [F.col(name).cast("double") for name in numeric]
        stats = [F.struct(F.coalesce(F.avg(x), F.lit(0.0)).alias("mean"), (F.count(x) < F.count("*")).alias("gaps")).alias(n) for n, x in zip(numeric, values, strict=True)]
        self._stats = train.agg(*stats).first().asDict() if numeric else {}
        indexers = [StringIndexer(inputCol=c, stringOrderType="alphabetAsc", handleInvalid="skip").fit(train) for c in categorical]
        self._categories = {c: list(found.labels) for c, found in zip(categorical, indexers, strict=True)}
        self._thresholds = self._find_thresholds(train, bins) if numeric else {}

    def _number(self, name: str) -> Column:
        return F.coalesce(F.col(name).cast("double"), F.lit(self._stats[name].mean))

    def _find_thresholds(self, train: DataFrame, bins: int) -> dict[str, list[float]]:
        """The middles between all values of a predictor that has few, else quantiles."""
        numbers = train.select(*[self._number(name).alias(name) for name in self._numeric])
        distinct = numbers.agg(*[F.approx_count_distinct(name).alias(name) for name in self._numeric]).first()
        few = [name for name in self._numeric if distinct[name] <= bins]
        many = [name for name in self._numeric if name not in few]
        found = {}
        if few:
            for name, values in numbers.agg(*[F.sort_array(F.collect_set(name)).alias(name) for name in few]).first().asDict().items():
                found[name] = [(a + b) / 2 for a, b in zip(values, values[1:], strict=False)]
        if many:
            shares = [i / bins for i in range(1, bins)]
            found |= {name: sorted(set(cuts)) for name, cuts in zip(many, numbers.approxQuantile(many, shares, 0.25 / bins), strict=True)}
        return found

    def is_categorical(self, feature: int) -> bool:
        return self.names[feature] in self._categories

    def ranges(self) -> int:
        """The most numbers that ``numbered`` gives to a predictor."""
        return max([len(t) + 2 for t in self._thresholds.values()] + [len(c) + 1 for c in self._categories.values()])

    def numbered(self, rows: DataFrame, *others: str) -> DataFrame:
        """Each predictor's value range or category by number, as columns _0, _1 and so on."""
        columns = []
        for i, name in enumerate(self.names):
            if name in self._categories:
                known = self._categories[name]
                place = F.array_position(F.array(*map(F.lit, known)), F.col(name)) if known else F.lit(0)
                code = F.when(place > 0, place - 1).otherwise(len(known))
            elif self._thresholds[name]:
                rows = rows.withColumn(f"_x{i}", self._number(name))
                # A threshold itself goes left; a Bucketizer's ranges hold their lower end.
                cuts = [-np.inf, *(float(np.nextafter(t, np.inf)) for t in self._thresholds[name]), np.inf]
                rows = Bucketizer(splits=cuts, inputCol=f"_x{i}", outputCol=f"_b{i}", handleInvalid="keep").transform(rows)
                code = F.col(f"_b{i}")
            else:
                code = F.lit(0)
            columns.append(code.cast("short").alias(f"_{i}"))
        return rows.select(*others, *columns)

    def side(self, split: _Split) -> _Side:
        """The test for going left, and both sides in words."""
        name = self.names[split.feature]
        if name in self._categories:
            named = [*self._categories[name], "missing"]
            left = [c for i, c in enumerate(named) if i in split.left]
            right = [c for c in named if c not in left]
            known, listed = ("missing" not in left), [c for c in (left if "missing" not in left else right) if c != "missing"]
            found = F.coalesce(F.col(name).isin(listed), F.lit(False))
            return _Side(found if known else ~found, f"{name} in ({', '.join(left)})", f"{name} in ({', '.join(right)})")
        threshold = self._thresholds[name][max(split.left)]
        test, words = self._number(name) <= threshold, [f"{name} <= {threshold:.10g}", f"{name} > {threshold:.10g}"]
        if name in self._flags:
            words = [f"{name} = false", f"{name} = true"]
        if self._stats[name].gaps:
            words[self._stats[name].mean > threshold] += " or missing"
        return _Side(test, *words)


def fit_tree(
    train: DataFrame, label: str, numeric: list[str], categorical: list[str], complexity: float = COMPLEXITY,
    least_split: int = LEAST_SPLIT, least_leaf: int = LEAST_LEAF, depth: int = MOST_DEPTH, bins: int = BINS,
) -> Tree:
    """Fit ``label`` on the rows that have one. Without any there is nothing to learn, and
    the tree has no nodes and predicts null."""
    train = train.filter(F.col(label).isNotNull()).select(label, *numeric, *categorical)
    if train.isEmpty():
        return Tree([], F.lit(None).cast("string"))
    predictors = _Predictors(train, numeric, categorical, bins)
    classes = StringIndexer(inputCol=label, outputCol="_label", stringOrderType="alphabetAsc").fit(train)
    if len(classes.labels) == 1:
        return Tree([Node(1, None, train.count(), classes.labels[0], 0, None, None)], F.lit(classes.labels[0]))
    rows = predictors.numbered(classes.transform(train), "_label").withColumn("_label", F.col("_label").cast("short"))
    rows = materialize(_packed(rows, len(predictors.names), len(classes.labels)), "tree-rows")
    grown = _grow(rows, predictors, len(classes.labels), complexity, least_split, least_leaf, depth)
    kept = _prune(grown, complexity, least_split)
    nodes = sorted(_read(grown, kept, predictors, classes.labels))
    return Tree(nodes, _predict(grown, kept, predictors, classes.labels))


def _packed(rows: DataFrame, features: int, classes: int) -> DataFrame:
    """Rows in blocks: a matrix of their numbers, the class last, and the games of each
    class. Every level reads all rows, and blocks reach Python much faster."""
    names = [*(f"_{i}" for i in range(features)), "_label"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.column_stack([batch[name].to_numpy(zero_copy_only=False) for name in names]).astype(np.int16)
            games = np.bincount(codes[:, -1], minlength=classes)
            yield pa.RecordBatch.from_pydict({"codes": [codes.tobytes()], "games": [games.tolist()]})

    return rows.mapInArrow(pack, "codes binary, games array<long>")


def _grow(rows: DataFrame, predictors: _Predictors, classes: int, complexity: float, least_split: int, least_leaf: int, depth: int) -> list[_Grown]:
    """Split level by level every node that may pay for another leaf."""
    grown = [_Grown(np.array(rows.agg(*[F.sum(F.get("games", F.lit(c))) for c in range(classes)]).first()))]
    price = complexity * _errors(grown[0])

    def hopeful(at: int) -> bool:
        return _errors(grown[at]) > price and grown[at].counts.sum() >= least_split

    level = counted = [at for at in (0,) if hopeful(at)]
    tables: dict[int, np.ndarray] = {}
    families: list[tuple[int, int, int]] = []
    for _ in range(depth):
        if not level:
            break
        found = _class_counts(rows, grown, counted, len(predictors.names), predictors.ranges(), classes)
        # Only the smaller of two children is counted: the larger has the rest of its parent.
        smaller = dict(zip(counted, found, strict=True))
        tables = smaller | {large: tables[parent] - smaller[small] for parent, small, large in families}
        below, families = [], []
        for at in level:
            node = grown[at]
            node.split, left = _best_split(tables[at], predictors, least_leaf)
            if node.split:
                node.children = (len(grown), len(grown) + 1)
                grown += [_Grown(left), _Grown(node.counts - left)]
                hopes = [child for child in node.children if hopeful(child)]
                if hopes:
                    families.append((at, *sorted(node.children, key=lambda child: grown[child].counts.sum())))
                    below += hopes
        level, counted = below, [small for _, small, _ in families]
    return grown


def _class_counts(rows: DataFrame, grown: list[_Grown], counted: list[int], features: int, ranges: int, classes: int) -> np.ndarray:
    """Rows by node, for the ``counted`` nodes, predictor, value range and class."""
    shape = (features, len(counted) * ranges * classes)
    feature = np.array([node.split.feature if node.split else -1 for node in grown])
    children = np.array([node.children for node in grown])
    goes_left = np.zeros((len(grown), ranges), dtype=bool)
    for at, node in enumerate(grown):
        if node.split:
            goes_left[at, node.split.left] = True
    child = np.where(goes_left, children[:, :1], children[:, 1:])
    place = np.full(len(grown), -1)
    place[counted] = range(len(counted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype=np.int64)
        for codes in (np.frombuffer(block.as_buffer(), np.int16).reshape(-1, features + 1) for batch in batches for block in batch["codes"]):
            at = np.zeros(len(codes), dtype=np.int64)
            moving = np.flatnonzero(feature[at] >= 0)
            while len(moving):
                here = at[moving]
                here = child[here, codes[moving, feature[here]]]
                at[moving] = here
                moving = moving[feature[here] >= 0]
            inside = np.flatnonzero(place[at] >= 0)
            codes = codes[inside]
            first, label = place[at[inside]] * ranges, codes[:, -1]
            for i in range(features):
                total[i] += np.bincount((first + codes[:, i]) * classes + label, minlength=shape[1])
        total = total.ravel()
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": cells, "n": total[cells]})

    counts = np.zeros(np.prod(shape), dtype=np.int64)
    # However many rows there are, the counts of one level are few.
    summed = rows.select("codes").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts[summed["cell"].to_numpy()] = summed["n"].to_numpy()
    return counts.reshape(features, len(counted), ranges, classes).swapaxes(0, 1)


def _gini(counts: np.ndarray) -> np.ndarray:
    return 1 - ((counts / np.maximum(counts.sum(-1, keepdims=True), 1)) ** 2).sum(-1)


def _best_split(counts: np.ndarray, predictors: _Predictors, least_leaf: int) -> tuple[_Split | None, np.ndarray | None]:
    """The split that lowers the Gini impurity most, with the class counts of its left side."""
    best, best_left = None, None
    for feature, table in enumerate(counts):
        orders = [np.arange(len(table))]
        if predictors.is_categorical(feature):
            # In order of a class's share; for two classes the best split is among these.
            used = np.flatnonzero(table.sum(1))
            share = table[used] / table[used].sum(1, keepdims=True)
            orders = [used[np.argsort(share[:, c], kind="stable")] for c in range(table.shape[1])]
        for order in orders:
            left = table[order].cumsum(0)
            right = left[-1] - left
            n, m = left.sum(1), right.sum(1)
            gain = _gini(left[-1]) - (n * _gini(left) + m * _gini(right)) / (n[-1])
            gain[(n < least_leaf) | (m < least_leaf)] = 0
            at = int(gain.argmax())
            if gain[at] > (best.gain if best else 1e-12):
                best, best_left = _Split(feature, order[: at + 1].tolist(), float(gain[at])), left[at]
    return best, best_left


def _errors(node: _Grown) -> int:
    return int(node.counts.sum() - node.counts.max())


def _prune(grown: list[_Grown], complexity: float, least_split: int) -> set[int]:
    """Ids of the nodes that stay split."""
    price, kept = complexity * _errors(grown[0]), set()

    def cost(at: int) -> float:
        node = grown[at]
        alone = _errors(node) + price
        if node.split is None:
            return alone
        below = cost(node.children[0]) + cost(node.children[1])
        if below >= alone or node.counts.sum() < least_split:
            return alone
        kept.add(at)
        return below

    cost(0)
    return kept


def _class(node: _Grown, classes: list[str]) -> str:
    return classes[max(range(len(classes)), key=lambda i: node.counts[i])]


def _read(grown: list[_Grown], kept: set[int], predictors: _Predictors, classes: list[str], at: int = 0, number: int = 1, rule: str | None = None) -> Iterator[Node]:
    node, split = grown[at], at in kept
    name = predictors.names[node.split.feature] if split else None
    yield Node(number, rule, int(node.counts.sum()), _class(node, classes), _errors(node), node.split.gain if split else None, name)
    if split:
        side = predictors.side(node.split)
        yield from _read(grown, kept, predictors, classes, node.children[0], 2 * number, side.left)
        yield from _read(grown, kept, predictors, classes, node.children[1], 2 * number + 1, side.right)


def _predict(grown: list[_Grown], kept: set[int], predictors: _Predictors, classes: list[str], at: int = 0) -> Column:
    node = grown[at]
    if at not in kept:
        return F.lit(_class(node, classes))
    left, right = (_predict(grown, kept, predictors, classes, child) for child in (node.children[0], node.children[1]))
    return F.when(predictors.side(node.split).test, left).otherwise(right)
