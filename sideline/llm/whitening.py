"""Whitening embeddings with an exactly computed spectrum.

Vectors are rounded down to steps of 1/64. Their scatter matrix is then a sum of
integers, exact in any order, and so is its characteristic polynomial, whose roots and
null spaces give the principal components (see ``spectrum``). Projecting on them and
dividing by each one's deviation gives uncorrelated columns of variance 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.llm import spectrum

STEPS = 64
COMPONENTS = 32
# Steps beyond this are cut to it, so that sums of products keep within 38 digits.
MOST_STEPS = 2.0**40
_LIMB_BITS, _EXACT_ROWS = 20, 4096


class Whitening(NamedTuple):
    """``count`` vectors with the sums ``sums`` of their steps; ``components`` has a unit
    eigenvector in each column, ``variances`` and ``explained`` their eigenvalues and shares."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def _steps(vectors: pd.Series) -> np.ndarray:
    return np.clip(np.floor(STEPS * np.stack(vectors.to_numpy()).astype(np.float64)), -MOST_STEPS, MOST_STEPS)


def products(steps: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns, as Python integers. Steps are cut
    into limbs of 20 bits, whose products add up exactly in double precision."""
    limbs, rest = [], steps
    while True:
        high = np.floor(rest / 2**_LIMB_BITS) if np.abs(rest).max(initial=0) >= 2**_LIMB_BITS else None
        limbs.append(rest if high is None else rest - high * 2**_LIMB_BITS)
        if high is None:
            break
        rest = high
    total = np.zeros((steps.shape[1],) * 2, dtype=object)
    for start in range(0, len(steps), _EXACT_ROWS):
        rows = [limb[start : start + _EXACT_ROWS] for limb in limbs]
        for i, a in enumerate(rows):
            for j, b in enumerate(rows):
                total = total + (a.T @ b).astype(np.int64).astype(object) * (1 << _LIMB_BITS * (i + j))
    return total


def _sums(usable: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of vectors, the sum of each column and of each product of two. Every
    task sends one row for each pair of columns."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for frame in frames:
            steps = _steps(frame["vector"])
            total = total + products(np.column_stack([np.ones(len(steps)), steps]))
        if not isinstance(total, int):
            i, j = np.triu_indices(len(total))
            yield pd.DataFrame({"i": i, "j": j, "total": [Decimal(int(x)) for x in total[i, j]]})

    rows = usable.select("vector").mapInPandas(run, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    size = max((row.j for row in rows), default=0) + 1
    whole = np.zeros((size, size), dtype=object)
    for i, j, total in rows:
        whole[i, j] = whole[j, i] = int(total or 0)
    return whole[0, 0], whole[0, 1:], whole[1:, 1:]


def _polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """The characteristic polynomial; Spark deals the primes to tasks."""
    found = spectrum.primes(2 * spectrum.coefficient_bound(int(np.trace(scatter)), len(scatter)))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"prime": frame["prime"], "rest": [spectrum.polynomial_mod(scatter, int(p)) for p in frame["prime"]]})

    rows = spark.createDataFrame([(p,) for p in found], "prime long").mapInPandas(run, "prime long, rest array<long>")
    return spectrum.combine({row.prime: row.rest for row in rows.collect()})


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be whitened (see ``whiten``)."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where("size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("vector") == (lengths.length if lengths else 0))


def fit_whitening(usable: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on all of ``usable``. Directions without variance have no component."""
    count, sums, moments = _sums(usable)
    if not count:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    # count**2 times the covariance, in whole numbers.
    scatter = count * moments - np.outer(sums, sums)
    roots = spectrum.largest_roots(_polynomial(usable.sparkSession, scatter), components)
    with localcontext(prec=spectrum.DIGITS):
        variances = [float(root / count**2) for root in roots]
        explained = [float(root / int(np.trace(scatter))) for root in roots]
    return Whitening(count, sums, spectrum.eigenvectors(scatter, roots), np.array(variances), np.array(explained))


def _centred(model: Whitening, vectors: pd.Series) -> np.ndarray:
    """``count`` times each vector's distance from the mean, exact."""
    return _steps(vectors).astype(np.int64).astype(object) * model.count - model.sums


def _project(model: Whitening, centred: np.ndarray) -> np.ndarray:
    return (centred / model.count).astype(np.float64) @ model.components / np.sqrt(model.variances)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> tuple[DataFrame, Whitening, float]:
    """The whitened vectors, the fitted model, and the largest entry by which the covariance
    of all whitened vectors differs from the identity.

    The table has one row for each usable vector: the id, ``deviation`` (``count`` squared times
    its squared distance from the mean, in steps, exact) and ``whitened``, an array with one
    value for each component. Vectors that are null or empty, or hold a null or non-finite
    entry, are left out, and so are those of another length than most. Entries beyond 2**34
    count as 2**34. Components are at most as many as the directions with variance: equal
    vectors have none, and an array without values. Other columns are ignored."""
    usable = usable_vectors(vectors, id_col, vector_col)
    model = fit_whitening(usable, components)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            centred = _centred(model, frame["vector"])
            deviation = [Decimal(int(x)) for x in (centred * centred).sum(axis=1)]
            yield pd.DataFrame({"id": frame["id"], "deviation": deviation, "whitened": list(_project(model, centred))})

    id_type = vectors.schema[id_col].dataType.simpleString()
    whitened = usable.mapInPandas(run, f"id {id_type}, deviation decimal(38,0), whitened array<double>")
    return whitened.withColumnRenamed("id", id_col), model, _identity_error(usable, model)


def _identity_error(usable: DataFrame, model: Whitening) -> float:
    """Whitened vectors are centred, so their covariance is the mean of their products."""
    size = len(model.variances)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for frame in frames:
            found = _project(model, _centred(model, frame["vector"]))
            total += found.T @ found
        i, j = np.triu_indices(size)
        yield pd.DataFrame({"i": i, "j": j, "total": total[i, j]})

    if not size:
        return 0.0
    sums = usable.select("vector").mapInPandas(run, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    off = F.abs(F.col("total") / model.count - (F.col("i") == F.col("j")).cast("double"))
    return sums.agg(F.max(off)).first()[0]
