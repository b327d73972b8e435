"""Whitened vectors against NumPy's eigenvectors, and exact spectra of known matrices."""

import numpy as np
import pytest

from sideline.llm import spectrum
from sideline.llm.queries import whitened_vectors
from sideline.llm.whitening import products, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector int"


def exact_polynomial(matrix):
    found = spectrum.primes(2 * spectrum.coefficient_bound(int(np.trace(matrix)), len(matrix)))
    return spectrum.combine({p: spectrum.polynomial_mod(matrix, p) for p in found})


def test_multiple_and_zero_roots():
    turn, _ = np.linalg.qr(np.arange(49).reshape(7, 7) % 5 + np.eye(7))
    assert exact_polynomial(np.diag([5, 5, 5, 0, 2, 2, 1])) == [0, 500, -1300, 1285, -624, 158, -20, 1]
    assert [float(r) for r in spectrum.largest_roots([0, 500, -1300, 1285, -624, 158, -20, 1], 5)] == [5, 5, 5, 2, 2]
    matrix = np.rint(1000 * turn @ np.diag([9, 9, 4, 4, 1, 1, 1]) @ turn.T).astype(np.int64)
    matrix = (matrix + matrix.T).astype(object)
    roots = spectrum.largest_roots(exact_polynomial(matrix), 7)
    vectors = spectrum.eigenvectors(matrix, roots)
    assert np.allclose(np.array(roots, dtype=float), np.linalg.eigvalsh(matrix.astype(float))[::-1], rtol=1e-13)
    assert np.abs(vectors.T @ vectors - np.eye(7)).max() < 1e-14
    assert np.abs(matrix.astype(float) @ vectors - vectors * np.array(roots, dtype=float)).max() < 1e-10


def test_products_are_exact_for_large_entries():
    steps = np.floor(np.random.default_rng(2).normal(size=(50, 4)) * [1, 1e3, 1e8, 1e12])
    whole = steps.astype(np.int64).astype(object)
    assert (products(steps) == whole.T @ whole).all()


def test_query_matches_eigenvectors_in_double_precision(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(400, 40)) * np.linspace(0.3, 3, 40) + 2).astype(np.float32)
    rows = [(i, v.tolist(), 0, "x", 1) for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 40, [float("nan")] * 40, [float("inf")] + [0.0] * 39, [1.0] * 39]
    rows += [(1000 + i, v, None, "x", 1) for i, v in enumerate(odd)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_vectors(spark, str(tmp_path)).toPandas()
    assert len(found) == 400 * 32 and not found.duplicated(["vec_id", "component"]).any()

    x = np.floor(64 * vectors.astype(float)) + 1000000
    centred = x - x.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / 400)
    want = (centred @ components / np.sqrt(values))[:, ::-1][:, :32]
    got = found.sort_values(["vec_id", "component"])["whitened"].to_numpy().reshape(400, 32)
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-9
    assert np.abs(got.T @ got / 400 - np.eye(32)).max() <= found["identity_error"].iat[0] + 1e-12 < 1e-10
    shares = found.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(shares, (values / values.sum())[::-1][:32], rtol=1e-12)
    whole = x.astype(np.int64).astype(object)
    exact = ((400 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert (found.groupby("vec_id")["deviation"].first().to_numpy() == exact).all() and set(found["n"]) == {400}


@pytest.mark.parametrize(("vectors", "components"), [([], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [3.0, 2.0]], 1), ([[3e38, 0.0], [-3e38, 0.0]], 1)])
def test_few_or_equal_vectors(spark, vectors, components):
    rows = spark.createDataFrame([(i, v, 0, "x", 1) for i, v in enumerate(vectors)], SCHEMA)
    found, model, error = whiten(rows)
    found = found.collect()
    assert len(found) == len(vectors) and len(model.variances) == components and error < 1e-12
    assert all(len(row.whitened) == components for row in found)
