"""Whitening and nearest neighbours on small made-up vectors, against NumPy and brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlens.llm import neighbours, whitening
from cardlens.llm.eigen import leading_eigen

ODD = [None, [1.0, None, 2.0], [float("nan"), 0.0, 0.0], [float("inf"), 0.0, 0.0]]


def vectors(spark, rows):
    """Rows of id and vector, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, 7, "x") for i, v in rows], "vec_id long, embedding array<float>, component int, white string")


@pytest.mark.parametrize("a", [np.diag([5.0, 5, 5, 1, 1]), np.ones((3, 3)), np.zeros((4, 4)), np.array([[2.0]]),
                               np.cov(np.random.default_rng(1).normal(size=(40, 90)))], ids=["ties", "rank one", "zero", "single", "random"])
def test_eigenvectors(a):
    values, vectors = leading_eigen(a, 32)
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1][:32], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(a @ vectors, vectors * values, atol=1e-11)


def test_whitened_vectors_equal_numpy(spark):
    x = np.random.default_rng(2).normal(size=(60, 5)).astype(np.float32) * [3, 1, 1, 0.5, 0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(60, x[0].tolist()), (60, x[0].tolist())]
    got = whitening.whitened_components(vectors(spark, rows + [(100 + i, v) for i, v in enumerate(ODD)])).collect()
    grid = np.floor(64 * np.array([v for _, v in rows], np.float32).astype(float)) + 1e6
    values, directions = np.linalg.eigh(np.cov(grid.T, bias=True))
    want = (grid - grid.mean(axis=0)) @ directions[:, :0:-1] / np.sqrt(values[:0:-1])   # the last dimension is constant
    assert len(got) == len(rows) * 4 and got[0]["identity_error"] < 1e-9 and got[0]["n"] == len(rows)
    for r in got:
        assert abs(abs(r["whitened"]) - abs(want[r["vec_id"], r["component"] - 1])) < 1e-9
        assert abs(r["explained"] - values[::-1][r["component"] - 1] / values.sum()) < 1e-12
        assert r["deviation"] == sum(int(d) ** 2 for d in len(rows) * grid[r["vec_id"]] - grid.sum(axis=0))


def test_whitening_without_variance(spark):
    assert whitening.whitened_components(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    assert whitening.whitened_components(vectors(spark, [(1, None)])).count() == 0


@pytest.mark.parametrize("count", [1500, 8])
def test_nearest_vectors_equal_brute_force(spark, count):
    rnd = np.random.default_rng(3)
    x = rnd.normal(size=(count, 12)).astype(np.float32)
    x[::3] = x[0] + 0.01 * rnd.normal(size=x[::3].shape)     # a third lies close together
    x[1:5] = x[1]                                            # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    table = vectors(spark, [*rows, rows[0], (None, rows[0][1]), (5000, [0.0, 0.0]), *((5100 + i, v) for i, v in enumerate(ODD))])
    got: dict = {}
    for r in neighbours.nearest_vectors(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    x = x.astype(float)
    want = {q: sorted((float(np.sqrt(((x[q] - v) ** 2).sum())), i) for i, v in enumerate(x) if i != q)[:10] for q in range(0, count, 100)}
    assert got.keys() == want.keys() and all(len(got[q]) == len(want[q]) for q in want)
    found = sum(len(set(got[q]) & set(want[q])) for q in want) / sum(map(len, want.values()))
    assert found >= (0.9 if count > 10 else 1)


def test_lone_vector_has_no_neighbours(spark):
    assert neighbours.nearest_vectors(vectors(spark, [(0, [1.0])]), F.col("vec_id") == 0).count() == 0
    assert neighbours.nearest_vectors(vectors(spark, [(0, None)]), F.col("vec_id") == 0).count() == 0
