"""Whiten vectors: project them on their leading principal components, each with variance one.

Entries are put on a grid first: ``c`` becomes the whole number floor(64 c) + 1,000,000, so sums over all
rows are exact. Tasks add up products of centred entries, the covariance's few numbers go to the driver,
which finds the leading eigenvectors, and the small projection is broadcast. A last pass measures how
far the covariance of the whitened vectors is from the identity.

Defined results: rows whose vector is null or holds null or non-finite numbers are dropped; shorter
vectors count as ending in zeros. Repeated rows all count and all come back, and other columns are kept.
Components without variance are left out, so a table of equal vectors has none, and an empty table gives
no rows. ``deviation`` is null where it would not fit into a long.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.eigen import leading_eigen
from cardlens.llm.vectors import matrix, padded

COMPONENTS = 32
STEPS = 64          # grid steps per unit
SHIFT = 1_000_000


class Whitening(NamedTuple):
    rows: int                 # vectors that the components were learned from
    sums: np.ndarray          # sum of each dimension's grid entries
    values: np.ndarray        # variance along each component
    vectors: np.ndarray       # unit components, one per column
    total: float              # variance over all dimensions


def _grid(column: pa.Array, size: int) -> np.ndarray:
    return np.floor(STEPS * matrix(column, size)).astype(np.int64) + SHIFT


def _scaled(column: pa.Array, n: int, sums: np.ndarray) -> np.ndarray:
    """n times each entry less the sum of its dimension: n times the centred entry, as whole numbers."""
    return n * _grid(column, len(sums)) - sums


def _summed(rows: DataFrame, vector: str, size: int, products) -> np.ndarray:
    """Add up, over all rows, the matrix that ``products`` makes of each batch of vectors."""
    def of(batches):
        total = 0
        for b in batches:
            total = total + products(b.column(0))
        if np.ndim(total):
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_pydict({"i": i.ravel().astype(np.int32), "j": j.ravel().astype(np.int32), "x": total.ravel()})
    cells = (rows.select(vector).mapInArrow(of, "i int, j int, x double").groupBy("i", "j").agg(F.sum("x").alias("x")).toPandas())
    total = np.zeros((size, size))
    total[cells["i"], cells["j"]] = cells["x"]
    return total


def _sums(rows: DataFrame, vector: str, size: int) -> tuple[int, np.ndarray]:
    """Number of vectors, and the exact sum of each dimension's grid entries."""
    def of(batches):
        n, total = 0, np.zeros(size, np.int64)
        for b in batches:
            n, total = n + b.num_rows, total + _grid(b.column(0), size).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"i": np.arange(-1, size, dtype=np.int32), "x": np.append(n, total)})
    cells = rows.select(vector).mapInArrow(of, "i int, x long").groupBy("i").agg(F.sum("x").alias("x")).collect()
    found = {r["i"]: r["x"] for r in cells}
    return found.get(-1, 0), np.array([found.get(i, 0) for i in range(size)], np.int64)


def learn(rows: DataFrame, vector: str, size: int, count: int = COMPONENTS) -> Whitening:
    """Learn up to ``count`` components from all rows; their vectors must be ``size`` long."""
    n, sums = _sums(rows, vector, size)
    if not n or not size:
        return Whitening(n, sums, np.zeros(0), np.zeros((size, 0)), 0.0)

    def products(column: pa.Array) -> np.ndarray:
        centred = _scaled(column, n, sums) / n
        return centred.T @ centred

    covariance = _summed(rows, vector, size, products) / n
    values, vectors = leading_eigen((covariance + covariance.T) / 2, count)
    total = float(np.trace(covariance))
    real = values > total * size * np.finfo(np.float64).eps
    return Whitening(n, sums, values[real], vectors[:, real], total)


def _projection(model: Whitening) -> np.ndarray:
    return model.vectors / np.sqrt(model.values)


def identity_error(rows: DataFrame, vector: str, model: Whitening) -> float:
    """Greatest difference between the covariance of the whitened vectors and the identity."""
    projection, n, sums, k = _projection(model), model.rows, model.sums, len(model.values)

    def products(column: pa.Array) -> np.ndarray:
        white = _scaled(column, n, sums) / n @ projection
        return white.T @ white
    return float(np.abs(_summed(rows, vector, k, products) / n - np.eye(k)).max(initial=0.0)) if k else 0.0


def apply(rows: DataFrame, vector: str, model: Whitening, name: str = "white") -> DataFrame:
    """``rows`` with a column ``name`` that holds ``whitened`` (one number per component) and
    ``deviation`` (squared distance from the mean, times the squared number of rows)."""
    shared = rows.sparkSession.sparkContext.broadcast((_projection(model), model.rows, model.sums))

    def of(column: pa.Array) -> pa.Array:
        projection, n, sums = shared.value
        scaled = _scaled(column, n, sums)
        white = pa.FixedSizeListArray.from_arrays(pa.array((scaled / n @ projection).ravel()), projection.shape[1])
        fits = (scaled.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
        return pa.StructArray.from_arrays([white.cast(pa.list_(pa.float64())), pa.array((scaled * scaled).sum(axis=1), mask=~fits)],
                                          ["whitened", "deviation"])
    return rows.withColumn(name, F.arrow_udf(of, "struct<whitened:array<double>,deviation:long>")(vector))


def whitened_components(table: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """Per row with a usable ``embedding`` and component: vec_id, component (from 1), n, deviation,
    whitened, explained (the component's share of all variance) and identity_error."""
    rows, size = padded(table.select("vec_id", "embedding"), "embedding")
    model = learn(rows, "embedding", size, count)
    error = identity_error(rows, "embedding", model)
    if not len(model.values):
        rows = rows.limit(0)
        model = model._replace(rows=1, values=np.ones(1), vectors=np.zeros((size, 1)), total=1.0)
    explained = F.array(*(F.lit(float(v / model.total)) for v in model.values))
    return (apply(rows, "embedding", model)
            .select("vec_id", "white.deviation", F.posexplode("white.whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation",
                    "whitened", F.element_at(explained, F.col("at") + 1).alias("explained"), F.lit(error).alias("identity_error")))
