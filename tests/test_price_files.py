"""Price CSV files whose headers differ, written by the test."""

from __future__ import annotations

import csv
import datetime as dt
import io

import numpy as np

from cardlens.operators.quantiles import distributed_quantiles

T = "2025-07-01 12:00:00"


def test_distributed_quantiles_equal_numpy(spark):
    rnd = np.random.default_rng(1)
    values = np.concatenate([np.exp(5 * rnd.normal(size=20_000)), np.full(9_000, 0.5), [1e300, -1e300]])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    n, got = distributed_quantiles(df, "v", (0.0, 0.005, 0.3, 0.995, 1.0))
    assert n == len(values) and np.allclose(got, np.quantile(values, (0.0, 0.005, 0.3, 0.995, 1.0)), rtol=1e-12)
    assert distributed_quantiles(df.limit(0), "v", (0.5,)) == (0, [None])
