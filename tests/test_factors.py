"""Standardising, correlations, KMO, eigenvalues and the factor model on planted structure."""

from __future__ import annotations

import numpy as np
import pandas as pd

from stormgauge.operators import factors


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, None)], "a double, b double")
    out = [r.asDict() for r in factors.standardize(df, ["a", "b"]).collect()]
    assert np.allclose([r["a"] for r in out], [-1.2247449, 0.0, 1.2247449])
    assert [r["b"] for r in out] == [0.0, 0.0, None]


def test_two_variable_kmo_and_eigenvalues():
    r = np.array([[1.0, 0.4], [0.4, 1.0]])
    per, overall = factors.kmo(r)
    assert np.allclose(per, 0.5) and abs(overall - 0.5) < 1e-12
    assert np.allclose(factors.eigenvalues(r), [1.4, 0.6])


def test_planted_factors_are_recovered(spark):
    # Made-up data for the test: nine measures driven by three independent factors.
    rng = np.random.default_rng(11)
    n = 6000
    scores = rng.normal(size=(n, 3))
    true = np.zeros((9, 3))
    for i in range(9):
        true[i, i // 3] = 0.6 + 0.1 * (i % 3)
    x = scores @ true.T + rng.normal(size=(n, 9)) * np.sqrt(1 - (true**2).sum(axis=1))
    names = [f"m{i}" for i in range(9)]
    df = spark.createDataFrame(pd.DataFrame(x, columns=names))
    r = factors.correlation_matrix(df, names)
    assert np.allclose(r, np.corrcoef(x.T), atol=1e-9)
    load, ok = factors.factor_model(r, 3)
    assert ok
    # Match each true factor to the fitted column with the largest absolute agreement.
    for j in range(3):
        best = max(range(3), key=lambda k: abs(np.dot(true[:, j], load[:, k])))
        assert np.max(np.abs(np.abs(load[:, best]) - true[:, j])) < 0.06
    assert np.all(load.sum(axis=0) > 0)
    ss = (load**2).sum(axis=0)
    assert np.all(np.diff(ss) <= 1e-12)


def test_pairwise_complete_correlation_and_constant_column(spark):
    df = spark.createDataFrame([(1.0, 2.0, 7.0), (2.0, 4.0, 7.0), (3.0, None, 7.0), (4.0, 8.0, 7.0)], "a double, b double, c double")
    r = factors.correlation_matrix(df, ["a", "b", "c"])
    assert abs(r[0, 1] - np.corrcoef([1, 2, 4], [2, 4, 8])[0, 1]) < 1e-12
    assert np.isnan(r[0, 2]) and np.isnan(r[2, 2]) and r[0, 0] == 1.0


def test_correlations_of_pairs_with_missing_values(spark):
    """Every pair uses the rows that hold both values; a side that never varies there has no correlation."""
    rng = np.random.default_rng(5)
    x = rng.normal(1e6, 0.5, (3000, 4)) + rng.normal(0, 0.5, (3000, 1))
    x[rng.random(x.shape) < 0.3] = np.nan
    x[:, 3] = np.where(np.isnan(x[:, 0]), rng.normal(size=3000), 0.1)
    rows = [tuple(None if np.isnan(v) and i % 2 else float(v) for v in row) + (None,) for i, row in enumerate(x)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, none double")
    want = pd.DataFrame(x).corr().to_numpy()
    for parts in (1, 7):
        r = factors.correlation_matrix(df.repartition(parts), df.columns)
        np.testing.assert_allclose(r[:3, :3], want[:3, :3], rtol=1e-8)
        assert np.isnan(r[0, 3]) and not np.isnan(r[1, 3]) and np.isnan(r[4]).all()
    assert np.isnan(factors.correlation_matrix(df.limit(0), df.columns)).all()
