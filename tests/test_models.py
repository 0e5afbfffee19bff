"""Models recover planted signals; regression matches the exact least-squares solution (data invented)."""

from __future__ import annotations

import numpy as np

from tessera.plans.survey import fit_linear_regression


def test_linear_regression_matches_lstsq(spark):
    rng = np.random.default_rng(3)
    n = 400
    x1 = rng.uniform(0, 10, n)
    x2 = rng.uniform(0, 10, n)
    x3 = rng.integers(1, 6, n).astype(float)
    y = 2 * x1 + 3 * x2 - 0.5 * x3 + 1.0 + rng.uniform(-0.005, 0.005, n)
    rows = [(int(i), float(a), float(b), float(c), float(t)) for i, a, b, c, t in zip(range(n), x1, x2, x3, y)]
    rows.append((n, None, 1.0, 1.0, 1.0))  # incomplete record is left out
    df = spark.createDataFrame(rows, "seqno long, x1 double, x2 double, x3 double, y double")
    model, _ = fit_linear_regression(df, "y", ["x1", "x2", "x3"])
    design = np.column_stack([np.ones(n), x1, x2, x3])
    exact = np.linalg.lstsq(design, y, rcond=None)[0]
    got = np.concatenate([[model.intercept], model.coefficients.toArray()])
    assert np.allclose(got, exact, rtol=1e-6, atol=1e-9)
    assert abs(got[1] - 2) < 1e-3 and abs(got[2] - 3) < 1e-3
